r"""Tables as tab-delimited text files with header lines, without loss.

A row is one line, so large files can be split between tasks. Null is ``\N``
and empty text ``\E``; within text, a backslash, tab, line feed, carriage
return and zero character are written ``\s``, ``\t``, ``\n``, ``\r`` and
``\0``. Timestamps are microseconds since 1970 in UTC; lists and structs are
JSON. No field is ever empty, so a short line is noticed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType, TimestampType

from twinsync.sources.store import KeyspaceStore

#: Characters and their notation. The backslash comes first in writing and last in reading.
ESCAPES = (("\\", "\\s"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"))
NESTED = (ArrayType, MapType, StructType)
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: The quote character is one that no line holds, so nothing is quoted.
FORMAT = {"sep": "\t", "quote": "\0", "header": True, "emptyValue": "",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class MissingColumn(ValueError):
    """A text file lacks a column of the table to be loaded."""


def to_text(value: Column, kind: DataType) -> Column:
    """A value in the notation of the files."""
    if isinstance(kind, BinaryType):
        raise TypeError("binary columns have no text notation")
    if isinstance(kind, TimestampType):
        text = F.unix_micros(value).cast("string")
    else:
        text = F.to_json(value, JSON_OPTIONS) if isinstance(kind, NESTED) else value.cast("string")
    text = reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)
    return F.when(text.isNull(), "\\N").when(text == "", "\\E").otherwise(text)


def from_text(field: Column, kind: DataType, name: str) -> Column:
    """The value that a field stands for; an unreadable or absent field fails the query."""
    plain = reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), field)
    text = F.when(field == "\\E", "").otherwise(plain)
    if isinstance(kind, StringType):
        value = text
    elif isinstance(kind, TimestampType):
        value = F.timestamp_micros(text.try_cast("bigint"))
    elif isinstance(kind, NESTED):
        value = F.from_json(text, kind, {**JSON_OPTIONS, "mode": "FAILFAST"})
    else:
        value = text.try_cast(kind)
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), F.coalesce(field, F.lit("no field"))))
    return F.when(field == "\\N", F.lit(None)).otherwise(F.coalesce(value, unreadable.cast(kind)))


def write_text(rows: DataFrame, path: str) -> None:
    """Write rows as text files with header lines into the new folder ``path``."""
    (rows.select(*[to_text(F.col(f.name), f.dataType).alias(f.name) for f in rows.schema.fields])
     .write.options(**FORMAT).csv(path))


def first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file, decompressed as Spark would; the rest is not read."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    start = jvm.org.apache.hadoop.mapred.FileSplit(path, 0, 1, spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0))
    reader = jvm.org.apache.hadoop.mapred.LineRecordReader(spark._jsc.hadoopConfiguration(), start)
    try:
        line = reader.createValue()
        return line.toString() if reader.next(reader.createKey(), line) else None
    finally:
        reader.close()


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The column names in the header of each text file that isn't empty."""
    listed = spark.read.format("binaryFile").load(path).select("_metadata.file_path").collect()  # reads no content
    files = [row["file_path"] for row in listed]
    with ThreadPoolExecutor(16) as pool:
        lines = pool.map(partial(first_line, spark), files)
        return {file: line.split("\t") for file, line in zip(files, lines) if line is not None}


def load_text(store: KeyspaceStore, path: str, schema: StructType, table: str, keys: Sequence[str]) -> DataFrame:
    """Load the text files in ``path`` into the new table ``table`` with the columns of ``schema``.

    Each file's own header says where its columns are; other columns are
    ignored. A file that lacks a column, or a value that can't be read, fails
    the load and leaves no table. Returns the table read back.
    """
    spark, headers = store.spark, file_headers(store.spark, path)
    for file, names in headers.items():
        if lacking := [f.name for f in schema.fields if f.name not in names]:
            raise MissingColumn(f"{file} lacks {', '.join(lacking)}")
    width = max(map(len, headers.values()), default=len(schema.fields))
    places = spark.createDataFrame([(file, [names.index(f.name) for f in schema.fields]) for file, names in headers.items()],
                                   "file string, places array<int>")
    fields = [f"field_{i}" for i in range(width)]
    lines = (spark.read.options(**FORMAT).schema(", ".join(f"{f} string" for f in fields)).csv(path)
             .select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("file")))
    # Spark's own file listing already holds a row per file on the driver.
    placed = lines.join(F.broadcast(places), "file")
    loaded = store.staging_location(table)
    placed.select(*[from_text(F.get("fields", F.get("places", F.lit(i))), f.dataType, f.name).alias(f.name)
                    for i, f in enumerate(schema.fields)]).write.parquet(loaded)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return spark.table(store.work_table(table, columns, keys, location=loaded).ident)
