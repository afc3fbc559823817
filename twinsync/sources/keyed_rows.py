"""A shared folder that keeps one row per key, written through Spark's data source interface.

Every write appends: each task leaves a file of its own, and once all tasks are
done the driver commits the list of their files in one step. A task that is
retried leaves a second file that no commit names, so each row counts once. Of
rows with the same key the one of the latest write is kept when reading, so
writes can be repeated. A null in a key fails the write.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import LongType, StructType

from twinsync.operators.latest import last_written

FORMAT = "keyed_rows"


class NullKey(ValueError):
    """A row to be written has no value in a key column."""


def files_at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def put(path: str, name: str, content: dict) -> None:
    """Write a small JSON file so that readers see all of it or nothing."""
    system, folder = files_at(path)
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(f"{folder}/.{name}") as out:
        out.write(json.dumps(content).encode())
    system.move(f"{folder}/.{name}", f"{folder}/{name}")


@dataclass
class Written(WriterCommitMessage):
    file: str | None
    rows: int


class KeyedWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path, self.keys, self.write_no = options["path"], options["keys"].split(","), time.time_ns()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = files_at(f"{self.path}/rows")
        name, rows, out = f"{self.write_no:020d}-{uuid.uuid4().hex}.parquet", 0, None
        try:
            for batch in iterator:
                for key in self.keys:
                    if batch[key].null_count:
                        raise NullKey(f"a row has no {key}")
                batch = batch.append_column("_write", pa.array([self.write_no] * batch.num_rows, pa.int64()))
                if out is None:
                    out = pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=system)
                out.write_batch(batch)
                rows += batch.num_rows
        finally:
            if out:
                out.close()
        return Written(name if out else None, rows)

    def commit(self, messages: list[Written | None]) -> None:
        put(f"{self.path}/commits", f"{self.write_no:020d}-{uuid.uuid4().hex}.json", {"files": [m.file for m in messages if m and m.file]})

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the files that this write's finished tasks made."""
        system, folder = files_at(f"{self.path}/rows")
        for message in messages:
            if message and message.file:
                system.delete_file(f"{folder}/{message.file}")


class KeyedRows(DataSource):
    """Write-only data source; ``read_keyed`` reads the rows with Spark's own Parquet reader."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> KeyedWriter:
        return KeyedWriter(self.options)


def create_keyed(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> None:
    """Make an empty table with its columns and key in the new folder ``path``."""
    lacking = set(keys) - set(schema.names)
    if lacking or not keys:
        raise ValueError(f"no such key columns: {', '.join(sorted(lacking))}" if lacking else "a keyed table needs a key")
    system, folder = files_at(path)
    if system.get_file_info(f"{folder}/table.json").type != fs.FileType.NotFound:
        raise FileExistsError(path)
    put(path, "table.json", {"keys": list(keys), "schema": schema.jsonValue()})
    for part in ("rows", "commits"):
        system.create_dir(f"{folder}/{part}", recursive=True)


def definition(path: str) -> tuple[StructType, list[str]]:
    system, folder = files_at(path)
    with system.open_input_stream(f"{folder}/table.json") as file:
        found = json.loads(file.read())
    return StructType.fromJson(found["schema"]), found["keys"]


def append_keyed(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into the table; each replaces an earlier row with its key."""
    schema, keys = definition(path)
    rows.sparkSession.dataSource.register(KeyedRows)
    rows.select(*schema.names).write.format(FORMAT).mode("append").options(path=path, keys=",".join(keys)).save()


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """One row per key: the one written last. Rows of one write that share a key are settled by their content."""
    schema, keys = definition(path)
    rows = (spark.read.schema(StructType([*schema.fields]).add("_write", LongType())).parquet(f"{path}/rows")
            .withColumn("_file", F.col("_metadata.file_name")))
    committed = spark.read.schema("files array<string>").json(f"{path}/commits").select(F.explode("files").alias("_file"))
    # One name per file; Spark's own file listing already holds them on the driver.
    known = rows.join(F.broadcast(committed), "_file", "left_semi").withColumn("_content", F.xxhash64(*schema.names))
    return last_written(known, keys, ["_write", "_content"]).select(*schema.names)


def storable(keys: Sequence[str]) -> Column:
    """Why a row can't be held under ``keys``; null where it can."""
    lacking = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys]))
    return F.when(F.size(lacking) > 0, F.concat(F.lit("no "), F.array_join(lacking, ", ")))
