"""Tables that lie outside the store: files of any format, and sources behind a connector."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Formats whose tables are files under a path.
FILE_FORMATS = ("parquet", "orc", "csv", "json", "xml", "avro")
#: File formats that don't say what type a column has.
UNTYPED = ("csv", "json", "xml")
CASSANDRA = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class Extract:
    """Files that hold a table: path, format, reader options and, for formats without types, the columns as Spark DDL."""

    path: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def read(self, spark: SparkSession, schema: str | StructType | None = None) -> DataFrame:
        """Every row. A value that can't be read fails the query."""
        return read_table(spark, self.path, self.fmt, self.options, schema or self.schema)


@dataclass(frozen=True)
class Ranges:
    """Read a source in ``parts`` even ranges of a number, date or timestamp column.

    ``low`` and ``high`` shape the ranges only: rows beyond them and rows
    without a value are read too. Left out, they are asked of the source.
    """

    column: str
    parts: int
    low: Any = None
    high: Any = None

    def predicates(self, rows: DataFrame) -> list[Column]:
        """Conditions that each row meets exactly one of."""
        low, high = self.low, self.high
        if low is None or high is None:
            least, greatest = rows.agg(F.min(self.column), F.max(self.column)).first()
            low, high = (least if low is None else low), (greatest if high is None else high)
        if low is None:
            return [F.lit(True)]
        step = (high - low) / self.parts
        whole = isinstance(low, int)
        edges = sorted({low + (int(step * k) if whole else step * k) for k in range(1, self.parts)} - {low})
        if not edges:
            return [F.lit(True)]
        col = F.col(self.column)
        inner = [(col >= F.lit(a)) & (col < F.lit(b)) for a, b in zip(edges, edges[1:])]
        return [col.isNull(), col < F.lit(edges[0]), *inner, col >= F.lit(edges[-1])]


def file_options(fmt: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Reader options for files; values that can't be read fail the query unless ``options`` say otherwise."""
    return {**({"mode": "FAILFAST"} if fmt in UNTYPED else {}), **(options or {})}


def table_options(fmt: str, table: str) -> dict[str, str]:
    """The reader options by which a connector knows a table."""
    if fmt == CASSANDRA:
        keyspace, name = table.split(".", 1)
        return {"keyspace": keyspace, "table": name}
    return {"dbtable" if fmt == "jdbc" else "table": table}


def read_table(spark: SparkSession, table: str, fmt: str | None = None, options: Mapping[str, str] | None = None,
               schema: str | StructType | None = None, ranges: Ranges | None = None) -> DataFrame:
    """Every column and row of a table.

    Without ``fmt``, ``table`` is a name in Spark's catalog; with a file format
    it is a path, and with any other the table's name at the source. Filters
    and column lists reach the source wherever its reader takes them.
    ``ranges`` reads it in as many queries, which suits sources that would
    answer one query with one task.
    """
    def source() -> DataFrame:
        if fmt is None:
            return spark.table(table)
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        if fmt in FILE_FORMATS:
            return reader.options(**file_options(fmt, options)).load(table)
        return reader.options(**{**table_options(fmt, table), **(options or {})}).load()

    if ranges is None:
        return source()
    # Each range has a reader of its own: sources keep the filters they are sent.
    return reduce(DataFrame.unionAll, [source().where(p) for p in ranges.predicates(source())])
