"""Find the rows in which two tables differ without joining what is equal.

Each table is reduced to a digest per day and range of keys: the number of rows
and sums over row hashes that don't depend on their order. Digests are compared
first, and only the rows of ranges that differ are joined.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from twinsync.operators.diff import rows_equal

NESTED = (ArrayType, MapType, StructType)


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """A hash of a whole row. Where a null stands counts, and so does a null inside a nested value."""
    values = []
    for f in df.schema.fields:
        value = F.to_json(F.struct(f.name), {"ignoreNullFields": "false"}) if isinstance(f.dataType, NESTED) else F.col(f.name)
        values += [value, F.col(f.name).isNull()]
    return F.xxhash64(F.lit(seed), *values)


def key_range(keys: Sequence[str], ranges: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(ranges)).cast("int")


def range_digests(df: DataFrame, keys: Sequence[str], by: str, ranges: int) -> DataFrame:
    """Rows and hashes of each ``by`` value and key range. Columns: ``by``, key_range, digest."""
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(row_hash(df)), F.bit_xor(row_hash(df, 1)))
    return df.groupBy(by, key_range(keys, ranges).alias("key_range")).agg(digest.alias("digest"))


def differing_ranges(left: DataFrame, right: DataFrame, keys: Sequence[str], by: str, ranges: int) -> DataFrame:
    """The (``by``, key_range) pairs whose rows are not the same in both tables."""
    names = [c for c in left.columns]
    found = [range_digests(t.select(*names), keys, by, ranges) for t in (left, right)]
    tagged = found[0].withColumn("side", F.lit(0)).unionByName(found[1].withColumn("side", F.lit(1)))
    both = tagged.groupBy(by, "key_range").agg(F.count(F.lit(1)).alias("sides"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return both.where("sides = 1 OR low != high").select(by, "key_range")


def compare_by_digests(left: DataFrame, right: DataFrame, keys: Sequence[str], by: str, ranges: int = 64) -> DataFrame:
    """Keys whose rows differ: the key columns and ``difference``, 'MISSING' (from ``right``), 'EXTRA' or 'CHANGED'.

    ``by`` is a key column with few values, such as a date, and the tables have
    the same columns. Null equals null. Equal days cost one scan of each table
    and no join.
    """
    others = [c for c in left.columns if c not in keys]
    open_ranges = F.broadcast(differing_ranges(left, right, keys, by, ranges))  # at most `ranges` for each day

    def opened(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumn("key_range", key_range(keys, ranges)).join(open_ranges, [by, "key_range"], "left_semi")
        return rows.select(*keys, F.struct(*others).alias(name))

    joined = opened(left, "_left").join(opened(right, "_right"), list(keys), "full_outer")
    same = rows_equal([F.col(f"_left.{c}") for c in others], [F.col(f"_right.{c}") for c in others])
    difference = F.when(F.col("_right").isNull(), "MISSING").when(F.col("_left").isNull(), "EXTRA").when(~same, "CHANGED")
    return joined.select(*keys, difference.alias("difference")).where("difference IS NOT NULL")
