"""Gapless ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def rank_within(rows: DataFrame, keys: list[str], order: list[Column], rank: str) -> DataFrame:
    """Add `rank`, a gapless number from 0 among the rows that share `keys`.

    A group is dealt into buckets by a hash of `order`, so a group that holds a
    third of all rows is numbered by many tasks. Ranks follow the buckets, then
    `order`; they depend on the rows alone. Rows that are equal in `order` are
    interchangeable and get adjacent ranks. `rows` is evaluated twice: pass a
    written table where it is costly. Null keys form a group of their own.
    """
    buckets = max(1, -(-rows.count() // ROWS_PER_BUCKET))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    if buckets == 1:
        return dealt.withColumn(rank, F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)).cast("long") - 1).drop("_bucket")
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
        .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    placed = dealt.join(starts, [*same, F.col("_bucket") == F.col("_b")])
    local = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    return placed.withColumn(rank, F.col("_start") + local - 1).drop("_bucket", "_b", "_start", *[f"_key_{k}" for k in keys])
