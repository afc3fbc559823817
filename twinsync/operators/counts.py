"""Counting and count reconciliation.

Counts run as partial + final hash aggregates: each task reduces its rows to
one partial count per group before the shuffle, so a hot group (one book
holding a third of the rows) costs no more shuffle volume than a cold one.
Two-table comparisons tag the rows of both sides and count them in a single
aggregate over the union, so both scans feed one job.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsync.operators.slices import predicate_column


def count_where(df: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """One row ``row_count``: rows where the predicate is true (None: all rows)."""
    return df.where(predicate_column(predicate)).agg(F.count(F.lit(1)).alias("row_count"))


def _tagged(left: DataFrame, right: DataFrame, predicate, by: Sequence[str]) -> DataFrame:
    pred = predicate_column(predicate)
    cols = [F.col(c) for c in by]
    return (left.where(pred).select(*cols, F.lit(True).alias("_left"))
            .unionByName(right.where(pred).select(*cols, F.lit(False).alias("_left"))))


def _verdict(df: DataFrame, left: str, right: str) -> DataFrame:
    return (df.withColumn("counts_equal", F.col(left) == F.col(right))
              .withColumn("abs_diff", F.abs(F.col(left) - F.col(right))))


def compare_counts(left: DataFrame, right: DataFrame,
                   predicate: str | Column | None = None) -> DataFrame:
    """One row: left_count, right_count, counts_equal, abs_diff.

    Only counts are compared, with no tolerance: different rows can give
    equal counts. Swapping the inputs swaps the counts and keeps abs_diff.
    """
    tagged = _tagged(left, right, predicate, [])
    counts = tagged.agg(
        F.count_if(F.col("_left")).alias("left_count"),
        F.count_if(~F.col("_left")).alias("right_count"),
    )
    return _verdict(counts, "left_count", "right_count")


def compare_grouped_counts(left: DataFrame, right: DataFrame, by: Sequence[str],
                           predicate: str | Column | None = None,
                           left_name: str = "origin_count",
                           right_name: str = "copy_count") -> DataFrame:
    """Per group present on either side: both counts (0 when absent) and verdict."""
    tagged = _tagged(left, right, predicate, by)
    counts = tagged.groupBy(*by).agg(
        F.count_if(F.col("_left")).alias(left_name),
        F.count_if(~F.col("_left")).alias(right_name),
    )
    return _verdict(counts, left_name, right_name)
