"""Reconciliation reports between an origin and its copy.

Counts per group use one tagged union and one partial + final aggregate;
estimates use HyperLogLog++ sketches (``approx_count_distinct``), merged
per partition before the shuffle; the sampled check broadcasts only the keys
of a sample whose size is counted before it is broadcast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import (
    AnalysisException, ArithmeticException, DateTimeException, IllegalArgumentException,
    NumberFormatException, SparkRuntimeException)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.operators.counts import compare_grouped_counts
from twinsync.operators.diff import rows_equal
from twinsync.sources.store import KeyspaceStore

#: What Spark raises for a predicate that doesn't fit a table or its values. Lost executors and files raise others.
BAD_PREDICATE = (AnalysisException, ArithmeticException, DateTimeException, IllegalArgumentException,
                 NumberFormatException, SparkRuntimeException)


def grouped_count_reconcile(origin: DataFrame, copy: DataFrame, by: Sequence[str],
                            only_differences: bool = False) -> DataFrame:
    """Per group in either table: origin_count, copy_count, counts_equal, abs_diff."""
    out = compare_grouped_counts(origin, copy, by)
    return out.where(~F.col("counts_equal")) if only_differences else out


def approx_distinct_compare(origin: DataFrame, copy: DataFrame, column: str,
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``column`` values on each side (one row)."""
    tagged = (origin.select(F.col(column).alias("_v"), F.lit(True).alias("_left"))
              .unionByName(copy.select(F.col(column).alias("_v"), F.lit(False).alias("_left"))))
    return tagged.agg(
        F.approx_count_distinct(F.when(F.col("_left"), F.col("_v")), rsd).cast("double")
        .alias("left_estimate"),
        F.approx_count_distinct(F.when(~F.col("_left"), F.col("_v")), rsd).cast("double")
        .alias("right_estimate"),
    )


def approx_distinct_by(origin: DataFrame, copy: DataFrame, by: str, column: str,
                       rsd: float = 0.01) -> DataFrame:
    """Per ``by`` value in either table: estimated distinct ``column`` per side."""
    tagged = (origin.select(by, F.col(column).alias("_v"), F.lit(True).alias("_left"))
              .unionByName(copy.select(by, F.col(column).alias("_v"), F.lit(False).alias("_left"))))
    return tagged.groupBy(by).agg(
        F.approx_count_distinct(F.when(F.col("_left"), F.col("_v")), rsd).cast("double")
        .alias("origin_estimate"),
        F.approx_count_distinct(F.when(~F.col("_left"), F.col("_v")), rsd).cast("double")
        .alias("copy_estimate"),
    )


def sampled_mismatch(origin: DataFrame, copy: DataFrame, keys: Sequence[str],
                     min_keys: int = 10_000, seed: int = 7) -> DataFrame:
    """Share of a uniform key sample of ``origin`` missing from or differing in ``copy``.

    A Bernoulli sample sized for ~1.2 x ``min_keys`` is drawn; if it falls
    short it is redrawn larger, so at least ``min_keys`` keys (or all) are
    used. The sample's keys cut the copy down before the exact row comparison.
    """
    total = origin.count()
    fraction = 1.0 if total <= min_keys else min(1.0, 1.2 * min_keys / total)
    while True:
        sample = origin.where(F.rand(seed) < F.lit(fraction)) if fraction < 1.0 else origin
        size = sample.count()
        if size >= min(min_keys, total) or fraction >= 1.0:
            break
        fraction = min(1.0, fraction * 1.5)
        seed += 1
    compare = [c for c in origin.columns if c not in keys]
    near = copy.join(sample.select(*keys), list(keys), "left_semi")
    o = sample.select(*keys, F.struct(*compare).alias("_o"))
    c = near.select(*keys, F.struct(*compare).alias("_c"), F.lit(True).alias("_in_c"))
    joined = o.join(c, list(keys), "left")
    same = F.col("_in_c").isNotNull() & rows_equal(
        [F.col(f"_o.{x}") for x in compare], [F.col(f"_c.{x}") for x in compare])
    return joined.agg(
        F.count(F.lit(1)).alias("sampled_keys"),
        (F.count_if(~same) / F.count(F.lit(1))).cast("double").alias("mismatch_rate"),
    )


def count_requests(store: KeyspaceStore, requests: DataFrame) -> DataFrame:
    """Run queued count comparisons (request_id, left_table, right_table, predicate).

    The request queue is a small fixed table. Each table referenced by any
    request is scanned once: all of its requests' predicates become
    ``count_if`` columns of one aggregate. A predicate that fails on a table
    (unknown column, bad syntax, bad literal) is isolated by evaluating that
    table's predicates one by one, and its request is FAILED.
    """
    spark = store.spark
    reqs = requests.select("request_id", "left_table", "right_table", "predicate") \
        .orderBy("request_id").collect()
    status: dict[int, str] = {}
    per_table: dict[str, list] = {}
    for r in reqs:
        refs = [store.resolve(r["left_table"]), store.resolve(r["right_table"])]
        if None in refs:
            status[r["request_id"]] = "FAILED"
            continue
        for ref in refs:
            per_table.setdefault(ref.name, []).append(r)
    counts: dict[tuple[int, str], int | None] = {}
    for name, items in per_table.items():
        df = store.read(name)
        exprs = {}
        for r in items:
            try:
                pred = F.lit(True) if r["predicate"] is None else F.expr(r["predicate"])
                df.select(pred).schema
                exprs[r["request_id"]] = pred
            except BAD_PREDICATE:
                counts[(r["request_id"], name)] = None
        if not exprs:
            continue
        ids = list(exprs)
        try:
            row = df.agg(*[F.count_if(exprs[i]).alias(f"c{n}") for n, i in enumerate(ids)]).collect()[0]
            for n, i in enumerate(ids):
                counts[(i, name)] = int(row[f"c{n}"])
        except BAD_PREDICATE:
            for i in ids:
                try:
                    counts[(i, name)] = int(df.agg(F.count_if(exprs[i])).collect()[0][0])
                except BAD_PREDICATE:
                    counts[(i, name)] = None
    rows = []
    for r in reqs:
        rid = r["request_id"]
        if status.get(rid) == "FAILED":
            rows.append((rid, "FAILED", None, None, None, None))
            continue
        left = counts.get((rid, store.resolve(r["left_table"]).name))
        right = counts.get((rid, store.resolve(r["right_table"]).name))
        if left is None or right is None:
            rows.append((rid, "FAILED", None, None, None, None))
        else:
            rows.append((rid, "OK", left, right, left == right, abs(left - right)))
    return spark.createDataFrame(
        rows, "request_id bigint, status string, left_count bigint, right_count bigint, "
              "counts_equal boolean, abs_diff bigint")
