"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and `most`, as close to 1 as possible in
relative entropy while every source's expected words meet its target. The
solution tilts rates exponentially by document size, with one dual variable per
source, which Newton steps find. Rates are then rounded into whole copies.

Rates depend only on source and size, so the solver works on counts by source
and size, and the documents take part only in the first count and the last join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsync.llm.ranks import rank_within
from twinsync.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WIDEST = 1e4  # bound of the dual variables; rates are 0 or `most` beyond it


def on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on `source`, with null as a source of its own."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add `target` to `sources` (source, source_size).

    Sources in code point order, null last, weigh `weights` in turn and share
    all words. A target stops at `most` times its source; what is over goes to
    the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    shared = weighed.withColumn("share", (total - stopped) / others).withColumn("nth", F.row_number().over(fill))
    free = F.when(F.col("weight") * F.col("share") <= F.col("limit"), F.struct("nth", "share"))
    level = F.min(free).over(Window.partitionBy(F.lit(1)))["share"]  # the first source that stays below its limit sets it for the rest
    return shared.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))).select("source", "source_size", "target")


def tilted_rate(dual: Column, size: Column, most: int) -> Column:
    return most / (1 + (most - 1) * F.exp(-F.least(F.greatest(dual * size, F.lit(-500.0)), F.lit(500.0))))


def solve_duals(cells: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-6, rounds: int = 12) -> DataFrame:
    """One dual variable per source, by Newton steps kept inside a shrinking bracket."""
    mean = cells.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
    state = on_source(targets, mean).select("source", "source_size", "target", "scale", F.lit(0.0).alias("dual"), F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"), F.lit(1.0).alias("miss"))
    size, words = F.col("size") / F.col("scale"), F.col("n") * F.col("size")
    keys = ["source", "source_size", "target", "scale", "dual", "low", "high"]
    for _ in range(rounds):
        for _ in range(4):
            rate = tilted_rate(F.col("dual"), size, most)
            sums = on_source(cells, state).groupBy(*keys).agg(F.sum(words * rate).alias("got"), F.sum(words * size * rate * (1 - rate / most)).alias("slope"))
            below = F.col("got") < F.col("target")
            sums = sums.withColumn("low", F.when(below, F.col("dual")).otherwise(F.col("low"))).withColumn("high", F.when(below, F.col("high")).otherwise(F.col("dual")))
            newton = F.col("dual") + F.try_divide(F.col("target") - F.col("got"), F.col("slope"))
            inside = (newton > F.col("low")) & (newton < F.col("high"))
            state = sums.select("source", "source_size", "target", "scale", F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("dual"), "low", "high", (F.abs(F.col("got") - F.col("target")) / F.col("target")).alias("miss"))
        state = staged(state, "duals")
        if (state.agg(F.max(F.when(F.col("target") < F.col("source_size") * most * (1 - tolerance), F.col("miss")))).first()[0] or 0) < tolerance:
            break
    return state


def round_copies(cells: DataFrame, duals: DataFrame, most: int) -> DataFrame:
    """Copies for all documents of a source and size together, with each source's words near its target."""
    at_limit = F.col("target") >= F.col("source_size") * most * (1 - 1e-9)
    rate = F.when(at_limit, F.lit(float(most))).otherwise(tilted_rate(F.col("dual"), F.col("size") / F.col("scale"), most))
    large_first = Window.partitionBy("source").orderBy(F.col("size").desc())  # a source has one row per size
    expected = on_source(cells, duals.select("source", "source_size", "target", "scale", "dual")).withColumn("expected", F.col("n") * rate)
    so_far = F.round(F.sum("expected").over(large_first), 6)
    placed = expected.withColumn("so_far", F.floor(so_far + 0.5)).withColumn("copies", F.col("so_far") - F.coalesce(F.lag("so_far").over(large_first), F.lit(0)))
    placed = placed.withColumn("copies", F.least(F.greatest("copies", F.lit(0)), F.col("n") * most)).select("source", "size", "n", "target", "copies")
    for _ in range(2):  # rounding leaves a source a few words off: change the copies of the size that mends most of it
        whole = Window.partitionBy("source")
        short = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)
        change = F.least(F.greatest(F.round(F.col("short") / F.col("size")), -F.col("copies")), F.col("n") * most - F.col("copies"))
        tried = placed.withColumn("short", short).withColumn("change", change.cast("long"))
        best = F.min(F.struct(F.abs(F.col("short") - F.col("change") * F.col("size")), F.abs("change"), F.col("size"))).over(whole)
        placed = tried.withColumn("best", best["size"]).withColumn("copies", F.col("copies") + F.when(F.col("size") == F.col("best"), F.col("change")).otherwise(0)).drop("short", "change", "best")
    return placed.select("source", "size", "n", F.col("copies").cast("long").alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """Copies of each document in the mix: doc_id, the columns named in `carry`, source, size (words), source_size, target, copies, taken.

    A document without words has size 0 and no copies. Repeated rows count one
    by one. The same rows always give the same mix.
    """
    sizes = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carry, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    cells = staged(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "cells")
    targets = staged(source_targets(cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, most), "targets")
    worded = cells.where("size > 0")
    copies = staged(round_copies(worded, solve_duals(worded, targets, most), most), "copies")
    ranked = on_source(rank_within(sizes, ["source", "size"], [F.xxhash64("doc_id"), F.col("doc_id")], "nth"), targets)
    share = copies.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "n", F.col("copies").alias("_copies"))
    found = ranked.join(share, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
    own = F.coalesce(F.floor(F.col("_copies") / F.col("n")) + (F.col("nth") < F.col("_copies") % F.col("n")).cast("long"), F.lit(0))
    return found.withColumn("copies", own).select("doc_id", *carry, "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
