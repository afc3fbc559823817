"""Repair of a copy: bring the rows it misses or holds differently into line with its origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.operators.diff import rows_equal
from twinsync.operators.upsert import upsert
from twinsync.sources.store import KeyspaceStore, TableRef


class RepairIncomplete(RuntimeError):
    """Rows still differ after a repair, e.g. because another job wrote meanwhile."""


def rows_to_repair(store: KeyspaceStore, origin: TableRef, target: TableRef) -> DataFrame:
    """Origin rows that the target lacks (action 'ADDED') or holds with other values ('REPLACED').

    Columns: ``row``, the whole origin row, and ``action``. Null equals null,
    and a null struct differs from a struct of nulls.
    """
    keys = list(target.key)
    rows = store.read(origin)
    others = [c for c in rows.columns if c not in keys]
    held = store.read(target).select(*keys, F.struct(*others).alias("held"))
    same = rows_equal([F.col(f"row.{c}") for c in others], [F.col(f"held.{c}") for c in others])
    action = F.when(F.col("held").isNull(), "ADDED").when(~same, "REPLACED")
    return (rows.select(*keys, F.struct(*rows.columns).alias("row")).join(held, keys, "left")
            .select("row", action.alias("action")).where("action IS NOT NULL"))


def repair_copy(store: KeyspaceStore, origin: str, target: str) -> DataFrame:
    """Add the rows that ``target`` lacks and replace those that differ from ``origin``.

    Nothing is deleted, and only differing rows are written: in a target
    partitioned by date, other days keep their files. The tables are compared
    again afterwards. Returns the target read back with the column ``action``:
    'ADDED', 'REPLACED' or 'KEPT'.
    """
    source, copy = store.require(origin), store.require(target)
    keys = list(copy.key)
    location = store.staging_location("repair")
    rows_to_repair(store, source, copy).write.parquet(location)
    repairs = store.spark.read.parquet(location)
    if not repairs.isEmpty():
        upsert(store, repairs.select("row.*"), copy)
        if not rows_to_repair(store, source, copy).isEmpty():
            raise RepairIncomplete(f"{target} still differs from {origin}")
    actions = repairs.select(*[f"row.{k}" for k in keys], "action")
    after = store.read(copy)
    return after.join(actions, keys, "left").select(
        *after.columns, F.coalesce("action", F.lit("KEPT")).alias("action"))
