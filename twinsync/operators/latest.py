"""Upserts in which the row or cell written last wins, whatever order rows arrive in."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsync.operators.upsert import upsert
from twinsync.sources.store import KeyspaceStore, TableRef


def last_written(rows: DataFrame, keys: Sequence[str], written: Sequence[str]) -> DataFrame:
    """The row of each key with the greatest ``written`` columns, null being the least.

    Rows are reduced before the shuffle, so a key that holds many rows sends
    one from each task.
    """
    row = F.max_by(F.struct(*rows.columns), F.struct(*written)).alias("row")
    return rows.groupBy(*[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)]).agg(row).select("row.*")


def upsert_last_written(store: KeyspaceStore, incoming: DataFrame, target: TableRef,
                        written: Sequence[str]) -> None:
    """Upsert ``incoming``, keeping for each key of ``target`` the row written last.

    ``written`` orders the rows of a key and must tell them apart. Batches may
    then come in any order, and more than once.
    """
    keys = list(target.key)
    held = store.read(target).join(incoming.select(*keys), keys, "left_semi")
    upsert(store, last_written(incoming.unionByName(held), keys, written), target, known_unique=True)


def newest_cell(left: Column, right: Column) -> Column:
    """The cell written later of two ``struct<value, write_time, ttl>``.

    Of cells written at the same microsecond the greater value wins (text by
    its UTF-8 bytes), then the longer time to live, null being the longest. A
    cell without a value or a write time is empty and never replaces another;
    two empty ones give null.
    """
    def ranked(cell: Column) -> Column:
        return F.when(cell["value"].isNotNull() & cell["write_time"].isNotNull(), F.struct(
            cell["write_time"].alias("write_time"), cell["value"].alias("value"), cell["ttl"].isNull().alias("endless"), cell["ttl"].alias("ttl")))

    newest = F.greatest(ranked(left), ranked(right))
    return F.when(newest.isNotNull(), F.struct(
        newest["value"].alias("value"), newest["write_time"].alias("write_time"), newest["ttl"].alias("ttl")))


def merge_cells(incoming: DataFrame, held: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows with each cell replaced by the held one where that was written later."""
    cells = [c for c in incoming.columns if c not in keys]
    other = held.select(*keys, F.struct(*cells).alias("held"))
    return (incoming.select(*keys, F.struct(*cells).alias("sent")).join(other, list(keys), "left")
            .select(*keys, *[newest_cell(F.col(f"sent.{c}"), F.col(f"held.{c}")).alias(c) for c in cells])
            .select(*incoming.columns))
