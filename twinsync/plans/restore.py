"""Restore a lost table from backups, as it stood at a given moment."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsync.operators.clone import clone_table
from twinsync.operators.latest import last_written
from twinsync.sources.external import Extract
from twinsync.sources.store import KeyspaceStore, TableExists, split_name


def restore_to_time(store: KeyspaceStore, like: str, target: str, backups: Sequence[Extract], schema: StructType,
                    moment: dt.datetime, written: str = "updated_at") -> DataFrame:
    """Create ``target`` with the definition of ``like`` and the rows that ``backups`` held at ``moment``.

    A backed-up row counts if it was written at or before that moment, or at an
    unknown time. Of rows with the same key, the one written last wins (an
    unknown time is the earliest), and of equal ones that of the later backup
    in the list. Backups record no deletions, so deleted rows return.

    All backups are read before the table is made: one that is missing or
    unreadable fails the restore and leaves nothing. Returns the table read back.
    """
    if store.exists(target):
        raise TableExists(f"table {target!r} already exists")
    spark, origin, (keyspace, table) = store.spark, store.require(like), split_name(target)
    columns, parts = store.read(origin).schema, store.partition_columns(origin)
    rows = reduce(DataFrame.unionAll, [
        backup.read(spark, schema).withColumn("_backup", F.lit(n)) for n, backup in enumerate(backups)])
    known = rows.where(F.col(written).isNull() | (F.col(written) <= F.lit(moment)))
    restored = last_written(known, origin.key, [written, "_backup"]).select(*columns.names).to(columns)
    location = store.new_location(replace(origin, keyspace=keyspace, table=table))
    restored.write.partitionBy(*parts).parquet(location)
    clone_table(store, like, target)
    ref = store.require(target)
    spark.sql(f"ALTER TABLE {ref.ident} SET LOCATION '{location}'")
    if parts:
        spark.catalog.recoverPartitions(ref.ident)
    spark.catalog.refreshTable(ref.ident.replace("`", ""))
    return store.read(ref)
