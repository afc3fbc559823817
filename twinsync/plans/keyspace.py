"""Clone of a whole keyspace, rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.sources.store import KeyspaceStore, TableExists, TableNotFound


def clone_keyspace(store: KeyspaceStore, origin: str, target: str) -> DataFrame:
    """Create every table of keyspace ``origin`` in keyspace ``target`` and copy all rows.

    Fails before creating anything if ``target`` already has one of the
    tables. Returns one row per new table: its definition read back, the row
    counts of both tables and their comparison.
    """
    tables = [t for t in store.tables() if t.keyspace.lower() == origin.lower()]
    if not tables:
        raise TableNotFound(f"keyspace {origin!r} has no tables")
    taken = [t.table for t in tables if store.exists(f"{target}.{t.table}")]
    if taken:
        raise TableExists(f"keyspace {target!r} already has {', '.join(sorted(taken))}")
    store.register(store.definitions().where(F.lower("keyspace") == origin.lower())
                   .withColumns({"keyspace": F.lit(target), "ddl": F.lit(None).cast("string")}))
    counts = []
    for table in tables:
        clone = store.require(f"{target}.{table.table}")
        store.create_storage(clone, like=table)
        if store.has_storage(table):
            columns = store.spark.table(clone.ident).columns
            store.read(table).select(*columns).write.insertInto(clone.ident)
        counts.append((clone.table, store.read(table).count(), store.read(clone).count()))
    counted = store.spark.createDataFrame(counts, "table_name string, origin_count bigint, target_count bigint")
    return (store.definitions().where(F.lower("keyspace") == target.lower()).join(counted, "table_name")
            .select("keyspace", "table_name", "columns", "partition_key", "clustering_key", "comment", "default_ttl",
                    "origin_count", "target_count",
                    (F.col("origin_count") == F.col("target_count")).alias("counts_equal"),
                    F.abs(F.col("origin_count") - F.col("target_count")).alias("abs_diff")))
