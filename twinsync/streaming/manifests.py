"""Streaming manifest runner: run each submitted manifest as it arrives.

Arriving manifests are planned and executed per micro-batch in submission
order (all jobs of a batch aimed at one target share one write). Finished
manifest ids, report rows and quarantined manifests are kept in work tables
partitioned by batch. A batch replayed after a stop writes the same partitions
again, so each manifest is recorded once, wherever the stop fell; running it
again does not change the target tables. Invalid manifests are set aside in
the quarantine table and the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.functions.manifest import quarantine
from twinsync.operators.upsert import session_conf
from twinsync.plans.manifests import ALL_REPORT_SCHEMA, run_all_manifests
from twinsync.sources.store import KeyspaceStore
from twinsync.streaming.mirror import run_until_caught_up


def manifest_runner(store: KeyspaceStore, manifests: DataFrame, checkpoint: str,
                    date_col: str = "as_of_date") -> tuple[str, str, str]:
    """Run a manifest stream to the end of what is available.

    Returns the identifiers of the report, finished-manifest and quarantine
    work tables.
    """
    def by_batch(name: str, schema: str):
        return store.work_table(name, f"{schema}, batch_id bigint", ["manifest_id"], ["batch_id"])

    report = by_batch("manifest_report", ALL_REPORT_SCHEMA)
    done = by_batch("manifests_done", "manifest_id bigint")
    held = by_batch("manifests_quarantined", "manifest_id bigint, reason string, body string")
    spark = store.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.table(done.ident).where(F.col("batch_id") < batch_id).select("manifest_id")
        fresh = batch.join(earlier, "manifest_id", "left_anti")
        if fresh.isEmpty():
            return
        outcomes = ((held, quarantine(fresh)), (report, run_all_manifests(store, fresh, date_col)),
                    (done, batch.select("manifest_id").distinct()))
        mode = ("spark.sql.sources.partitionOverwriteMode", "dynamic")
        with session_conf(spark, *mode), session_conf(batch.sparkSession, *mode):  # a batch has its own session
            for table, rows in outcomes:
                rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.insertInto(table.ident, overwrite=True)

    run_until_caught_up(manifests, apply, checkpoint)
    return report.ident, done.ident, held.ident
