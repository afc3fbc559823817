"""Migration of a folder of manifest files: create twins, copy every slice, compare counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.functions.conditions import evaluate_slices
from twinsync.plans.manifests import ALL_REPORT_SCHEMA, clone_targets, run_all_manifests
from twinsync.sources.store import KeyspaceStore, matching_paths

SUMMARY_SCHEMA = ("origin string, target string, created boolean, jobs bigint, failed_jobs bigint, "
                  "origin_count bigint, target_count bigint, counts_equal boolean, abs_diff bigint")


def manifest_files(store: KeyspaceStore, folder: str, keyspace: str) -> DataFrame:
    """The ``*.json`` files of a folder as manifests of one keyspace, empty files included."""
    spark = store.spark
    if not matching_paths(spark, folder):
        raise FileNotFoundError(folder)
    names = sorted(p.rsplit("/", 1)[1] for p in matching_paths(spark, f"{folder.rstrip('/')}/*.json"))
    files = spark.createDataFrame(list(enumerate(names)), "manifest_id bigint, file string")
    bodies = (spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
              .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("body")))
    return files.join(bodies, "file", "left").select(
        "manifest_id", "file", F.lit(keyspace).alias("keyspace"), F.coalesce("body", F.lit("")).alias("body"),
        F.lit(None).cast("timestamp").alias("submitted_at"))


def rows_in_slices(store: KeyspaceStore, table: str, conditions: list[str], date_col: str) -> int:
    """Rows of a table that meet any of the valid conditions, each row once."""
    if not conditions or not store.has_storage(store.require(table)):
        return 0
    rows = store.read(table)
    if date_col not in rows.columns:
        return 0
    return rows.where(evaluate_slices(store.spark, rows, conditions, date_col).slice_filter(conditions)).count()


def migrate_folder(store: KeyspaceStore, folder: str, keyspace: str, date_col: str = "as_of_date") -> DataFrame:
    """Run every manifest file of ``folder`` against ``keyspace`` as one migration.

    Missing twins of existing origins are created empty, every valid slice is
    copied, and each job, skipped entry and invalid file is recorded in the
    table ``migration_jobs``. Returns one row per target with planned jobs:
    how many there were and failed, and the rows of origin and target in its
    valid slices. A target without an origin has no counts.
    """
    files, location = manifest_files(store, folder, keyspace), store.staging_location("manifests")
    files.write.parquet(location)  # many small files are opened once
    manifests = store.spark.read.schema(files.schema).parquet(location)
    created = {f"{r['keyspace']}.{r['target']}".lower()
               for r in clone_targets(store, manifests).where("outcome = 'CREATED'").collect()}
    report = run_all_manifests(store, manifests, date_col)
    record = store.work_table("migration_jobs", f"file string, {ALL_REPORT_SCHEMA}", ["file", "entry_no", "condition_no"])
    (report.join(manifests.select("manifest_id", "file"), "manifest_id")
     .select(*store.spark.table(record.ident).columns).write.insertInto(record.ident))
    done = F.col("status") == "SUCCESS"
    targets = (report.where(done | (F.col("status") == "FAILED"))
               .groupBy(F.lower("origin").alias("origin"), F.lower("target").alias("target"))
               .agg(F.count("*").alias("jobs"), F.count_if(~done).alias("failed_jobs"),
                    F.collect_set(F.when(done, F.col("condition"))).alias("conditions")))
    rows = []
    for t in targets.collect():
        counts = (None, None, None, None)
        if store.exists(t["origin"]):
            left, right = (rows_in_slices(store, t[side], t["conditions"], date_col) for side in ("origin", "target"))
            counts = (left, right, left == right, abs(left - right))
        rows.append((t["origin"], t["target"], t["target"] in created, t["jobs"], t["failed_jobs"], *counts))
    return store.spark.createDataFrame(rows, SUMMARY_SCHEMA)
