"""Run-log analysis: what earlier backfill runs did, missed or failed.

All of these are aggregates and joins over the parsed log (one row per
distinct ``(run_id, line_no)``) and the planned jobs of the manifests. They
run as partial + final aggregates, so a run or target with many lines costs
no extra shuffle volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsync.functions.conditions import check_conditions, date_histogram, evaluate_slices
from twinsync.functions.manifest import plan_jobs
from twinsync.functions.runlog import parse_lines, parse_run_log
from twinsync.plans.copy import CopyJob, execute_jobs
from twinsync.sources.store import KeyspaceStore


def _status_count(name: str) -> Column:
    return F.count_if(F.col("status") == name).cast("bigint")


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: manifest, time span and line counts by parsed status."""
    parsed = parse_lines(log.dropDuplicates(["run_id", "line_no"]))
    return parsed.groupBy("run_id").agg(
        F.max("manifest_id").alias("manifest_id"),
        F.min("written_at").alias("started_at"),
        F.max("written_at").alias("ended_at"),
        F.count(F.lit(1)).alias("lines"),
        _status_count("SUCCESS").alias("successes"),
        _status_count("FAILED").alias("failures"),
        _status_count("SKIPPED").alias("skipped"),
        _status_count("UNPARSED").alias("unparsed"),
    )


def run_manifests(log: DataFrame) -> DataFrame:
    """Each run's manifest: the run's non-null manifest_id (run_id, manifest_id)."""
    return (log.groupBy("run_id").agg(F.max("manifest_id").alias("manifest_id"))
            .where(F.col("manifest_id").isNotNull()))


def _valid_plan(manifests: DataFrame) -> DataFrame:
    plan = plan_jobs(manifests)
    invalid = plan.where(F.col("status") == "INVALID").select("manifest_id")
    return plan.where(F.col("status") != "INVALID").join(invalid, "manifest_id", "left_anti")


def detect_stopped_runs(log: DataFrame, manifests: DataFrame) -> DataFrame:
    """Runs that logged fewer lines than their manifest plans."""
    invalid = plan_jobs(manifests).where(F.col("status") == "INVALID").select("manifest_id")
    valid_ids = manifests.select("manifest_id").join(invalid, "manifest_id", "left_anti")
    planned = (_valid_plan(manifests).groupBy("manifest_id")
               .agg(F.count(F.lit(1)).alias("planned_lines")))
    logged = (log.groupBy("run_id")
              .agg(F.max("manifest_id").alias("manifest_id"),
                   F.count_distinct("line_no").alias("logged_lines"))
              .where(F.col("manifest_id").isNotNull()))
    return (logged.join(valid_ids, "manifest_id")
            .join(planned, "manifest_id", "left")
            .select("run_id", "manifest_id", "logged_lines",
                    F.coalesce("planned_lines", F.lit(0)).cast("bigint").alias("planned_lines"))
            .where(F.col("logged_lines") < F.col("planned_lines")))


def latest_job_status(log: DataFrame) -> DataFrame:
    """Latest SUCCESS/FAILED outcome per (target, condition), with tallies."""
    parsed = parse_run_log(log).where(F.col("status").isin("SUCCESS", "FAILED"))
    order = F.struct("logged_at", "run_id", "line_no")
    return parsed.groupBy("target", "condition").agg(
        F.max_by(F.struct("status", "logged_at"), order).alias("_last"),
        _status_count("SUCCESS").alias("successes"),
        _status_count("FAILED").alias("failures"),
    ).select("target", "condition", F.col("_last.status").alias("last_status"),
             F.col("_last.logged_at").alias("last_at"), "successes", "failures")


def failure_summary(log: DataFrame) -> DataFrame:
    """Failed jobs per (target, exit_code): lines, runs, first and last time."""
    failed = parse_run_log(log).where(F.col("status") == "FAILED")
    return failed.groupBy("target", "exit_code").agg(
        F.count(F.lit(1)).alias("failed_lines"),
        F.count_distinct("run_id").alias("runs"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def resume_jobs(log: DataFrame, manifests: DataFrame) -> DataFrame:
    """Planned jobs of logged manifests that no SUCCESS line has covered yet."""
    runs = run_manifests(log)
    logged_ids = log.where(F.col("manifest_id").isNotNull()).select("manifest_id").distinct()
    planned = (_valid_plan(manifests).where(F.col("status") == "PLANNED")
               .join(logged_ids, "manifest_id", "left_semi"))
    done = (parse_run_log(log).where(F.col("status") == "SUCCESS")
            .join(runs, "run_id")
            .select("manifest_id", "target", "condition").distinct())
    return (planned.join(done, ["manifest_id", "target", "condition"], "left_anti")
            .select("manifest_id", "entry_no", "condition_no", "origin", "target", "condition"))


def uncovered_dates(spark: SparkSession, log: DataFrame, origin: DataFrame, target: str,
                    date_col: str = "as_of_date") -> DataFrame:
    """Dates of ``origin`` that no successful logged copy into ``target`` covered.

    Distinct covering conditions (small metadata) are checked on the driver
    and evaluated on the origin's date histogram, not on its rows.
    """
    covering = (parse_run_log(log)
                .where((F.col("status") == "SUCCESS") & (F.lower("target") == target.lower()))
                .select("condition").distinct().collect())
    checks = check_conditions(spark, [r[0] for r in covering], date_col)
    valid = [t for t, c in checks.items() if c.valid]
    covered = evaluate_slices(spark, origin, valid, date_col).slice_filter(valid)
    return (date_histogram(origin, date_col)
            .where(~F.coalesce(covered, F.lit(False)))
            .select(date_col, F.col("_rows").alias("origin_rows")))


def retry_failed(store: KeyspaceStore, log: DataFrame, max_attempts: int = 3,
                 date_col: str = "as_of_date") -> DataFrame:
    """Rerun every job whose latest logged outcome is FAILED.

    Each job is attempted up to ``max_attempts`` times; succeeded slices are
    upserted into their targets (all jobs of one target in one write).
    """
    failed = (latest_job_status(log).where(F.col("last_status") == "FAILED")
              .select("target", "condition").orderBy("target", "condition").collect())
    jobs = []
    for r in failed:
        target = r["target"]
        origin = target[: -len("_copy")] if target.endswith("_copy") else None
        job = CopyJob(origin, target, r["condition"])
        if origin is None:
            job.status, job.error, job.attempts = "FAILED", "target has no _copy suffix", max_attempts
        jobs.append(job)
    execute_jobs(store, jobs, date_col, max_attempts=max_attempts)
    rows = [(j.target, j.condition, j.origin, j.status, j.attempts, j.rows_matched) for j in jobs]
    return store.spark.createDataFrame(
        rows, "target string, condition string, origin string, status string, "
              "attempts int, rows_matched bigint")
