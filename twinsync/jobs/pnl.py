"""Jobs over a folder of P&L keyspace extracts.

The folder holds one Parquet file per table of keyspace ``pnl_ops``
(``trade_pnl``, its twin ``trade_pnl_copy``, ``invoice_ledger``), the
registry of table definitions (``table_catalog``), submitted manifests
(``copy_manifests``), backfill logs (``copy_run_log``) and queued count
comparisons (``compare_requests``). Each job opens its own store over the
folder — origins are attached in place, tables it writes are loaded into a
fresh folder under the session's shared checkpoint folder — runs one library
operation and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsync.functions.conditions import check_conditions, evaluate_slices
from twinsync.functions.manifest import plan_jobs, quarantine
from twinsync.functions.runlog import parse_run_log
from twinsync.operators.clone import catalog_view, clone_table, clone_with_slice
from twinsync.operators.counts import compare_counts, count_where
from twinsync.operators.diff import changed_rows, key_problems, missing_keys, row_diff_summary
from twinsync.operators.slices import filter_rows, slice_any, slice_as_of
from twinsync.operators.upsert import upsert
from twinsync.plans.catalog import twin_ddl, twin_schema_check
from twinsync.plans.chunked import chunked_backfill
from twinsync.plans.copy import copy_slices
from twinsync.plans.manifests import (
    clone_targets, lowest_valid_manifest, outcome_summary, run_all_manifests, run_manifest,
    validate_conditions)
from twinsync.plans.reconcile import (
    approx_distinct_by, approx_distinct_compare, count_requests, grouped_count_reconcile,
    sampled_mismatch)
from twinsync.plans.runlog import (
    detect_stopped_runs, failure_summary, latest_job_status, resume_jobs, retry_failed,
    run_summary, uncovered_dates)
from twinsync.sources.store import KeyspaceStore, mount_extracts
from twinsync.sources.workspace import fresh_workspace
from twinsync.streaming.manifests import manifest_runner
from twinsync.streaming.mirror import (
    with_arrival,
    daily_counts, hourly_failures, late_rows, mirror, upsert_aggregates)

KEYSPACE = "pnl_ops"
ORIGIN = f"{KEYSPACE}.trade_pnl"
COPY = f"{KEYSPACE}.trade_pnl_copy"
INVOICES = f"{KEYSPACE}.invoice_ledger"
DATA_TABLES = ("trade_pnl", "trade_pnl_copy", "invoice_ledger")
DATE_COL = "as_of_date"


def extract_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(extract_path(data_dir, table))


def open_store(spark: SparkSession, data_dir: str, writable: Sequence[str] = (),
               partition_by_date: Sequence[str] = (), registry_writable: bool = False,
               root: str | None = None) -> KeyspaceStore:
    """A store over the folder's extracts.

    ``writable`` lists tables (short names) the job writes; they are loaded
    into the store folder, partitioned by as-of date when listed in
    ``partition_by_date``.
    """
    root = root or fresh_workspace(spark, "store")
    extracts = {f"{KEYSPACE}.{t}": extract_path(data_dir, t) for t in DATA_TABLES}
    return mount_extracts(
        spark,
        extract_path(data_dir, "table_catalog"),
        extracts,
        root,
        writable=[f"{KEYSPACE}.{t}" for t in writable],
        partition_by={f"{KEYSPACE}.{t}": [DATE_COL] for t in partition_by_date},
        registry_writable=registry_writable,
    )


def stream_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table extract read as a file stream, whether it is one file or a folder of them."""
    extract = read_extract(spark, data_dir, table)
    stream = spark.readStream.schema(extract.schema)
    if any(f.endswith(f"/{table}.parquet") for f in extract.inputFiles()):
        return stream.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir.rstrip("/"))
    return stream.parquet(extract_path(data_dir, table))


# --------------------------------------------------------------------------- scans and slices
def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of pnl_ops.trade_pnl, read by qualified name."""
    return open_store(spark, data_dir).read(ORIGIN)


def filter_status(spark: SparkSession, data_dir: str, predicate: str = "status = 'active'") -> DataFrame:
    """P&L rows for which a Spark SQL predicate is true (exact text comparison)."""
    return filter_rows(open_store(spark, data_dir).read(ORIGIN), predicate)


def count_status(spark: SparkSession, data_dir: str, predicate: str | None = "status = 'active'") -> DataFrame:
    """Count of P&L rows meeting a predicate."""
    return count_where(open_store(spark, data_dir).read(ORIGIN), predicate)


def slice_one_day(spark: SparkSession, data_dir: str, condition: str = "= '2025-03-14'") -> DataFrame:
    """P&L rows of one as-of date."""
    return slice_as_of(open_store(spark, data_dir).read(ORIGIN), condition, DATE_COL)


def slice_since(spark: SparkSession, data_dir: str, condition: str = ">= '2025-06-02'") -> DataFrame:
    """P&L rows on or after an as-of date."""
    return slice_as_of(open_store(spark, data_dir).read(ORIGIN), condition, DATE_COL)


def slice_invoice_range(spark: SparkSession, data_dir: str,
                        condition: str = ">= '2025-03-03' AND as_of_date < '2025-03-08'") -> DataFrame:
    """Invoices in a half-open as-of range given as one condition."""
    return slice_as_of(open_store(spark, data_dir).read(INVOICES), condition, DATE_COL)


UNION_CONDITIONS = (">= '2025-06-16'", "= '2025-06-20'", "< '2024-01-05'")


def slice_union_rows(spark: SparkSession, data_dir: str,
                     conditions: Sequence[str] = UNION_CONDITIONS) -> DataFrame:
    """P&L rows meeting any of several overlapping conditions, each once."""
    return slice_any(open_store(spark, data_dir).read(ORIGIN), conditions, DATE_COL)


# --------------------------------------------------------------------------- copies
SLICE_CONDITION = ">= '2025-06-02'"
SLICES = ("= '2024-11-15'", ">= '2025-06-02'", "BETWEEN '2025-06-10' AND '2025-06-13'", "= 'nope'")


def _copy_run(spark, data_dir, conditions, partitioned=False):
    store = open_store(spark, data_dir, writable=["trade_pnl_copy"],
                       partition_by_date=["trade_pnl_copy"] if partitioned else ())
    report = copy_slices(store, ORIGIN, COPY, list(conditions), DATE_COL)
    return store, report


def copy_one_slice(spark: SparkSession, data_dir: str, condition: str = SLICE_CONDITION) -> DataFrame:
    """Upsert one slice of trade_pnl into trade_pnl_copy; the copy read back."""
    store, report = _copy_run(spark, data_dir, [condition])
    return store.read(COPY)


def copy_one_slice_report(spark: SparkSession, data_dir: str, condition: str = SLICE_CONDITION) -> DataFrame:
    """The report row of a one-slice copy."""
    return _copy_run(spark, data_dir, [condition])[1]


def copy_many_slices(spark: SparkSession, data_dir: str, conditions: Sequence[str] = SLICES) -> DataFrame:
    """Upsert several slices in one write; the copy read back."""
    store, report = _copy_run(spark, data_dir, conditions)
    return store.read(COPY)


def copy_many_slices_report(spark: SparkSession, data_dir: str, conditions: Sequence[str] = SLICES) -> DataFrame:
    """Per-condition report of a multi-slice copy."""
    return _copy_run(spark, data_dir, conditions)[1]


def copy_slices_into_partitions(spark: SparkSession, data_dir: str,
                                conditions: Sequence[str] = SLICES) -> DataFrame:
    """Multi-slice copy into a date-partitioned twin, rewriting touched partitions only."""
    store, report = _copy_run(spark, data_dir, conditions, partitioned=True)
    return store.read(COPY)


def sync_since(spark: SparkSession, data_dir: str,
               since: str = "2025-06-01 00:00:00+00:00") -> DataFrame:
    """Upsert every P&L row written since a UTC cut-off into the copy; the copy read back."""
    store = open_store(spark, data_dir, writable=["trade_pnl_copy"])
    cutoff = F.to_timestamp(F.lit(since), "yyyy-MM-dd HH:mm:ssXXX")
    upsert(store, store.read(ORIGIN).where(F.col("updated_at") >= cutoff), store.require(COPY))
    return store.read(COPY)


def chunked_copy(spark: SparkSession, data_dir: str, start: str = "2025-01-02",
                 end: str = "2025-06-30", chunk_days: int = 62) -> DataFrame:
    """Backfill a date range in resumable chunks; the copy read back."""
    store = open_store(spark, data_dir, writable=["trade_pnl_copy"])
    chunked_backfill(store, ORIGIN, COPY, dt.date.fromisoformat(start),
                     dt.date.fromisoformat(end), chunk_days)
    return store.read(COPY)


# --------------------------------------------------------------------------- clones
def clone_pnl(spark: SparkSession, data_dir: str, target: str = f"{KEYSPACE}.trade_pnl_hist") -> DataFrame:
    """Clone trade_pnl's definition under a new name; its registry row and row count."""
    store = open_store(spark, data_dir, registry_writable=True)
    clone_table(store, ORIGIN, target)
    return catalog_view(store, target)


def clone_pnl_with_slice(spark: SparkSession, data_dir: str,
                         target: str = f"{KEYSPACE}.trade_pnl_recent",
                         condition: str = SLICE_CONDITION) -> DataFrame:
    """Clone trade_pnl and load one slice into the new table; the table read back."""
    store = open_store(spark, data_dir, registry_writable=True)
    return clone_with_slice(store, ORIGIN, target, condition, DATE_COL)


def twin_ddl_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation statements for registered tables whose _copy twin is missing."""
    return twin_ddl(open_store(spark, data_dir).definitions())


def check_twin_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered _copy twin checked against its origin."""
    return twin_schema_check(open_store(spark, data_dir).definitions())


def clone_invoices_and_copy(spark: SparkSession, data_dir: str,
                            conditions: Sequence[str] = (">= '2025-06-02'",
                                                         "IN ('2024-12-31', '2025-01-02')")) -> DataFrame:
    """Create invoice_ledger_copy empty, then upsert two slices into it; read back."""
    store = open_store(spark, data_dir, registry_writable=True)
    target = f"{KEYSPACE}.invoice_ledger_copy"
    clone_table(store, INVOICES, target)
    copy_slices(store, INVOICES, target, list(conditions), DATE_COL)
    return store.read(target)


# --------------------------------------------------------------------------- manifests
def _manifests(spark, data_dir):
    return read_extract(spark, data_dir, "copy_manifests")


def plan_manifest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted manifest expanded into jobs, skipped entries and invalid bodies."""
    return plan_jobs(_manifests(spark, data_dir))


def quarantined_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside manifests whose body is not a JSON array; the quarantine read back."""
    store = open_store(spark, data_dir)
    held = store.work_table("quarantined_manifests",
                            "manifest_id bigint, reason string, body string", ["manifest_id"])
    quarantine(_manifests(spark, data_dir)).write.insertInto(held.ident)
    return spark.table(held.ident)


def _one_manifest(spark, data_dir, manifest_id):
    manifests = _manifests(spark, data_dir)
    if manifest_id is None:
        manifest_id = lowest_valid_manifest(manifests)
    store = open_store(spark, data_dir, writable=["trade_pnl_copy"])
    return store, run_manifest(store, manifests, manifest_id, DATE_COL)


def run_one_manifest(spark: SparkSession, data_dir: str, manifest_id: int | None = None) -> DataFrame:
    """Run one manifest (default: lowest valid id); the P&L copy read back."""
    store, report = _one_manifest(spark, data_dir, manifest_id)
    return store.read(COPY)


def run_one_manifest_report(spark: SparkSession, data_dir: str, manifest_id: int | None = None) -> DataFrame:
    """Report of one manifest run, in file order."""
    return _one_manifest(spark, data_dir, manifest_id)[1]


def _all_manifests(spark, data_dir):
    store = open_store(spark, data_dir, writable=["trade_pnl_copy"])
    return store, run_all_manifests(store, _manifests(spark, data_dir), DATE_COL)


def run_every_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all manifests in submission order; the P&L copy read back."""
    store, report = _all_manifests(spark, data_dir)
    return store.read(COPY)


def run_every_manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every job of every manifest."""
    return _all_manifests(spark, data_dir)[1]


def manifest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest: validity, successes, failures, skipped and rows copied."""
    store, report = _all_manifests(spark, data_dir)
    return outcome_summary(_manifests(spark, data_dir), report)


def check_manifest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct planned condition: validity and rows matched per origin."""
    store = open_store(spark, data_dir)
    return validate_conditions(store, _manifests(spark, data_dir),
                               {"trade_pnl_rows": ORIGIN, "invoice_rows": INVOICES}, DATE_COL)


def clone_missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create empty twins for manifest targets that do not exist yet."""
    store = open_store(spark, data_dir, registry_writable=True)
    return clone_targets(store, _manifests(spark, data_dir))


# --------------------------------------------------------------------------- run log
def _log(spark, data_dir):
    return read_extract(spark, data_dir, "copy_run_log")


def parsed_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured outcomes of the backfill log, one per distinct line.

    Lines that match no form are also written aside to a quarantine table
    (run_id, line_no, line) in the store folder.
    """
    store = open_store(spark, data_dir)
    log = _log(spark, data_dir)
    held = store.work_table("unparsed_log_lines", "run_id bigint, line_no int, line string",
                            ["run_id", "line_no"])
    unparsed = parse_run_log(log).where(F.col("status") == "UNPARSED").select("run_id", "line_no")
    (log.dropDuplicates(["run_id", "line_no"]).join(unparsed, ["run_id", "line_no"], "left_semi")
     .select("run_id", "line_no", "line").write.insertInto(held.ident))
    return parse_run_log(log)


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run: manifest, time span and line counts by status."""
    return run_summary(_log(spark, data_dir))


def stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged runs that ended before reporting every planned line."""
    return detect_stopped_runs(_log(spark, data_dir), _manifests(spark, data_dir))


def latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest logged outcome per (target, condition) with tallies."""
    return latest_job_status(_log(spark, data_dir))


def failures_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed jobs per target and exit code."""
    return failure_summary(_log(spark, data_dir))


def jobs_to_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned jobs of logged manifests not yet succeeded."""
    return resume_jobs(_log(spark, data_dir), _manifests(spark, data_dir))


def retry_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun jobs whose latest outcome failed, up to three attempts."""
    store = open_store(spark, data_dir, writable=["trade_pnl_copy"])
    return retry_failed(store, _log(spark, data_dir), 3, DATE_COL)


def uncovered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L as-of dates no successful logged copy into the copy covered."""
    store = open_store(spark, data_dir)
    return uncovered_dates(spark, _log(spark, data_dir), store.read(ORIGIN), COPY, DATE_COL)


# --------------------------------------------------------------------------- reconciliation
def _pair(spark, data_dir):
    store = open_store(spark, data_dir)
    return store, store.read(ORIGIN), store.read(COPY)


def compare_status_counts(spark: SparkSession, data_dir: str,
                          predicate: str | None = "status = 'active'") -> DataFrame:
    """Counts of rows meeting a predicate in origin and copy, with verdict."""
    store, origin, copy = _pair(spark, data_dir)
    return compare_counts(origin, copy, predicate)


def queued_count_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every queued count-comparison request."""
    store = open_store(spark, data_dir)
    return count_requests(store, read_extract(spark, data_dir, "compare_requests"))


def verify_planned_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and copy counts for each valid condition planned for the copy."""
    store, origin, copy = _pair(spark, data_dir)
    plan = plan_jobs(_manifests(spark, data_dir))
    texts = [r[0] for r in plan.where((F.col("status") == "PLANNED")
                                      & (F.lower("target") == COPY.lower()))
             .select("condition").distinct().collect()]
    checks = check_conditions(spark, texts, DATE_COL)
    valid = [t for t, c in checks.items() if c.valid]
    left = evaluate_slices(spark, origin, valid, DATE_COL).counts
    right = evaluate_slices(spark, copy, valid, DATE_COL).counts
    rows = [(t, left[t], right[t], left[t] == right[t], abs(left[t] - right[t])) for t in valid]
    return spark.createDataFrame(rows, "condition string, origin_count bigint, copy_count bigint, "
                                       "counts_equal boolean, abs_diff bigint")


def daily_counts_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and copy row counts per as-of date."""
    store, origin, copy = _pair(spark, data_dir)
    return grouped_count_reconcile(origin, copy, [DATE_COL])


def book_day_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(as-of date, book) pairs whose row counts differ between origin and copy."""
    store, origin, copy = _pair(spark, data_dir)
    return grouped_count_reconcile(origin, copy, [DATE_COL, "book_id"], only_differences=True) \
        .select(DATE_COL, "book_id", "origin_count", "copy_count", "abs_diff")


def status_counts_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and copy row counts per exact status value."""
    store, origin, copy = _pair(spark, data_dir)
    return grouped_count_reconcile(origin, copy, ["status"]) \
        .select("status", "origin_count", "copy_count", "counts_equal")


def keys_missing_from_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin keys the copy lacks, with the origin's updated_at."""
    store, origin, copy = _pair(spark, data_dir)
    return missing_keys(origin, copy, list(store.require(ORIGIN).key), ["updated_at"])


def keys_only_in_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy keys the origin lacks, with the copy's updated_at."""
    store, origin, copy = _pair(spark, data_dir)
    return missing_keys(copy, origin, list(store.require(COPY).key), ["updated_at"])


def rows_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in both tables whose rows differ, naming the differing columns."""
    store, origin, copy = _pair(spark, data_dir)
    return changed_rows(origin, copy, list(store.require(ORIGIN).key))


def diff_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per as-of date: equal, changed, missing and extra keys."""
    store, origin, copy = _pair(spark, data_dir)
    return row_diff_summary(origin, copy, list(store.require(ORIGIN).key), DATE_COL)


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys in each source and target table."""
    store = open_store(spark, data_dir)
    frames = [key_problems(store.read(name), list(store.require(name).key), name.split(".", 1)[1])
              for name in (ORIGIN, COPY, INVOICES)]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def estimate_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trade ids in origin and copy."""
    store, origin, copy = _pair(spark, data_dir)
    return approx_distinct_compare(origin, copy, "trade_id")


def estimate_daily_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trade ids per as-of date in origin and copy."""
    store, origin, copy = _pair(spark, data_dir)
    return approx_distinct_by(origin, copy, DATE_COL, "trade_id")


def sampled_check(spark: SparkSession, data_dir: str, min_keys: int = 10_000) -> DataFrame:
    """Mismatch share estimated from a uniform sample of origin keys."""
    store, origin, copy = _pair(spark, data_dir)
    return sampled_mismatch(origin, copy, list(store.require(ORIGIN).key), min_keys)


# --------------------------------------------------------------------------- streams
def _stream_store(spark, data_dir, writable=("trade_pnl_copy",)):
    return open_store(spark, data_dir, writable=list(writable), partition_by_date=list(writable))


def stream_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trade_pnl into trade_pnl_copy by key; the copy read back."""
    store = _stream_store(spark, data_dir)
    mirror(store, with_arrival(stream_extract(spark, data_dir, "trade_pnl")), store.require(COPY),
           f"{store.root}/_checkpoints/mirror")
    return store.read(COPY)


def stream_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per as-of date row count, book count and latest write, kept from a stream."""
    store = _stream_store(spark, data_dir, ())
    result = store.work_table("daily_counts", "as_of_date date, row_count bigint, book_count bigint, "
                                              "last_updated_at timestamp", [DATE_COL])
    upsert_aggregates(store, daily_counts(stream_extract(spark, data_dir, "trade_pnl")), result,
                      f"{store.root}/_checkpoints/daily_counts")
    return spark.table(result.ident)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per as-of date count of rows written two or more days late, from a stream."""
    store = _stream_store(spark, data_dir, ())
    result = store.work_table("late_rows", "as_of_date date, late_rows bigint, "
                                           "last_updated_at timestamp", [DATE_COL])
    upsert_aggregates(store, late_rows(stream_extract(spark, data_dir, "trade_pnl")), result,
                      f"{store.root}/_checkpoints/late_rows")
    return spark.table(result.ident)


def stream_hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed copy lines per target per hour from the log read as a stream."""
    store = _stream_store(spark, data_dir, ())
    result = store.work_table("hourly_failures", "target string, window_start timestamp, "
                                                 "failed_lines bigint", ["target", "window_start"])
    upsert_aggregates(store, hourly_failures(stream_extract(spark, data_dir, "copy_run_log")),
                      result, f"{store.root}/_checkpoints/hourly_failures")
    return spark.table(result.ident)


def stream_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run manifests as they arrive; the P&L copy read back."""
    store = open_store(spark, data_dir, writable=["trade_pnl_copy"])
    manifest_runner(store, stream_extract(spark, data_dir, "copy_manifests"),
                    f"{store.root}/_checkpoints/manifests", DATE_COL)
    return store.read(COPY)
