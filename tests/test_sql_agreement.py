"""Every job with reference SQL returns the same rows as DuckDB over the extracts."""

import pytest

from tests.rowsets import as_multiset, duck_rows
from twinsync.jobs import pnl, pnl_sql

CASES = {
    "all_rows": (pnl.table_scan, pnl_sql.ALL_PNL_ROWS_SQL),
    "active_rows": (pnl.filter_status, pnl_sql.ACTIVE_PNL_ROWS_SQL),
    "active_count": (pnl.count_status, pnl_sql.ACTIVE_PNL_COUNT_SQL),
    "one_day": (pnl.slice_one_day, pnl_sql.PNL_ROWS_OF_ONE_DAY_SQL),
    "since_day": (pnl.slice_since, pnl_sql.PNL_ROWS_SINCE_DAY_SQL),
    "invoice_range": (pnl.slice_invoice_range, pnl_sql.INVOICES_IN_RANGE_SQL),
    "any_slice": (pnl.slice_union_rows, pnl_sql.PNL_ROWS_IN_ANY_SLICE_SQL),
    "copy_one_slice": (pnl.copy_one_slice, pnl_sql.COPY_AFTER_ONE_SLICE_SQL),
    "copy_slices": (pnl.copy_many_slices, pnl_sql.COPY_AFTER_SLICES_SQL),
    "copy_partitioned": (pnl.copy_slices_into_partitions, pnl_sql.COPY_AFTER_SLICES_SQL),
    "sync_since": (pnl.sync_since, pnl_sql.COPY_AFTER_SYNC_SQL),
    "chunked": (pnl.chunked_copy, pnl_sql.COPY_AFTER_RANGE_SQL),
    "clone_definition": (pnl.clone_pnl, pnl_sql.PNL_CLONE_DEFINITION_SQL),
    "clone_with_slice": (pnl.clone_pnl_with_slice, pnl_sql.RECENT_PNL_CLONE_SQL),
    "twin_ddl": (pnl.twin_ddl_text, pnl_sql.TWIN_DDL_SQL),
    "twin_schemas": (pnl.check_twin_schemas, pnl_sql.TWIN_SCHEMA_CHECK_SQL),
    "invoice_clone": (pnl.clone_invoices_and_copy, pnl_sql.INVOICE_CLONE_SQL),
    "parsed_log": (pnl.parsed_run_log, pnl_sql.PARSED_LOG_ROWS_SQL),
    "run_summary": (pnl.summarize_runs, pnl_sql.RUN_SUMMARY_SQL),
    "latest_status": (pnl.latest_outcomes, pnl_sql.LATEST_JOB_STATUS_SQL),
    "failures": (pnl.failures_by_target, pnl_sql.FAILURES_BY_TARGET_SQL),
    "count_compare": (pnl.compare_status_counts, pnl_sql.ACTIVE_COUNTS_COMPARED_SQL),
    "daily_counts": (pnl.daily_counts_compare, pnl_sql.DAILY_COUNTS_COMPARED_SQL),
    "book_day": (pnl.book_day_differences, pnl_sql.BOOK_DAY_COUNT_DIFFERENCES_SQL),
    "status_counts": (pnl.status_counts_compare, pnl_sql.STATUS_COUNTS_COMPARED_SQL),
    "missing": (pnl.keys_missing_from_copy, pnl_sql.PNL_KEYS_MISSING_FROM_COPY_SQL),
    "extra": (pnl.keys_only_in_copy, pnl_sql.COPY_KEYS_NOT_IN_PNL_SQL),
    "changed": (pnl.rows_changed, pnl_sql.CHANGED_PNL_ROWS_SQL),
    "diff_by_day": (pnl.diff_by_day, pnl_sql.ROW_DIFFERENCES_BY_DAY_SQL),
    "key_problems": (pnl.key_integrity, pnl_sql.KEY_PROBLEMS_SQL),
    "mirror": (pnl.stream_mirror, pnl_sql.COPY_AFTER_MIRROR_SQL),
    "stream_daily": (pnl.stream_day_counts, pnl_sql.DAILY_PNL_COUNTS_SQL),
    "stream_late": (pnl.stream_late_rows, pnl_sql.LATE_PNL_ROWS_SQL),
    "stream_failures": (pnl.stream_hourly_failures, pnl_sql.HOURLY_FAILURES_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql(spark, sf_small, case):
    job, sql = CASES[case]
    got = as_multiset(job(spark, sf_small).collect())
    want = as_multiset(duck_rows(sf_small, sql))
    assert len(got) == len(want)
    assert got == want


READ_ONLY = ["all_rows", "active_rows", "active_count", "one_day", "since_day", "invoice_range",
             "any_slice", "twin_ddl", "twin_schemas", "parsed_log", "run_summary",
             "latest_status", "failures", "count_compare", "daily_counts", "book_day",
             "status_counts", "missing", "extra", "changed", "diff_by_day", "key_problems"]


@pytest.mark.parametrize("case", READ_ONLY)
def test_job_matches_sql_on_odd_rows(spark, data_root, case):
    odd = f"{data_root}/odd"
    job, sql = CASES[case]
    assert as_multiset(job(spark, odd).collect()) == as_multiset(duck_rows(odd, sql))
