"""Reports on runs, manifests and copies, with their expected rows written out."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.test_operators import orders as orders_fixture
from tests.test_operators import store as store_fixture
from twinsync.plans.reconcile import approx_distinct_by, approx_distinct_compare, count_requests, sampled_mismatch
from twinsync.plans.runlog import detect_stopped_runs, retry_failed, uncovered_dates

orders = orders_fixture
store = store_fixture
DAY = "= '2024-10-01'"
NEXT_DAY = "= '2024-10-02'"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def manifests(spark):
    # Manifests made up for the tests.
    body = json.dumps([{"table_name": "orders_copy", "as_of_date_conditions": [DAY, "= 'nope'"]}, 42])
    return spark.createDataFrame([(1, "shop", dt.datetime(2025, 2, 1), body), (2, "shop", dt.datetime(2025, 2, 2), "[oops")],
                                 "manifest_id bigint, keyspace string, submitted_at timestamp, body string")


@pytest.fixture()
def log(spark):
    # Log lines made up for the tests: run 7 stopped after one line, run 8 finished.
    outcomes = [(7, 0, "FAILED (exit 1)", DAY), (8, 0, "SUCCESS", DAY), (8, 1, "FAILED (exit 1)", "= 'nope'"), (8, 2, "FAILED (exit 2)", NEXT_DAY)]
    lines = [(run, no, dt.datetime(2025, 2, run), 1, f"[2025-02-0{run} 01:02:0{no}] {what}: shop.orders → shop.orders_copy | as_of_date {condition} | Log: a.log")
             for run, no, what, condition in outcomes]
    return spark.createDataFrame(lines, "run_id bigint, line_no int, written_at timestamp, manifest_id bigint, line string")


def test_a_run_that_logged_too_little_has_stopped(log, manifests):
    assert rows(detect_stopped_runs(log, manifests)) == [(7, 1, 1, 3)]


def test_only_jobs_that_failed_last_are_retried(store, log):
    tables = ("shop.orders_copy", "shop.orders")
    assert rows(retry_failed(store, log, max_attempts=2)) == sorted([
        (tables[0], NEXT_DAY, tables[1], "SUCCESS", 1, 2), (tables[0], "= 'nope'", tables[1], "FAILED", 2, None)], key=str)


def test_days_without_a_successful_copy_are_gaps(spark, store, log):
    gaps = uncovered_dates(spark, log, store.read("shop.orders"), "shop.orders_copy").where("as_of_date is not null")
    assert rows(gaps) == [(dt.date(2024, 10, 2), 2), (dt.date(2024, 9, 29), 1), (dt.date(2024, 9, 30), 1)]


def test_requested_counts_fail_one_by_one(spark, store):
    both = ("shop.orders", "shop.orders_copy")
    requests = [(1, *both, "status = 'active'"), (2, both[0], both[0], None), (3, both[0], "shop.none", None),
                (4, *both, "no_such = 1"), (5, *both, "cast(status AS int) = 1"), (6, *both, "status = ")]
    found = count_requests(store, spark.createDataFrame(requests, "request_id bigint, left_table string, right_table string, predicate string"))
    assert rows(found) == [(1, "OK", 4, 2, False, 2), (2, "OK", 7, 7, True, 0)] + [(i, "FAILED", None, None, None, None) for i in (3, 4, 5, 6)]


def test_an_error_of_the_cluster_is_no_bad_predicate(spark, store, monkeypatch):
    @F.udf("boolean")
    def lost(_):
        raise OSError("made up: a file is gone")

    read = store.read
    monkeypatch.setattr(store, "read", lambda table: read(table).where(lost("order_id")))
    request = spark.createDataFrame([(1, "shop.orders", "shop.orders_copy", None)], "request_id bigint, left_table string, right_table string, predicate string")
    with pytest.raises(Exception, match="a file is gone"):
        count_requests(store, request)


def test_distinct_keys_are_estimated_on_both_sides(store):
    origin, copy = store.read("shop.orders"), store.read("shop.orders_copy")
    assert rows(approx_distinct_compare(origin, copy, "order_id")) == [(7.0, 2.0)]
    by_day = {r[0]: (r[1], r[2]) for r in approx_distinct_by(origin, copy, "as_of_date", "order_id").collect()}
    assert by_day[dt.date(2024, 10, 1)] == (2.0, 1.0) and by_day[dt.date(2024, 9, 1)] == (0.0, 1.0) and by_day[None] == (1.0, 0.0)


def test_sampled_keys_are_compared_row_by_row(store):
    origin, copy = store.read("shop.orders"), store.read("shop.orders_copy")
    assert rows(sampled_mismatch(origin, copy, ["order_id"])) == [(7, 1.0)]
    assert rows(sampled_mismatch(origin, origin.where("order_id > 1"), ["order_id"])) == [(7, pytest.approx(1 / 7))]
