"""Operator semantics on small tables built here, including odd rows."""

import datetime as dt
import decimal
import uuid

import pytest
from pyspark.sql import functions as F

from twinsync.functions.conditions import check_conditions
from twinsync.functions.manifest import decode_body, plan_jobs, quarantine
from twinsync.operators.counts import compare_counts, count_where
from twinsync.operators.upsert import KeyConflict, upsert
from twinsync.plans.copy import copy_slices
from twinsync.sources.store import REGISTRY_SCHEMA, mount_extracts
from twinsync.sources.workspace import fresh_workspace

D = dt.date
ORDERS_SCHEMA = "order_id bigint, status string, amount decimal(12,2), as_of_date date"
ORDERS = [
    (1, "active", decimal.Decimal("10.00"), D(2024, 9, 29)),
    (2, "active", decimal.Decimal("20.00"), D(2024, 9, 30)),
    (3, "closed", decimal.Decimal("30.00"), D(2024, 10, 1)),
    (4, "active", decimal.Decimal("40.00"), D(2024, 10, 1)),
    (5, None, decimal.Decimal("50.00"), D(2024, 10, 2)),
    (6, "active", decimal.Decimal("60.00"), None),
    (7, "Active", decimal.Decimal("70.00"), D(2024, 10, 2)),
]
RECENT = ">= '2024-09-30'"


def ids(df, col="order_id"):
    return sorted(r[0] for r in df.select(col).collect())


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDERS_SCHEMA)


def _registry_row(keyspace, name, cols, pk, ck):
    return (keyspace, name, [{"name": n, "cql_type": t} for n, t in cols], pk, ck, None, 0, "")


@pytest.fixture()
def store(spark, orders):
    """A store with keyspace shop: orders (rows), orders_copy (seeded), archive (empty)."""
    root = fresh_workspace(spark, "test")
    cols = [("order_id", "bigint"), ("status", "text"), ("amount", "decimal"), ("as_of_date", "date")]
    reg = spark.createDataFrame([
        _registry_row("shop", "orders", cols, ["order_id"], []),
        _registry_row("shop", "orders_copy", cols, ["order_id"], []),
        _registry_row("shop", "archive", cols, ["order_id"], []),
    ], REGISTRY_SCHEMA)
    reg.write.parquet(f"{root}/in/registry")
    orders.write.parquet(f"{root}/in/orders")
    # A stale version of key 3 and a key only the copy holds (made up for the test).
    seeded = spark.createDataFrame([
        (3, "active", decimal.Decimal("0.00"), D(2024, 9, 1)),
        (99, "active", decimal.Decimal("99.00"), D(2024, 10, 1)),
    ], ORDERS_SCHEMA)
    seeded.write.parquet(f"{root}/in/orders_copy")
    return mount_extracts(spark, f"{root}/in/registry",
                          {"shop.orders": f"{root}/in/orders",
                           "shop.orders_copy": f"{root}/in/orders_copy"},
                          f"{root}/store", writable=["shop.orders_copy"], registry_writable=True)


def test_count_plan_reads_only_predicate_columns(spark, tmp_path, orders):
    orders.write.parquet(str(tmp_path / "o"))
    df = count_where(spark.read.parquet(str(tmp_path / "o")), "status = 'active'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:string>" in plan


@pytest.mark.parametrize("left,right,expected", [
    ([1, 2], [4, 6], (2, 2, True, 0)),
    ([1, 2, 3, 4, 5, 6, 7], [2, 3, 4, 5, 7], (7, 5, False, 2)),
    ([], [], (0, 0, True, 0)),
])
def test_compare_counts_laws(orders, left, right, expected):
    lhs = orders.where(F.col("order_id").isin(left)) if left else orders.limit(0)
    rhs = orders.where(F.col("order_id").isin(right)) if right else orders.limit(0)
    assert tuple(compare_counts(lhs, rhs).collect()[0]) == expected
    swapped = compare_counts(rhs, lhs).collect()[0]
    assert (swapped[0], swapped[1], swapped[3]) == (expected[1], expected[0], expected[3])


def test_conditions_are_checked():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    checks = check_conditions(spark, [RECENT, "= 'nope'", ">>= '2024-01-01'", "", "<= ",
                                      "= '2025-02-30'", "BETWEEN '2025-06-10' AND '2025-06-13'",
                                      None])
    valid = {t for t, c in checks.items() if c.valid}
    assert valid == {RECENT, "BETWEEN '2025-06-10' AND '2025-06-13'"}


def test_upsert_replaces_adds_and_keeps(store):
    report = copy_slices(store, "shop.orders", "shop.orders_copy", [RECENT, "= '2024-10-01'"])
    rows = {r["order_id"]: r for r in store.read("shop.orders_copy").collect()}
    assert sorted(rows) == [2, 3, 4, 5, 7, 99]
    assert rows[3]["status"] == "closed"
    assert [r["rows_matched"] for r in report.orderBy("condition_no").collect()] == [5, 2]
    copy_slices(store, "shop.orders", "shop.orders_copy", [RECENT])
    again = sorted(tuple(r) for r in store.read("shop.orders_copy").collect())
    assert again == sorted(tuple(r) for r in rows.values())


def test_bad_condition_fails_alone(store):
    report = copy_slices(store, "shop.orders", "shop.orders_copy", ["= 'nope'", "= '2024-10-01'"])
    status = [r["status"] for r in report.orderBy("condition_no").collect()]
    assert status == ["FAILED", "SUCCESS"]
    assert ids(store.read("shop.orders_copy")) == [3, 4, 99]


def test_empty_slice_succeeds_and_leaves_target(store):
    before = sorted(tuple(r) for r in store.read("shop.orders_copy").collect())
    report = copy_slices(store, "shop.orders", "shop.orders_copy", ["= '2030-01-01'"]).collect()[0]
    assert (report["status"], report["rows_matched"]) == ("SUCCESS", 0)
    assert sorted(tuple(r) for r in store.read("shop.orders_copy").collect()) == before


def test_missing_target_fails(store):
    report = copy_slices(store, "shop.orders", "shop.nowhere_copy", [RECENT]).collect()[0]
    assert report["status"] == "FAILED" and report["rows_matched"] is None


def test_repeated_or_null_keys_are_rejected(store, orders):
    before = sorted(tuple(r) for r in store.read("shop.orders_copy").collect())
    with pytest.raises(KeyConflict):
        upsert(store, orders.unionByName(orders.where("order_id = 1")), store.require("shop.orders_copy"))
    with pytest.raises(KeyConflict):
        upsert(store, orders.withColumn("order_id", F.lit(None).cast("bigint")),
               store.require("shop.orders_copy"))
    assert sorted(tuple(r) for r in store.read("shop.orders_copy").collect()) == before


# Manifest bodies below are made up for the test.
@pytest.mark.parametrize("body,reason", [
    ("[]", None), ("  [1]  ", None), ("﻿[]", "NOT_JSON"), ("", "EMPTY"), (" \n ", "EMPTY"),
    ('{"a": 1}', "NOT_ARRAY"), ("[1] x", "NOT_JSON"), ("[1,", "NOT_JSON"), ('"s"', "NOT_ARRAY"),
])
def test_manifest_validity(body, reason):
    assert decode_body(body)["reason"] == reason


def test_manifest_entries_are_planned_or_skipped(spark):
    body = ('[{"table_name": "orders_copy", "as_of_date_conditions": ["= \'2024-10-01\'", "= \'x\'"]},'
            ' "orders_copy", 42, null, {"table_name": "orders", "as_of_date_conditions": ["= 1"]},'
            ' {"table_name": "a_copy", "as_of_date_conditions": "= 1"},'
            ' {"table_name": "b_copy", "as_of_date_conditions": []},'
            ' {"table_name": "doc_copyright_copy", "as_of_date_conditions": ["= 1"], "extra": 1}]')
    manifests = spark.createDataFrame([(1, "shop", body), (2, "shop", "[oops")],
                                      "manifest_id bigint, keyspace string, body string")
    rows = plan_jobs(manifests).orderBy("manifest_id", "entry_no", "condition_no").collect()
    got = [(r["manifest_id"], r["entry_no"], r["condition_no"], r["status"], r["origin"]) for r in rows]
    assert got == [
        (1, 0, 0, "PLANNED", "shop.orders"), (1, 0, 1, "PLANNED", "shop.orders"),
        (1, 1, None, "SKIPPED", None), (1, 2, None, "SKIPPED", None), (1, 3, None, "SKIPPED", None),
        (1, 4, None, "SKIPPED", None), (1, 5, None, "SKIPPED", "shop.a"),
        (1, 6, None, "SKIPPED", "shop.b"), (1, 7, 0, "PLANNED", "shop.doc_copyright"),
        (2, None, None, "INVALID", None),
    ]
    assert [tuple(r) for r in quarantine(manifests).collect()] == [(2, "NOT_JSON", "[oops")]
