"""Bucketed targets, removal of replaced versions, and reports of manifests that ask for the same copies."""

import datetime as dt
import json
import os

import pytest

from tests.test_operators import ids
from tests.test_operators import orders as orders_fixture
from tests.test_operators import store as store_fixture
from twinsync.operators.upsert import merged_rows, session_conf
from twinsync.plans.copy import copy_slices
from twinsync.sources.store import mount_extracts

orders = orders_fixture
store = store_fixture


def in_buckets(store, root):
    given = store.root.removesuffix("/store") + "/in"
    return mount_extracts(store.spark, f"{given}/registry",
                          {"shop.orders": f"{given}/orders", "shop.orders_copy": f"{given}/orders_copy"},
                          root, writable=["shop.orders_copy"], buckets={"shop.orders_copy": 4})


def test_an_upsert_shuffles_no_row_of_a_bucketed_target(spark, store, tmp_path):
    root = str(tmp_path / "buckets")
    bucketed = in_buckets(store, root)
    copy_slices(store, "shop.orders", "shop.orders_copy", [">= '2024-10-01'"])
    copy_slices(bucketed, "shop.orders", "shop.orders_copy", [">= '2024-10-01'"])
    again = in_buckets(store, root)  # opened anew on what was written
    target = again.require("shop.orders_copy")
    assert again.stored_as(target)[1] == 4
    rows = again.read(target)
    assert sorted(map(str, rows.collect())) == sorted(map(str, store.read("shop.orders_copy").collect()))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        incoming = again.read("shop.orders").select(*rows.columns).repartition(4, *target.key)
        plan = merged_rows(rows, incoming, target.key)._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in plan and "Bucketed: true" in plan
    copy_slices(again, "shop.orders", "shop.orders_copy", [">= '2000-01-01'"])
    copy_slices(store, "shop.orders", "shop.orders_copy", [">= '2000-01-01'"])
    assert ids(again.read("shop.orders_copy")) == ids(store.read("shop.orders_copy"))


def test_partitions_and_buckets_exclude_each_other(store, tmp_path):
    given = store.root.removesuffix("/store") + "/in"
    with pytest.raises(ValueError, match="both partitions and buckets"):
        mount_extracts(store.spark, f"{given}/registry", {"shop.orders_copy": f"{given}/orders_copy"}, str(tmp_path / "both"),
                       writable=["shop.orders_copy"], partition_by={"shop.orders_copy": ["as_of_date"]}, buckets={"shop.orders_copy": 4})


def test_replaced_versions_go_unless_they_are_being_read(store):
    def versions():
        return {v for v in os.listdir(f"{store.root}/shop/orders_copy") if v.startswith("v-")}

    first, at_once = versions(), dt.timedelta(0)
    with store.reading("shop.orders_copy") as rows:
        before = ids(rows)
        copy_slices(store, "shop.orders", "shop.orders_copy", ["= '2024-10-01'"])
        copy_slices(store, "shop.orders", "shop.orders_copy", [">= '2024-10-01'"])
        assert len(versions()) == 3
        assert store.remove_replaced() == []  # replaced a moment ago
        assert len(store.remove_replaced(at_once)) == 1
        assert first < versions() and ids(rows) == before
    store.remove_replaced(at_once)
    current, _ = store.stored_as(store.require("shop.orders_copy"))
    assert versions() == {current}
    assert set(before) < set(ids(store.read("shop.orders_copy")))
