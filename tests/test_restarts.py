"""Stores reopened after a stop keep what was written, and manifests are recorded once."""

import datetime as dt
import json

import pytest

from tests.test_operators import RECENT, ids
from tests.test_operators import orders as orders_fixture
from tests.test_operators import store as store_fixture
from twinsync.plans.catalog import twin_ddl
from twinsync.plans.chunked import chunked_backfill
from twinsync.plans.copy import copy_slices
from twinsync.sources.store import REGISTRY_SCHEMA, mount_extracts
from twinsync.streaming.manifests import manifest_runner

orders = orders_fixture
store = store_fixture
#: Made up for the test.
MANIFEST = json.dumps([{"table_name": "orders_copy", "as_of_date_conditions": ["= '2024-10-01'", "= 'nope'"]}, 42])


def reopened(store):
    """The store as a new session finds it: the catalog is empty, the folder is not."""
    for database in store.spark.sql(f"SHOW DATABASES LIKE '{store.prefix}*'").collect():
        for table in store.spark.catalog.listTables(database[0]):
            if not table.isTemporary:
                store.spark.sql(f"DROP TABLE `{database[0]}`.`{table.name}`")
    given = store.root.removesuffix("/store") + "/in"
    return mount_extracts(store.spark, f"{given}/registry",
                          {"shop.orders": f"{given}/orders", "shop.orders_copy": f"{given}/orders_copy"},
                          store.root, writable=["shop.orders_copy"], registry_writable=True)


def test_a_reopened_store_resumes_with_another_chunk_size(store):
    first, last = dt.date(2024, 9, 29), dt.date(2024, 10, 2)
    chunked_backfill(store, "shop.orders", "shop.orders_copy", first, dt.date(2024, 9, 30), chunk_days=1)
    again = reopened(store)
    assert ids(again.read("shop.orders_copy")) == [1, 2, 3, 99]
    progress = chunked_backfill(again, "shop.orders", "shop.orders_copy", first, last, chunk_days=2)
    assert ids(again.read("shop.orders_copy")) == [1, 2, 3, 4, 5, 7, 99]
    assert progress.count() == 2


def test_a_replayed_manifest_is_recorded_once(spark, store):
    schema = "manifest_id bigint, keyspace string, submitted_at timestamp, body string"
    now = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(1, "shop", now, MANIFEST), (2, "shop", now, "[oops")], schema).write.parquet(f"{store.root}/sent")
    for checkpoint in ("a", "b"):  # the second run has lost its checkpoint, as if the stop came before the commit
        stream = spark.readStream.schema(schema).parquet(f"{store.root}/sent")
        report, done, held = manifest_runner(store, stream, f"{store.root}/_checkpoints/{checkpoint}")
        rows = spark.table(report).select("manifest_id", "status").collect()
        assert sorted(tuple(r) for r in rows) == [(1, "FAILED"), (1, "SKIPPED"), (1, "SUCCESS"), (2, "INVALID")]
        assert ids(spark.table(done), "manifest_id") == [1, 2] and ids(spark.table(held), "manifest_id") == [2]
        store = reopened(store)
    assert ids(store.read("shop.orders_copy")) == [3, 4, 99]


def test_a_twin_with_another_key_receives_nothing(spark, store):
    columns = [{"name": "order_id", "cql_type": "bigint"}]
    store.register(spark.createDataFrame([("shop", "other_copy", columns, ["order_id"], [], None, 0, "")], REGISTRY_SCHEMA))
    report = copy_slices(store, "shop.orders", "shop.other_copy", [RECENT]).first()
    assert report["status"] == "FAILED" and "differ" in report["error"]


@pytest.mark.parametrize("start", ["CREATE TABLE", "CREATE TABLE IF NOT EXISTS"])
def test_twin_statements_are_renamed(spark, start):
    row = ("shop", "orders", [], ["order_id"], [], None, 0, f"-- made up\n{start} shop.orders (order_id bigint);")
    assert twin_ddl(spark.createDataFrame([row], REGISTRY_SCHEMA)).first()["ddl"] == f"{start} shop.orders_copy (order_id bigint);"
