"""Tables in other formats and sources, keyed folders, moves between days, and restores."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, GreaterThanOrEqual, InputPartition, LessThan

from tests.test_operators import ids
from tests.test_operators import orders as orders_fixture
from tests.test_operators import store as store_fixture
from twinsync.operators.upsert import upsert
from twinsync.plans.restore import restore_to_time
from twinsync.sources.external import CASSANDRA, Extract, Ranges, read_table, table_options
from twinsync.sources.keyed_rows import KeyedRows, KeyedWriter, append_keyed, create_keyed, read_keyed, storable
from twinsync.sources.store import TableExists, mount_extracts
from twinsync.sources.workspace import fresh_workspace

orders = orders_fixture
store = store_fixture


class Numbers(DataSource):
    """A made-up source with four partitions of ten numbers. It answers pushed bounds and says which it was sent."""

    @classmethod
    def name(cls):
        return "numbers"

    def schema(self):
        return "n int, bounds string"

    def reader(self, schema):
        return NumbersReader()


class NumbersReader(DataSourceReader):
    def __init__(self):
        self.low, self.high = 0, 40

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, GreaterThanOrEqual) and f.attribute == ("n",):
                self.low = max(self.low, f.value)
            elif isinstance(f, LessThan) and f.attribute == ("n",):
                self.high = min(self.high, f.value)
            else:
                yield f

    def partitions(self):
        return [InputPartition(k) for k in range(4)]

    def read(self, partition):
        for n in range(10 * partition.value, 10 * partition.value + 10):
            if self.low <= n < self.high:
                yield n, f"{self.low}-{self.high}"


def test_a_source_with_partitions_gets_the_filters(spark):
    spark.dataSource.register(Numbers)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    rows = read_table(spark, "any", "numbers")
    assert rows.rdd.getNumPartitions() == 4 and ids(rows, "n") == list(range(40))
    assert {r["bounds"] for r in rows.where("n >= 25").collect()} == {"25-40"}
    parted = read_table(spark, "any", "numbers", ranges=Ranges("n", 4)).collect()
    assert sorted(r["n"] for r in parted) == list(range(40)) and len({r["bounds"] for r in parted}) == 4
    assert table_options(CASSANDRA, "shop.orders") == {"keyspace": "shop", "table": "orders"}
    assert table_options("jdbc", "shop.orders") == {"dbtable": "shop.orders"}


@pytest.mark.parametrize("column, low, high", [("as_of_date", None, None), ("as_of_date", dt.date(2024, 9, 30), dt.date(2024, 10, 1)), ("order_id", 3, 3), ("order_id", None, 100)])
def test_ranges_hold_every_row_once(orders, column, low, high):
    for parts in (1, 3, 50):
        conditions = Ranges(column, parts, low, high).predicates(orders)
        assert sorted(i for c in conditions for i in ids(orders.where(c))) == list(range(1, 8))
    assert len(Ranges(column, 3).predicates(orders.limit(0))) == 1


def test_unreadable_values_fail(spark):
    path = fresh_workspace(spark, "bad")
    spark.createDataFrame([("1",), ("x",)], "v string").write.text(path)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        Extract(path, "csv", schema="v int").read(spark).collect()


def test_keyed_rows_keep_one_row_per_key(spark):
    path, schema = fresh_workspace(spark, "keyed"), "k int, day date, v string, list array<decimal(5,2)>"
    day = dt.date(2024, 1, 1)
    first = spark.createDataFrame([(1, day, "a", None), (2, day, "b", [])], schema)
    create_keyed(spark, path, first.schema, ["k", "day"])
    assert read_keyed(spark, path).count() == 0
    for batch in (first, first, spark.createDataFrame([(2, day, "c", None), (3, day, None, None)], schema)):
        append_keyed(batch, path)
    assert sorted((r["k"], r["v"]) for r in read_keyed(spark, path).collect()) == [(1, "a"), (2, "c"), (3, None)]
    with pytest.raises(PySparkException, match="has no day"):
        append_keyed(spark.createDataFrame([(5, day, "x", None), (4, None, "x", None)], schema), path)
    assert read_keyed(spark, path).count() == 3
    with pytest.raises(FileExistsError):
        create_keyed(spark, path, first.schema, ["k"])
    assert [r[0] for r in spark.sql("select 1 a, null b union all select null, null").select(storable(["a", "b"])).collect()] == ["no b", "no a, b"]


def test_a_retried_task_leaves_each_row_once(spark):
    """The first attempt of a task ends after it wrote its rows, as if its executor was lost then."""
    path = fresh_workspace(spark, "retried")
    rows = spark.range(20).select(F.col("id").alias("k"))
    create_keyed(spark, path, rows.schema, ["k"])
    writer = KeyedWriter({"path": path, "keys": "k"})
    batches = [rows.toArrow().to_batches() for _ in range(2)]
    lost, done = (writer.write(iter(b)) for b in batches)
    assert len([f for f in os.listdir(f"{path}/rows") if f.endswith(".parquet")]) == 2
    assert read_keyed(spark, path).count() == 0  # nothing counts before the commit
    writer.commit([done])
    assert ids(read_keyed(spark, path), "k") == list(range(20))
    again = KeyedWriter({"path": path, "keys": "k"})
    message = again.write(iter(batches[0]))
    again.abort([message, None])
    assert not os.path.exists(f"{path}/rows/{message.file}") and os.path.exists(f"{path}/rows/{lost.file}")
    assert KeyedRows.name() == "keyed_rows"


def days_of(path):
    """Each day's folder with its files."""
    return {d: sorted(f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")) for d in os.listdir(path) if "=" in d}


def test_rows_move_to_their_new_day(spark, store, orders):
    table = store.work_table("by_day", "order_id bigint, status string, as_of_date date", ["order_id"], partition_by=["as_of_date"])
    rows = orders.select("order_id", "status", "as_of_date")
    rows.write.insertInto(table.ident)
    path = spark.table(table.ident).inputFiles()[0].split("/as_of_date")[0].removeprefix("file://")
    before = days_of(path)
    moved = spark.createDataFrame([(1, "active", dt.date(2024, 10, 2)), (6, "active", dt.date(2024, 11, 1)), (8, "new", None), (3, "closed", dt.date(2024, 10, 1))], rows.schema)
    for _ in range(2):
        upsert(store, moved, table)
        found = {r["order_id"]: r["as_of_date"] for r in spark.table(table.ident).collect()}
        assert found == {1: dt.date(2024, 10, 2), 2: dt.date(2024, 9, 30), 3: dt.date(2024, 10, 1), 4: dt.date(2024, 10, 1), 5: dt.date(2024, 10, 2), 6: dt.date(2024, 11, 1), 7: dt.date(2024, 10, 2), 8: None}
        after = days_of(path)
        assert all(after[f"as_of_date={d}"] == before[f"as_of_date={d}"] for d in ("2024-09-30", "2024-10-01"))
        assert not after.get("as_of_date=2024-09-29")
    assert days_of(path) == after and spark.table(table.ident).count() == 8
    assert "as_of_date=2024-09-29" not in {r[0] for r in spark.sql(f"SHOW PARTITIONS {table.ident}").collect()}


def test_changed_days_are_rebuilt_without_a_second_copy(spark, store, orders):
    table = store.work_table("day_in_key", "order_id bigint, status string, as_of_date date", ["as_of_date", "order_id"], partition_by=["as_of_date"])
    rows = orders.select("order_id", "status", "as_of_date")
    rows.write.insertInto(table.ident)
    path = spark.table(table.ident).inputFiles()[0].split("/as_of_date")[0].removeprefix("file://")
    before, held = days_of(path), {tuple(r) for r in rows.collect()}
    changed = spark.createDataFrame([(3, "again", dt.date(2024, 10, 1)), (8, "new", dt.date(2024, 11, 5))], rows.schema)
    unreadable = F.when(F.col("order_id") == 8, F.raise_error(F.lit("unreadable")).cast("string")).otherwise("lost")
    with pytest.raises(PySparkException):
        upsert(store, changed.withColumn("status", unreadable), table)
    assert days_of(path) == before
    upsert(store, changed.limit(0), table)
    assert days_of(path) == before
    upsert(store, changed, table)
    assert {tuple(r) for r in spark.table(table.ident).collect()} == {r for r in held if r[::2] != (3, dt.date(2024, 10, 1))} | {tuple(r) for r in changed.collect()}
    after = days_of(path)
    assert {d for d in after if after[d] != before.get(d)} == {"as_of_date=2024-10-01", "as_of_date=2024-11-05"}
    assert not os.path.exists(f"{store.root}/_staging")


def test_restore_takes_the_last_row_before_the_moment(spark, store, orders):
    root, moment = fresh_workspace(spark, "backups"), dt.date(2024, 10, 1)
    later = [(1, "new", None, dt.date(2024, 9, 30)), (1, "newer", None, dt.date(2024, 10, 2)), (2, "tied", None, dt.date(2024, 9, 30)), (4, "unknown", None, None)]
    orders.write.orc(f"{root}/full")
    spark.createDataFrame(later, orders.schema).write.json(f"{root}/later")
    backups = [Extract(f"{root}/full", "orc"), Extract(f"{root}/later", "json")]
    with pytest.raises(PySparkException):
        restore_to_time(store, "shop.orders", "shop.restored", [*backups, Extract(f"{root}/none", "orc")], orders.schema, moment, "as_of_date")
    assert not store.exists("shop.restored")
    found = restore_to_time(store, "shop.orders", "shop.restored", backups, orders.schema, moment, "as_of_date")
    assert {r["order_id"]: r["status"] for r in found.collect()} == {1: "new", 2: "tied", 3: "closed", 4: "active", 6: "active"}
    with pytest.raises(TableExists):
        restore_to_time(store, "shop.orders", "shop.restored", backups, orders.schema, moment, "as_of_date")
    assert not os.path.exists(f"{store.root}/_staging")  # rows are written once, where the table keeps them
    assert store.kept_location(store.require("shop.restored")).endswith(store.stored_as(store.require("shop.restored"))[0])


def test_a_table_by_day_is_restored_by_day(spark, store, orders):
    root = fresh_workspace(spark, "by-day")
    orders.write.partitionBy("as_of_date").parquet(f"{root}/orders")
    by_day = mount_extracts(spark, f"{store.root}/../in/registry", {"shop.orders": f"{root}/orders"}, f"{root}/store", registry_writable=True)
    found = restore_to_time(by_day, "shop.orders", "shop.restored", [Extract(f"{root}/orders")], orders.schema, dt.date(2024, 10, 1), "as_of_date")
    assert {r["order_id"]: r["as_of_date"] for r in found.collect()} == {
        1: dt.date(2024, 9, 29), 2: dt.date(2024, 9, 30), 3: dt.date(2024, 10, 1), 4: dt.date(2024, 10, 1), 6: None}
    assert by_day.partition_columns(by_day.require("shop.restored")) == ["as_of_date"]
