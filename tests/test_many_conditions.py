"""Many conditions of few wordings cost few plans, and give the rows that each would alone."""

import datetime as dt
import json
import os

import pytest

from tests.test_operators import ids
from tests.test_operators import orders as orders_fixture
from tests.test_operators import store as store_fixture
from twinsync.functions import conditions
from twinsync.functions.conditions import check_conditions
from twinsync.jobs.pnl import daily_counts_compare, verify_planned_slices
from twinsync.streaming.manifests import manifest_runner

orders = orders_fixture
store = store_fixture
DAYS = [(dt.date(2024, 9, 1) + dt.timedelta(days=i)).isoformat() for i in range(100)]
MANY = [f"{op} '{day}'" for op in ("=", ">=", "<") for day in DAYS]


@pytest.fixture()
def parsed(monkeypatch):
    """The predicates that were parsed while a test ran."""
    texts, parse = [], conditions.as_of_predicate
    monkeypatch.setattr(conditions, "as_of_predicate", lambda text, *args: texts.append(text) or parse(text, *args))
    return texts


@pytest.fixture()
def manifests(spark):
    # Manifests made up for the tests: one condition in each.
    rows = [(i, "shop", dt.datetime(2025, 2, 1), json.dumps([{"table_name": "orders_copy", "as_of_date_conditions": [c]}])) for i, c in enumerate(MANY)]
    return spark.createDataFrame(rows, "manifest_id bigint, keyspace string, submitted_at timestamp, body string")


def expected(orders):
    """Rows of each condition, compared in Python."""
    days = [str(r[0]) for r in orders.select("as_of_date").collect() if r[0]]
    compare = {"=": str.__eq__, ">=": str.__ge__, "<": str.__lt__}
    return {c: sum(compare[c.split()[0]](d, c.split("'")[1]) for d in days) for c in MANY}


@pytest.mark.parametrize("text", ["= '2024-02-30'", "= '2024-10-01", "= INTERVAL '2024-10-01' DAY",
                                  ">>= '2024-10-01'", "", "= _condition_literals[0]", "= r\"2024-10-01'", "+ 1"])
def test_conditions_without_a_meaning_are_not_valid(spark, text):
    assert not check_conditions(spark, [text, "= '2024-10-01'"])[text].valid


@pytest.mark.parametrize("bad", [">>= '{}'", "= '{}' AND no_such_column = '{}'", "BETWEN '{}' AND '{}'"])
def test_many_conditions_of_a_wording_without_a_meaning_are_parsed_few_times(spark, parsed, bad):
    texts = [bad.format(day, day) for day in DAYS]
    checks = check_conditions(spark, [*texts, "= DATE '2024-02-30'", "= DATE '2024-02-29'"])
    assert [t for t, c in checks.items() if c.valid] == ["= DATE '2024-02-29'"]
    assert len(parsed) < 20


def test_planned_slices_are_compared_in_few_plans(spark, sf_small, tmp_path, parsed):
    for name in os.listdir(sf_small):
        if name != "copy_manifests.parquet":
            os.symlink(os.path.join(sf_small, name), tmp_path / name)
    days = [(dt.date(2024, 1, 2) + dt.timedelta(days=i)).isoformat() for i in range(400)]
    # A manifest made up for the test.
    body = json.dumps([{"table_name": "trade_pnl_copy", "as_of_date_conditions": [f"= '{d}'" for d in days]}])
    spark.createDataFrame([(1, "pnl_ops", body)], "manifest_id bigint, keyspace string, body string").write.parquet(str(tmp_path / "copy_manifests.parquet"))
    found = {r["condition"]: (r["origin_count"], r["copy_count"]) for r in verify_planned_slices(spark, str(tmp_path)).collect()}
    by_day = {f"= '{r['as_of_date']}'": (r["origin_count"], r["copy_count"]) for r in daily_counts_compare(spark, sf_small).collect()}
    assert found == {f"= '{d}'": by_day.get(f"= '{d}'", (0, 0)) for d in days}
    assert len(parsed) < 20


def test_streamed_manifests_are_run_in_few_plans(spark, store, manifests, parsed):
    source = f"{store.root}/submitted"
    manifests.coalesce(1).write.parquet(source)
    report, done, _ = manifest_runner(store, spark.readStream.schema(manifests.schema).parquet(source), f"{store.root}/_checkpoints/many")
    assert spark.table(report).where("status = 'SUCCESS'").count() == spark.table(done).count() == len(MANY)
    assert ids(store.read("shop.orders_copy")) == [1, 2, 3, 4, 5, 7, 99]
    assert len(parsed) < 20
