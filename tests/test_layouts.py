"""Tables give the same results as one file, many files or folders by date."""

import os

import pytest

from twinsync.functions.conditions import check_conditions, evaluate_slices
from twinsync.jobs import pnl
from twinsync.sources.workspace import fresh_workspace

LAYOUTS = ["files", "dates"]


@pytest.fixture(scope="module")
def laid_out(spark, sf_small, tmp_path_factory):
    """Folders whose trade_pnl is stored in another layout, and everything else linked."""
    folders = {}
    for layout in LAYOUTS:
        folder = tmp_path_factory.mktemp(layout)
        for name in os.listdir(sf_small):
            if name != "trade_pnl.parquet":
                os.symlink(os.path.join(sf_small, name), folder / name)
        rows = spark.read.parquet(os.path.join(sf_small, "trade_pnl.parquet"))
        writer = rows.repartition(4).write if layout == "files" else rows.where("as_of_date >= '2025-06-01'").coalesce(1).write.partitionBy("as_of_date")
        writer.parquet(str(folder / "trade_pnl.parquet"))
        folders[layout] = str(folder)
    return folders


@pytest.mark.parametrize("layout", LAYOUTS)
def test_scans_and_streams_read_every_row(spark, laid_out, layout):
    rows = pnl.read_extract(spark, laid_out[layout], "trade_pnl").count()
    assert rows > 0
    assert pnl.table_scan(spark, laid_out[layout]).count() == rows
    assert pnl.stream_day_counts(spark, laid_out[layout]).selectExpr("sum(row_count)").first()[0] == rows


def test_a_bad_condition_fails_alone(spark):
    days = spark.sql("select date'2024-10-01' as_of_date union all select null")
    texts = ["= '2024-10-01'", '= "nope"', "IS NULL", "= '2024-10-01' OR as_of_date IS NULL", "= date_add(as_of_date, 2147483647 + month(as_of_date))"]
    checks = check_conditions(spark, texts)
    assert [checks[t].valid for t in texts] == [True, False, True, True, True]
    slices = evaluate_slices(spark, days, {t: c.predicate for t, c in checks.items() if c.valid})
    assert [slices.counts[t] for t in (texts[0], texts[2], texts[3])] == [1, 0, 1]
    assert list(slices.errors) == [texts[4]]


def test_conditions_on_times_become_ranges(spark):
    """Many different times: none of them passes through the driver."""
    times = spark.range(5000).selectExpr("timestampadd(SECOND, cast(id * 60 as int), timestamp'2024-10-01 00:00:00') as as_of_date")
    path = fresh_workspace(spark, "times")
    times.union(spark.sql("select cast(null as timestamp)")).write.parquet(path)
    rows, texts = spark.read.parquet(path), [">= '2024-10-02' AND as_of_date < '2024-10-03'", "= '2024-10-01'", "> '2030-01-01'", "IS NULL"]
    checks = check_conditions(spark, texts)
    slices = evaluate_slices(spark, rows, {t: checks[t].predicate for t in texts})
    assert [slices.counts[t] for t in texts] == [1440, 1, 0, 0] and not any(slices.dates.values())
    found = rows.where(slices.slice_filter(texts[:2]))
    assert found.count() == 1441
    assert "GreaterThanOrEqual(as_of_date" in found._jdf.queryExecution().executedPlan().toString()
    assert rows.where(slices.slice_filter([])).count() == 0
