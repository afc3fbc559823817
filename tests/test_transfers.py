"""Repairs, clones, last-written upserts, text files and folder migrations."""

import datetime as dt
import decimal
import gzip
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.rowsets import as_multiset
from tests.test_operators import ids
from tests.test_operators import orders as orders_fixture
from tests.test_operators import store as store_fixture
from twinsync.operators.digests import compare_by_digests, differing_ranges
from twinsync.operators.latest import merge_cells
from twinsync.plans import migration
from twinsync.plans.migration import migrate_folder
from twinsync.plans.repair import repair_copy
from twinsync.sources.text_files import MissingColumn, load_text, write_text

orders = orders_fixture
store = store_fixture


def test_a_second_repair_keeps_everything(store):
    first = {r["order_id"]: r["action"] for r in repair_copy(store, "shop.orders", "shop.orders_copy").collect()}
    assert first == {1: "ADDED", 2: "ADDED", 3: "REPLACED", 4: "ADDED", 5: "ADDED", 6: "ADDED", 7: "ADDED", 99: "KEPT"}
    again = repair_copy(store, "shop.orders", "shop.orders_copy")
    assert {r["action"] for r in again.collect()} == {"KEPT"} and again.count() == 8


def test_the_cell_written_later_wins(spark):
    schema = "id int, a struct<value:string,write_time:bigint,ttl:int>"
    sent = [(1, ("new", 2, 5)), (2, ("old", 1, None)), (3, None), (4, ("b", 1, None)), (5, ("x", 1, 9)), (6, ("only", 1, 1)), (7, None),
            (8, ("x", 1, 9)), (9, (None, 5, None)), (10, ("x", None, 1))]
    held = [(1, ("old", 1, None)), (2, ("new", 2, 7)), (3, ("kept", 1, 3)), (4, ("a", 1, None)), (5, ("z", 1, 3)), (7, None), (8, ("x", 1, None)), (9, ("y", 1, 2)), (10, (None, 9, None))]
    merged = merge_cells(spark.createDataFrame(sent, schema), spark.createDataFrame(held, schema), ["id"])
    assert {r["id"]: r["a"] and tuple(r["a"]) for r in merged.collect()} == {
        1: ("new", 2, 5), 2: ("new", 2, 7), 3: ("kept", 1, 3), 4: ("b", 1, None), 5: ("z", 1, 3), 6: ("only", 1, 1), 7: None,
        8: ("x", 1, None), 9: ("y", 1, 2), 10: None}


ODD_SCHEMA = "t string, l array<string>, s struct<x:double,y:string>, d decimal(20,2), f double, w timestamp, b boolean"
#: Made up for the test: text that a careless file format would change.
ODD_ROWS = [
    ("", [], (None, None), None, 0.1 + 0.2, dt.datetime(2025, 1, 2, 3, 4, 5, 678901), True),
    (None, None, None, decimal.Decimal("123456789012345678.90"), float("inf"), None, None),
    (" \\t\\\\s\\N\t\"a\",\r\n\0é  ", ["", None, "\t\\", "\\N"], (1e-300, "\n\""), None, -0.0, dt.datetime(1969, 12, 31), False),
    ("\\N", ["x"], (float("nan"), ""), None, None, None, None), ("\\E", None, None, None, None, None, None),
    ("t", None, None, None, None, None, None),
]


def test_text_files_lose_nothing(spark, store):
    rows = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    write_text(rows.limit(3).coalesce(1), f"{store.root}/text/a")
    write_text(rows.select(*reversed(rows.columns)), f"{store.root}/text/b")
    loaded = load_text(store, f"{store.root}/text/*", rows.schema, "odd", ["t"])
    assert as_multiset(loaded.collect()) == as_multiset(ODD_ROWS + ODD_ROWS[:3])


def test_headers_are_found_without_reading_the_rows(spark, store, tmp_path, monkeypatch):
    folder = tmp_path / "a b%20é"
    folder.mkdir()
    (folder / "1 .csv").write_bytes("n\tñ\r\n1\tx\r\n".encode())
    (folder / "2.csv").write_bytes("\ufeffñ\tmore\tn\ny\t\\E\t2\nz\t\\N\t\\N\n".encode())
    (folder / "3.csv.gz").write_bytes(gzip.compress("ñ\tn\n\\E\t3\n".encode()))
    (folder / "4.csv").write_bytes(b"")
    (folder / "5.csv").write_bytes("n\tñ\n".encode())
    monkeypatch.delattr(DataFrameReader, "text")
    loaded = load_text(store, str(tmp_path / "*"), spark.createDataFrame([], "n int, `ñ` string").schema, "headed", ["n"])
    assert as_multiset(loaded.collect()) == as_multiset([(1, "x"), (2, "y"), (None, "z"), (3, "")])


def test_unreadable_text_files_leave_no_table(spark, store):
    rows = spark.createDataFrame([("1", "x")], "n string, t string")
    write_text(rows, f"{store.root}/short")
    with pytest.raises(MissingColumn):
        load_text(store, f"{store.root}/short", spark.createDataFrame([], "n string, u string").schema, "short", ["n"])
    write_text(rows.withColumn("n", F.lit("one")), f"{store.root}/bad")
    with pytest.raises(PySparkException):
        load_text(store, f"{store.root}/bad", spark.createDataFrame([], "n int, t string").schema, "bad", ["n"])
    assert not spark.catalog.tableExists(f"{store.prefix}_work.bad")


def test_a_folder_of_manifests_is_migrated(store, tmp_path):
    # Manifests made up for the test.
    files = {
        "1": json.dumps([{"table_name": "orders_copy", "as_of_date_conditions": ["= '2024-10-01'", "= 'nope'"]}, 42]),
        "2": json.dumps([{"table_name": "Orders_copy", "as_of_date_conditions": ["= '2024-10-01'"]},
                         {"table_name": "archive_copy", "as_of_date_conditions": ["= '2024-10-01'"]},
                         {"table_name": "gone_copy", "as_of_date_conditions": ["= '2024-10-01'"]}]),
        "3": "[oops", "4": "",
    }
    for name, body in files.items():
        (tmp_path / f"{name}.json").write_text(body)
    rows = {r["target"]: tuple(r)[2:] for r in migrate_folder(store, str(tmp_path), "shop").collect()}
    assert rows == {
        "shop.orders_copy": (False, 3, 1, 2, 3, False, 1),  # order 99 is only in the copy
        "shop.archive_copy": (True, 1, 0, 0, 0, True, 0),
        "shop.gone_copy": (False, 1, 1, None, None, None, None),
    }
    recorded = store.spark.table(f"{store.prefix}_work.migration_jobs").groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in recorded} == {"SUCCESS": 3, "FAILED": 2, "SKIPPED": 1, "INVALID": 2}
    with pytest.raises(FileNotFoundError):
        migrate_folder(store, str(tmp_path / "missing"), "shop")


def test_manifest_files_are_opened_once(store, tmp_path, monkeypatch):
    # A manifest made up for the test.
    (tmp_path / "1.json").write_text(json.dumps([{"table_name": "orders_copy", "as_of_date_conditions": ["= '2024-10-01'"]}]))
    read, run = [], migration.run_all_manifests
    monkeypatch.setattr(migration, "run_all_manifests", lambda store, manifests, *args: read.extend(manifests.inputFiles()) or run(store, manifests, *args))
    migrate_folder(store, str(tmp_path), "shop")
    assert read and not [f for f in read if f.endswith(".json")]


def test_digests_open_only_what_differs(spark):
    """Nulls that change places, in a row or in a list, are differences too."""
    schema = "day int, id int, a int, b int, l array<int>"
    left = [(day, i, i, None, [1, None]) for day in range(4) for i in range(20)]
    right = [r for r in left if r[:2] != (1, 3)] + [(3, 99, 1, 1, None)]
    right[right.index((0, 5, 5, None, [1, None]))] = (0, 5, None, 5, [1, None])
    right[right.index((0, 6, 6, None, [1, None]))] = (0, 6, 6, None, [None, 1])
    tables = [spark.createDataFrame(rows, schema) for rows in (left, right)]
    found = {tuple(r) for r in compare_by_digests(*tables, ["day", "id"], "day", ranges=8).collect()}
    assert found == {(0, 5, "CHANGED"), (0, 6, "CHANGED"), (1, 3, "MISSING"), (3, 99, "EXTRA")}
    opened = differing_ranges(*tables, ["day", "id"], "day", 8).collect()
    assert len(opened) <= 4 and {r["day"] for r in opened} == {0, 1, 3}
    assert compare_by_digests(tables[0], tables[0], ["day", "id"], "day").count() == 0
