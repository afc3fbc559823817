"""Keyed upsert: incoming rows replace target rows with the same key or are
added; every other target row stays; nothing is deleted.

Parquet tables have no MERGE, so an upsert computes the merged rows with an
anti-join and a union, writes them somewhere new, and only then publishes them:

* **Partitioned target, partition columns inside the key** (the scale path):
  a key never changes partition, so only partitions that receive incoming
  rows are rebuilt. Their merged rows are written back with dynamic partition
  overwrite, which keeps new files apart until all tasks are done and so may
  read what it replaces. Every other partition is left untouched, and is not
  read either when a ``scope`` leaves it out.
* **Partitioned target, keys that may change partition**: the partitions that
  gain, lose or change a row are found first, and only those are rebuilt. A
  partition left without rows is dropped.
* **Flat target**: the merged table is written as a new version folder
  and the table's location is switched to it. When the caller supplies a
  ``scope`` predicate on key columns that every incoming row meets, target
  rows outside the scope bypass the join entirely, so only the in-scope part
  of the target is shuffled. Of a target in buckets by key, nothing is.

The anti-join shuffles on the full key, which is high-cardinality even when
one book or one day holds a large share of the rows, so no task receives a
hot group. Before anything is written the incoming keys are checked (null or
repeated keys abort the upsert); the check shuffles only the key columns.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce
from operator import and_, or_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from twinsync.sources.store import KeyspaceStore, TableRef


class KeyConflict(ValueError):
    """Incoming rows hold a null key part or repeat a key."""


class SchemaMismatch(ValueError):
    """Incoming rows do not carry the target's columns and types."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with a null part or held by more than one row, with their count."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
              .where((F.col("occurrences") > 1) | any_null))


def assert_unique_keys(df: DataFrame, keys: Sequence[str], shown: int = 5,
                       known_unique: bool = False) -> None:
    """Raise KeyConflict naming up to ``shown`` offending keys.

    With ``known_unique`` (rows already grouped by key) only null key parts
    are checked, which needs no shuffle.
    """
    if known_unique:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        if df.where(any_null).limit(1).count():
            raise KeyConflict(f"incoming rows hold a null key part ({', '.join(keys)})")
        return
    bad = key_violations(df, keys).limit(shown).collect()
    if bad:
        listed = "; ".join(
            ", ".join(f"{k}={row[k]!r}" for k in keys) + f" (x{row['occurrences']})" for row in bad)
        raise KeyConflict(f"incoming rows repeat or null keys ({', '.join(keys)}): {listed}")


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Hold a session setting at a value for a while."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def align(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Select the target's columns by name; reject missing or unknown names and other types."""
    have = {f.name: f.dataType.simpleString() for f in incoming.schema.fields}
    problems = []
    for f in target.schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType.simpleString():
            problems.append(f"{f.name}: {have[f.name]} is not {f.dataType.simpleString()}")
    problems += [f"unknown column {name}" for name in incoming.columns if name not in target.columns]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return incoming.select(*target.columns)


def merged_rows(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                scope: Column | None = None) -> DataFrame:
    """Target rows whose key is not incoming, plus every incoming row."""
    incoming_keys = incoming.select(*keys)
    if scope is None:
        return target.join(incoming_keys, list(keys), "left_anti").unionByName(incoming)
    in_scope = F.coalesce(scope, F.lit(False))
    untouched = target.where(~in_scope)
    replaced = target.where(in_scope).join(incoming_keys, list(keys), "left_anti")
    return untouched.unionByName(replaced).unionByName(incoming)


def upsert(store: KeyspaceStore, incoming: DataFrame, target: TableRef,
           keys: Sequence[str] | None = None, scope: Column | None = None,
           check_keys: bool = True, known_unique: bool = False) -> None:
    """Upsert ``incoming`` into the stored table ``target`` by key.

    ``keys`` defaults to the registered key. ``scope``, when given, must be a
    predicate on key columns that is true for every incoming row; it lets the
    merge skip target rows that cannot match.
    """
    spark = store.spark
    keys = list(keys or target.key)
    if not keys:
        raise KeyConflict(f"no key known for {target.name}")
    current = spark.table(target.ident)
    incoming = align(incoming, current)
    if check_keys:
        assert_unique_keys(incoming, keys, known_unique=known_unique)
    parts = store.partition_columns(target)
    if parts and set(parts) <= set(keys):
        _upsert_partitions(store, current, incoming, target, keys, parts, scope)
    elif parts:
        _move_between_partitions(store, current, incoming, target, keys, parts)
    else:
        _, buckets = store.stored_as(target)
        if buckets:  # incoming rows go to the buckets of their keys; the target's stay where they are
            incoming, scope = incoming.repartition(buckets, *target.key), None
        store.write_version(target, merged_rows(current, incoming, keys, scope), buckets)


def _stage(store: KeyspaceStore, merged: DataFrame, schema, parts: Sequence[str]) -> DataFrame:
    # Rebalance on the partition columns: adaptive execution then splits a
    # large date into several tasks and packs small dates together, so each
    # partition gets a few right-sized files instead of one per shuffle task.
    location = store.staging_location("upsert")
    merged.hint("rebalance", *parts).write.partitionBy(*parts).parquet(location)
    return store.spark.read.schema(schema).parquet(location)


def _upsert_partitions(store, current, incoming, target, keys, parts, scope) -> None:
    touched = incoming.select(*parts).distinct()  # as many as the table has folders
    base = current.where(scope) if scope is not None else current
    base = base.join(F.broadcast(touched), list(parts), "left_semi")
    merged = merged_rows(base, incoming, keys)
    with session_conf(store.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (merged.select(*current.columns).hint("rebalance", *parts)
         .write.insertInto(target.ident, overwrite=True))


def in_partitions(values: Sequence[Row], parts: Sequence[str]) -> Column:
    """Whether a row lies in one of the given partitions; null is a partition of its own."""
    same = [reduce(and_, [F.col(p).eqNullSafe(F.lit(v[p])) for p in parts]) for v in values]
    return reduce(or_, same, F.lit(False))


def _move_between_partitions(store, current, incoming, target, keys, parts) -> None:
    """Upsert rows whose key may stand in another partition, or in none yet.

    Partition values are as many as the table has folders, so they may be on
    the driver. If a run stops before emptied partitions are dropped, the next
    one finds the rows left there and drops them.
    """
    spark, others = store.spark, [c for c in current.columns if c not in keys]
    location = store.staging_location("incoming")
    incoming.write.parquet(location)
    incoming = spark.read.schema(incoming.schema).parquet(location)
    held = current.select(*keys, *[F.col(p).alias(f"_at_{p}") for p in parts], F.struct(*others).alias("_held"))
    met = incoming.select(*keys, F.struct(*others).alias("_sent")).join(held, list(keys))
    same = reduce(and_, [F.col(f"_held.{c}").eqNullSafe(F.col(f"_sent.{c}")) for c in others], F.lit(True))
    left = met.where(~same).select(*[F.col(f"_at_{p}").alias(p) for p in parts])
    entered = incoming.join(met.where(same).select(*keys), list(keys), "left_anti").select(*parts)
    touched = left.union(entered).distinct().collect()
    if not touched:
        return
    here = in_partitions(touched, parts)
    staged = _stage(store, merged_rows(current.where(here), incoming, keys).where(here), current.schema, parts)
    filled = {tuple(r) for r in staged.select(*parts).distinct().collect()}
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        staged.select(*current.columns).hint("rebalance", *parts).write.insertInto(target.ident, overwrite=True)
    nothing = ", ".join(f"CAST(null AS {f.dataType.simpleString()})" for f in current.schema.fields if f.name not in parts)
    for row in touched:
        if tuple(row) not in filled:
            spec = ", ".join(f"`{p}` = " + ("null" if row[p] is None else f"'{row[p]}'") for p in parts)
            spark.sql(f"INSERT OVERWRITE {target.ident} PARTITION ({spec}) SELECT {nothing} WHERE false")
            spark.sql(f"ALTER TABLE {target.ident} DROP IF EXISTS PARTITION ({spec})")
