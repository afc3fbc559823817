"""Slice copies: copy date slices of an origin into its twin as keyed upserts.

A *job* copies the rows of one condition from an origin to a target. Jobs
are checked first (both tables registered, condition valid); then all valid
jobs aimed at the same (origin, target) pair are executed as **one** upsert
whose incoming rows are the origin rows meeting any of their conditions.
Overlapping slices therefore give each row once, a bad condition fails
alone, and a target is written once per batch of jobs instead of once per
condition. Row counts per condition come from one date histogram of the
origin, not from one scan per condition.

The job list and the report (one row per job) are small orchestration
metadata and live on the driver; table rows never do.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from twinsync.functions.conditions import ConditionCheck, check_conditions, evaluate_slices
from twinsync.operators.upsert import upsert
from twinsync.sources.store import KeyspaceStore, TableRef

REPORT_SCHEMA = (
    "entry_no int, condition_no int, origin string, target string, condition string, "
    "status string, rows_matched bigint, error string, finished_at timestamp"
)
REPORT_COLUMNS = [c.split(" ")[0] for c in REPORT_SCHEMA.split(", ")]


@dataclass
class CopyJob:
    """One condition to copy from ``origin`` into ``target`` (names as written)."""

    origin: str | None
    target: str | None
    condition: str | None
    entry_no: int | None = 0
    condition_no: int | None = 0
    manifest_id: int | None = None
    status: str | None = None
    rows_matched: int | None = None
    error: str | None = None
    finished_at: dt.datetime | None = None
    attempts: int = 0
    extra: dict = field(default_factory=dict)

    def as_row(self, columns: Sequence[str] = REPORT_COLUMNS) -> dict:
        values = dict(self.__dict__)
        values.update(self.extra)
        return {c: values.get(c) for c in columns}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _fail(job: CopyJob, error: str) -> None:
    job.status, job.rows_matched, job.error, job.finished_at = "FAILED", None, error, _now()


def execute_jobs(store: KeyspaceStore, jobs: Sequence[CopyJob], date_col: str = "as_of_date",
                 max_attempts: int = 1,
                 checks: dict[str | None, ConditionCheck] | None = None,
                 same_definition: bool = False) -> list[CopyJob]:
    """Run copy jobs; fills status, rows_matched, error and finished_at.

    With ``same_definition``, a job also fails if the registered columns or
    key of its target differ from its origin's.

    A job succeeds when origin and target are registered and its condition is
    valid; its origin slice is then upserted into the target by the target's
    key. A failing job is retried up to ``max_attempts`` times, re-reading the
    registry each time; other jobs are unaffected.
    """
    pending = [j for j in jobs if j.status is None]
    for attempt in range(1, max_attempts + 1):
        if not pending:
            break
        if attempt > 1:
            store._index = None
        _attempt(store, pending, date_col, checks, same_definition)
        for job in pending:
            job.attempts = attempt
        pending = [j for j in pending if j.status == "FAILED"]
        if attempt < max_attempts:
            for job in pending:
                job.status = None
    return list(jobs)


def _attempt(store: KeyspaceStore, jobs: Sequence[CopyJob], date_col: str,
             checks: dict[str | None, ConditionCheck] | None, same_definition: bool) -> None:
    spark = store.spark
    if checks is None or any(j.condition not in checks for j in jobs):
        checks = {**(checks or {}), **check_conditions(spark, [j.condition for j in jobs], date_col)}
    groups: dict[tuple[str, str], tuple[TableRef, TableRef, list[CopyJob]]] = {}
    for job in jobs:
        origin = store.resolve(job.origin) if job.origin else None
        target = store.resolve(job.target) if job.target else None
        check = checks[job.condition]
        if origin is None:
            _fail(job, f"origin {job.origin!r} does not exist")
        elif target is None:
            _fail(job, f"target {job.target!r} does not exist")
        elif same_definition and (origin.columns, origin.partition_key, origin.clustering_key) != (
                target.columns, target.partition_key, target.clustering_key):
            _fail(job, f"columns or key of {job.target!r} differ from those of {job.origin!r}")
        elif not check.valid:
            _fail(job, f"invalid condition {job.condition!r}: {check.error}")
        else:
            groups.setdefault((origin.name, target.name), (origin, target, []))[2].append(job)
    for origin, target, group in groups.values():
        try:
            matched, errors = _copy_group(store, origin, target, group, date_col)
        except Exception as exc:
            for job in group:
                _fail(job, f"{type(exc).__name__}: {str(exc).strip().splitlines()[0][:300] if str(exc).strip() else ''}")
            continue
        done = _now()
        for job in group:
            if job.condition in errors:
                _fail(job, f"invalid condition {job.condition!r}: {errors[job.condition]}")
                continue
            job.status, job.rows_matched, job.error, job.finished_at = (
                "SUCCESS", matched[job.condition], None, done)


def _copy_group(store: KeyspaceStore, origin: TableRef, target: TableRef,
                jobs: Sequence[CopyJob], date_col: str) -> tuple[dict[str, int], dict[str, str]]:
    conditions = list(dict.fromkeys(j.condition for j in jobs))
    if not store.has_storage(origin):
        return {c: 0 for c in conditions}, {}
    source = store.read(origin)
    slices = evaluate_slices(store.spark, source, conditions, date_col)
    if sum(slices.counts.values()) == 0:
        return slices.counts, slices.errors
    if not store.has_storage(target):
        store.create_storage(target, like=origin)
    keys = list(target.key)
    slice_pred = slices.slice_filter(conditions)
    scope = slice_pred if date_col in keys else None
    upsert(store, source.where(slice_pred), target, keys=keys, scope=scope)
    return slices.counts, slices.errors


def report_frame(spark: SparkSession, jobs: Iterable[CopyJob],
                 schema: str = REPORT_SCHEMA) -> DataFrame:
    """The job report as a DataFrame (one row per job)."""
    columns = [c.split(" ")[0] for c in schema.split(", ")]
    rows = [tuple(j.as_row(columns)[c] for c in columns) for j in jobs]
    return spark.createDataFrame(rows, schema)


def copy_slices(store: KeyspaceStore, origin: str, target: str, conditions: Sequence[str],
                date_col: str = "as_of_date", same_definition: bool = True) -> DataFrame:
    """Backfill several conditions of ``origin`` into ``target`` in one write.

    Nothing is copied into a target whose registered columns or key differ
    from the origin's, unless ``same_definition`` is false.

    Returns the report: one row per given condition (condition_no is its
    position; a repeated condition gives two rows), with rows_matched the
    origin rows in that condition's slice.
    """
    jobs = [CopyJob(origin, target, c, 0, i) for i, c in enumerate(conditions)]
    return report_frame(store.spark, execute_jobs(store, jobs, date_col, same_definition=same_definition))


def copy_slice(store: KeyspaceStore, origin: str, target: str, condition: str,
               date_col: str = "as_of_date") -> DataFrame:
    """Copy one condition's slice; returns the one-row report."""
    return copy_slices(store, origin, target, [condition], date_col)
