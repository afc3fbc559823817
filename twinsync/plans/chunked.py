"""Chunked backfill: copy a long date range as consecutive resumable chunks.

Each chunk is one half-open date range copied as a keyed upsert. A finished
chunk is recorded in a progress table in the store's shared folder before
the next starts, so a restarted run skips finished chunks and begins at the
first unfinished one. Because each chunk is an idempotent upsert of origin
rows, any chunk size and any number of stops give the same final table as
one copy of the whole range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.plans.copy import CopyJob, execute_jobs
from twinsync.sources.store import KeyspaceStore

PROGRESS_SCHEMA = ("chunk_no int, condition string, status string, rows_matched bigint, "
                   "finished_at timestamp")


def date_chunks(start: dt.date, end: dt.date, days: int) -> list[str]:
    """Conditions covering ``start``..``end`` inclusive in ``days``-day chunks."""
    out, lo = [], start
    while lo <= end:
        hi = min(lo + dt.timedelta(days=days), end + dt.timedelta(days=1))
        out.append(f">= '{lo.isoformat()}' AND as_of_date < '{hi.isoformat()}'")
        lo = hi
    return out


def chunked_backfill(store: KeyspaceStore, origin: str, target: str, start: dt.date,
                     end: dt.date, chunk_days: int = 31, progress: str = "chunk_progress",
                     date_col: str = "as_of_date",
                     keep_replaced: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Copy ``start``..``end`` in chunks; returns the progress (one row per chunk).

    Each chunk writes a flat target anew; versions that this store replaced
    longer than ``keep_replaced`` ago are removed on the way.

    ``progress`` names the work table recording finished chunks; reuse the
    same store and name to resume after a stop.
    """
    conditions = date_chunks(start, end, chunk_days)
    if date_col != "as_of_date":
        conditions = [c.replace("as_of_date", date_col) for c in conditions]
    name = "_".join([progress, *(t.replace(".", "_") for t in (origin, target))]).lower()
    ref = store.work_table(name, PROGRESS_SCHEMA, ["condition"])
    done = (F.col("status") == "SUCCESS") & F.col("condition").isin(conditions)
    finished = {r[0] for r in store.spark.table(ref.ident).where(done).select("condition").collect()}
    for no, cond in enumerate(conditions):
        if cond in finished:
            continue
        job = execute_jobs(store, [CopyJob(origin, target, cond, 0, no)], date_col)[0]
        store.spark.createDataFrame(
            [(no, cond, job.status, job.rows_matched, job.finished_at)], PROGRESS_SCHEMA
        ).write.insertInto(ref.ident)
        if job.status != "SUCCESS":
            raise RuntimeError(f"chunk {no} ({cond}) failed: {job.error}")
        store.remove_replaced(keep_replaced)
    return store.spark.table(ref.ident).where(done)
