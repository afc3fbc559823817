"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinsync.sources.workspace import fresh_workspace


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` as Parquet and read them back, so that later steps and lost executors don't repeat the work."""
    path = f"{fresh_workspace(rows.sparkSession, name)}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
