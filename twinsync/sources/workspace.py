"""Shared working folders for staged writes, stream checkpoints and stores.

A cluster names a shared folder in ``spark.checkpoint.dir``; staged table
versions and streaming checkpoints must live there (never on a machine-local
temporary folder), so every executor and a restarted driver can reach them.
When that setting is absent the session's warehouse folder is used, which is
shared storage by construction.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session: checkpoint dir, else warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str = "run") -> str:
    """A new, uniquely named folder under the shared root."""
    return f"{shared_root(spark)}/twinsync/{label}-{uuid.uuid4().hex[:12]}"
