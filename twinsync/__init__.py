"""twinsync: clone tables, backfill date slices into them, reconcile the result.

The library works on a *keyspace store*: a registry of table definitions
(one row per ``keyspace.table``) plus the Spark tables holding their rows.
Every job is expressed with DataFrame / Spark SQL operators, so Catalyst
prunes columns, pushes date predicates into the Parquet scan and prunes
partitions; rows never pass through the driver.

Sub-packages:

* ``sources``   – the store, table scans and mounting of table extracts.
* ``functions`` – column expressions: date conditions, manifest decoding,
  run-log parsing, DDL rewriting, null-safe row comparison.
* ``operators`` – slices, counts, keyed upsert, clone, row differences.
* ``plans``     – multi-step jobs: slice copies, manifest runs, run-log
  analysis, reconciliation reports.
* ``streaming`` – Structured Streaming variants of the mirror and counters.
* ``jobs``      – ready-made jobs over a folder of P&L keyspace extracts.
"""

from twinsync.sources.store import KeyspaceStore, TableRef, mount_extracts
from twinsync.sources.workspace import fresh_workspace

__all__ = ["KeyspaceStore", "TableRef", "mount_extracts", "fresh_workspace"]
