"""The keyspace store: a table registry plus the Spark tables holding rows.

A wide-column cluster describes its tables in a registry (one row per
``keyspace.table``: columns with their store types, partition and clustering
key, comment, default expiry, exported DDL). The store mirrors that model on
Spark:

* the registry is a Spark table; a table *exists* when the registry has a
  row for its keyspace and name, compared case-insensitively with white
  space kept;
* each keyspace is a Spark database, each table with rows an external
  Parquet table (its key recorded as table property ``primary_key``);
* a registered table without a Spark table is empty; its schema comes from
  the registered column list.

Only the registry (table metadata, not rows) is ever read on the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import time
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from twinsync.functions.cql_types import schema_ddl
from twinsync.sources.external import UNTYPED, Extract, file_options

REGISTRY_SCHEMA = (
    "keyspace string, table_name string, "
    "columns array<struct<name:string,cql_type:string>>, "
    "partition_key array<string>, clustering_key array<string>, "
    "comment string, default_ttl int, ddl string"
)


class TableNotFound(LookupError):
    """A table named in a job has no registry row."""


class TableExists(RuntimeError):
    """A table to be created already has a registry row."""


@dataclass(frozen=True)
class TableRef:
    """A registered table: names as registered, key and registered columns."""

    keyspace: str
    table: str
    ident: str
    key: tuple[str, ...]
    partition_key: tuple[str, ...]
    clustering_key: tuple[str, ...]
    columns: tuple[tuple[str, str], ...] = field(repr=False)
    comment: str | None = None
    default_ttl: int = 0

    @property
    def name(self) -> str:
        return f"{self.keyspace}.{self.table}"


def split_name(name: str) -> tuple[str, str]:
    """``keyspace.table`` -> (keyspace, table); the table keeps its white space."""
    if name is None or "." not in name:
        raise TableNotFound(f"not a qualified table name: {name!r}")
    keyspace, table = name.split(".", 1)
    return keyspace, table


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in whatever storage it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


class KeyspaceStore:
    """Registry-backed keyspaces mirrored as Spark databases.

    ``database_prefix`` maps keyspace ``k`` to Spark database ``prefix + k``,
    so several independent stores can share one session; ``root`` is the
    shared folder under which new table versions and staged rows are written.
    """

    def __init__(self, spark: SparkSession, registry: str, root: str,
                 database_prefix: str = ""):
        self.spark = spark
        self.registry = registry
        self.root = root.rstrip("/")
        self.prefix = database_prefix
        self._index: dict[tuple[str, str], TableRef] | None = None
        self._unattached: dict[str, Callable[[], None]] = {}
        self._made: dict[str, str] = {}
        self._replaced: dict[str, float] = {}
        self._reading: Counter[str] = Counter()

    # ------------------------------------------------------------------ registry
    def definitions(self) -> DataFrame:
        """The registry as a DataFrame (one row per registered table)."""
        return self.spark.table(self.registry)

    def _load_index(self) -> dict[tuple[str, str], TableRef]:
        if self._index is None:
            index = {}
            for row in self.definitions().collect():
                ref = self._ref(row)
                index[(row["keyspace"].lower(), row["table_name"].lower())] = ref
            self._index = index
        return self._index

    def _ref(self, row) -> TableRef:
        pk = tuple(row["partition_key"] or ())
        ck = tuple(row["clustering_key"] or ())
        return TableRef(
            keyspace=row["keyspace"],
            table=row["table_name"],
            ident=f"{_quote(self.database(row['keyspace']))}.{_quote(row['table_name'].lower())}",
            key=pk + ck,
            partition_key=pk,
            clustering_key=ck,
            columns=tuple((c["name"], c["cql_type"]) for c in (row["columns"] or ())),
            comment=row["comment"],
            default_ttl=row["default_ttl"] or 0,
        )

    def tables(self) -> list[TableRef]:
        """Every registered table."""
        return list(self._load_index().values())

    def resolve(self, name: str) -> TableRef | None:
        """The registered table for ``keyspace.table`` (case-insensitive), or None."""
        try:
            keyspace, table = split_name(name)
        except TableNotFound:
            return None
        return self._load_index().get((keyspace.lower(), table.lower()))

    def require(self, name: str) -> TableRef:
        ref = self.resolve(name)
        if ref is None:
            raise TableNotFound(f"table {name!r} is not registered")
        return ref

    def exists(self, name: str) -> bool:
        return self.resolve(name) is not None

    def register(self, definition: DataFrame) -> None:
        """Append registry rows (columns as in ``REGISTRY_SCHEMA``)."""
        names = [f.name for f in self.spark.table(self.registry).schema.fields]
        definition.select(*names).write.insertInto(self.registry)
        self.spark.catalog.refreshTable(self.registry)
        self._index = None

    # ------------------------------------------------------------------ storage
    def database(self, keyspace: str) -> str:
        return f"{self.prefix}{keyspace.lower()}"

    def ensure_database(self, keyspace: str) -> None:
        db = self.database(keyspace)
        if not self.spark.catalog.databaseExists(db):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote(db)} "
                f"LOCATION '{self.root}/{keyspace.lower()}'"
            )

    def has_storage(self, ref: TableRef) -> bool:
        attach = self._unattached.pop(ref.ident, None)
        if attach:
            attach()
        return self.spark.catalog.tableExists(ref.ident.replace("`", ""))

    def registered_schema(self, ref: TableRef) -> str:
        return schema_ddl([{"name": n, "cql_type": t} for n, t in ref.columns])

    def read(self, table: str | TableRef) -> DataFrame:
        """Every row of a registered table, with its stored schema."""
        ref = table if isinstance(table, TableRef) else self.require(table)
        if self.has_storage(ref):
            df = self.spark.table(ref.ident)
            registered = [n for n, _ in ref.columns if n in df.columns]
            if registered and registered != df.columns[: len(registered)]:
                rest = [c for c in df.columns if c not in registered]
                df = df.select(*registered, *rest)
            return df
        return self.spark.createDataFrame([], self.registered_schema(ref))

    def partition_columns(self, ref: TableRef) -> list[str]:
        if not self.has_storage(ref):
            return []
        return [c.name for c in self.spark.catalog.listColumns(ref.ident.replace("`", ""))
                if c.isPartition]

    def new_location(self, ref: TableRef, buckets: int = 0) -> str:
        """A folder for the table's next version; later ones sort last, and the name tells the number of buckets."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (f"-b{buckets}" if buckets else "")
        self._made[version] = f"{self.root}/{ref.keyspace.lower()}/{ref.table.lower()}/{version}"
        return self._made[version]

    def stored_as(self, ref: TableRef) -> tuple[str, int]:
        """The version folder that a table reads now, and its number of buckets."""
        found = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE FORMATTED {ref.ident}").collect()}
        return found["Location"].rstrip("/").rsplit("/", 1)[-1], int(found.get("Num Buckets", 0))

    def write_version(self, ref: TableRef, rows: DataFrame, buckets: int = 0) -> None:
        """Write ``rows`` as the next version of a flat table and point the table at it."""
        location = self.new_location(ref, buckets)
        if buckets:  # Spark writes buckets through a table only; it is external, so its files stay
            name = f"{ref.ident[:-1]}_next_{uuid.uuid4().hex[:8]}`"
            rows.write.bucketBy(buckets, *ref.key).option("path", location).saveAsTable(name)
            self.spark.sql(f"DROP TABLE {name}")
        else:
            rows.write.parquet(location)
        before, _ = self.stored_as(ref)
        self.spark.sql(f"ALTER TABLE {ref.ident} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(ref.ident.replace("`", ""))
        if before in self._made:
            self._replaced[before] = time.monotonic()

    @contextmanager
    def reading(self, table: str) -> Iterator[DataFrame]:
        """The rows of a table as they are now, kept until the block ends."""
        ref = self.require(table)
        rows = self.read(ref)
        version = self.stored_as(ref)[0] if self.has_storage(ref) else ""
        self._reading[version] += 1
        try:
            yield rows
        finally:
            self._reading[version] -= 1

    def remove_replaced(self, keep_for: dt.timedelta = dt.timedelta(days=1)) -> list[str]:
        """Remove replaced versions of flat tables; returns their folders.

        Only versions that this store object wrote itself are removed, once
        they were replaced ``keep_for`` ago and no ``reading`` block holds them.
        """
        now, removed = time.monotonic(), []
        for version, since in list(self._replaced.items()):
            if now - since >= keep_for.total_seconds() and not self._reading[version]:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made[version])
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                del self._replaced[version]
                removed.append(self._made.pop(version))
        return removed

    def kept_location(self, ref: TableRef, complete: bool = True) -> str | None:
        """The last version that an earlier session left in the store's folder.

        Only versions whose write was completed count, unless ``complete`` is
        false and there is none.
        """
        versions = f"{self.root}/{ref.keyspace.lower()}/{ref.table.lower()}/v-*"
        found = [p.removesuffix("/_SUCCESS") for p in matching_paths(self.spark, f"{versions}/_SUCCESS")]
        if not found and not complete:
            found = matching_paths(self.spark, versions)
        return max(found, default=None)

    def staging_location(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"

    def table_properties(self, ref: TableRef) -> str:
        props = {"primary_key": ",".join(ref.key)}
        return ", ".join(f"'{k}' = '{v}'" for k, v in props.items())

    def work_table(self, name: str, schema: str, keys: Sequence[str],
                   partition_by: Sequence[str] = (), location: str | None = None) -> TableRef:
        """An unregistered keyed Spark table for job results and progress.

        Created empty on first use (``schema`` is Spark DDL); later calls,
        also those of later sessions on the same folder, return the existing
        table. With ``location``, a new table takes the rows written there.
        """
        keyspace = "_work"
        ref = TableRef(keyspace=keyspace, table=name,
                       ident=f"{_quote(self.database(keyspace))}.{_quote(name.lower())}",
                       key=tuple(keys), partition_key=tuple(keys), clustering_key=(),
                       columns=())
        if location and self.has_storage(ref):
            raise TableExists(f"table {name!r} already exists")
        if not self.has_storage(ref):
            self.ensure_database(keyspace)
            parts = (f"PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)}) "
                     if partition_by else "")
            kept = location or self.kept_location(ref, complete=False)
            self.spark.sql(
                f"CREATE TABLE {ref.ident} ({schema}) USING parquet {parts}"
                f"LOCATION '{kept or self.new_location(ref)}' TBLPROPERTIES ({self.table_properties(ref)})")
            if kept and partition_by:
                self.spark.catalog.recoverPartitions(ref.ident)
        return ref

    def create_storage(self, ref: TableRef, like: TableRef | None = None,
                       partition_by: Sequence[str] = ()) -> None:
        """Create the empty Spark table of a registered table.

        With ``like`` the new table copies that table's schema, format and
        partitioning (``CREATE TABLE ... LIKE``) in its own new folder;
        otherwise the schema comes from the registered columns.
        """
        self.ensure_database(ref.keyspace)
        location = self.new_location(ref)
        if like is not None and self.has_storage(like):
            self.spark.sql(
                f"CREATE TABLE {ref.ident} LIKE {like.ident} USING parquet "
                f"LOCATION '{location}' TBLPROPERTIES ({self.table_properties(ref)})"
            )
            return
        parts = f"PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)}) " if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {ref.ident} ({self.registered_schema(ref)}) USING parquet "
            f"{parts}LOCATION '{location}' TBLPROPERTIES ({self.table_properties(ref)})"
        )


def mount_extracts(
    spark: SparkSession,
    registry_path: str,
    extracts: Mapping[str, str | Extract],
    root: str,
    writable: Iterable[str] = (),
    partition_by: Mapping[str, Sequence[str]] | None = None,
    registry_writable: bool = False,
    buckets: Mapping[str, int] | None = None,
) -> KeyspaceStore:
    """Open a store over extracts of a keyspace.

    ``registry_path`` holds the table definitions; ``extracts`` maps a
    qualified table name to the files of its rows: a Parquet path, or an
    ``Extract`` in another format. Columns of formats without types are those
    of the extract or else the registered ones. Read-only tables
    (and, unless ``registry_writable``, the registry) are attached in place
    as external tables: nothing is copied. Tables in ``writable`` are loaded
    into the store's own folder under ``root`` (partitioned as
    ``partition_by`` says, or in as many buckets by key as ``buckets`` says) so
    jobs can write them without touching the extract. Upserts into a bucketed
    table shuffle incoming rows only. Read-only tables are attached when they
    are first used.

    Opening the same ``root`` again, in this session or a later one, keeps
    what was written there: tables and registry are reattached, not reloaded.
    """
    root = root.rstrip("/")
    prefix = f"ts{hashlib.sha256(root.encode()).hexdigest()[:12]}_"
    reg_db = f"{prefix}registry"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(reg_db)} LOCATION '{root}/_registry'")
    reg_ident = f"{_quote(reg_db)}.`tables`"
    own_registry = f"{root}/_registry/tables"
    spark.sql(f"DROP TABLE IF EXISTS {reg_ident}")  # external: its files stay
    if registry_writable and not matching_paths(spark, f"{own_registry}/_SUCCESS"):
        spark.read.parquet(registry_path).write.option("path", own_registry).saveAsTable(reg_ident)
    else:
        spark.sql(f"CREATE TABLE {reg_ident} USING parquet LOCATION '{own_registry if registry_writable else registry_path}'")
    store = KeyspaceStore(spark, reg_ident, root, prefix)
    writable = {w.lower() for w in writable}
    partition_by = {k.lower(): list(v) for k, v in (partition_by or {}).items()}
    buckets = {k.lower(): n for k, n in (buckets or {}).items()}
    if both := partition_by.keys() & buckets.keys():
        raise ValueError(f"tables with both partitions and buckets: {', '.join(sorted(both))}")
    for name, files in extracts.items():
        ref = store.require(name)
        given = files if isinstance(files, Extract) else Extract(files)
        if name.lower() not in writable:
            store._unattached[ref.ident] = partial(_attach, store, ref, given)
        elif kept := store.kept_location(ref):
            _attach(store, ref, Extract(kept))
        else:
            _load(store, ref, given, partition_by.get(name.lower(), []), buckets.get(name.lower(), 0))
    return store


def _columns(store: KeyspaceStore, ref: TableRef, files: Extract) -> str | None:
    return files.schema or (store.registered_schema(ref) if files.fmt in UNTYPED else None)


def _attach(store: KeyspaceStore, ref: TableRef, files: Extract) -> None:
    """Make the files of a table readable in place."""
    spark, columns = store.spark, _columns(store, ref, files)
    store.ensure_database(ref.keyspace)
    spark.sql(f"DROP TABLE IF EXISTS {ref.ident}")  # external: its files stay
    options = ", ".join(f"'{k}' '{v}'" for k, v in file_options(files.fmt, files.options).items())
    bucketed = re.search(r"/v-\d+-[0-9a-f]+-b(\d+)$", files.path.rstrip("/"))
    clustered = ""
    if bucketed:
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in spark.read.parquet(files.path).schema)
        clustered = f"CLUSTERED BY ({', '.join(map(_quote, ref.key))}) INTO {bucketed[1]} BUCKETS"
    spark.sql(
        f"CREATE TABLE {ref.ident} {f'({columns})' if columns else ''} USING {files.fmt} "
        f"{f'OPTIONS ({options})' if options else ''} {clustered} LOCATION '{files.path}' TBLPROPERTIES ({store.table_properties(ref)})"
    )
    if store.partition_columns(ref):  # folders by date and the like are found only when registered
        spark.catalog.recoverPartitions(ref.ident)


def _load(store: KeyspaceStore, ref: TableRef, files: Extract, parts: Sequence[str], buckets: int) -> None:
    """Copy the files of a table into the store's folder."""
    store.ensure_database(ref.keyspace)
    store.spark.sql(f"DROP TABLE IF EXISTS {ref.ident}")  # external: its files stay
    rows = files.read(store.spark, _columns(store, ref, files))
    if buckets:
        rows = rows.repartition(buckets, *ref.key)
    writer = rows.write.option("path", store.new_location(ref, buckets))
    if parts:
        writer = writer.partitionBy(*parts)
    if buckets:
        writer = writer.bucketBy(buckets, *ref.key)
    writer.saveAsTable(ref.ident)
    store.spark.sql(f"ALTER TABLE {ref.ident} SET TBLPROPERTIES ({store.table_properties(ref)})")
