"""Registry checks and DDL rewriting for copy twins.

Both are Spark SQL over the registry table: a self-join pairs each
``<name>_copy`` with its origin in the same keyspace, and string functions cut
the creation statement out of an exported definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.functions.manifest import COPY_SUFFIX, origin_name


def twin_ddl(registry: DataFrame) -> DataFrame:
    """Creation statements for missing ``_copy`` twins of registered tables.

    For each table not ending in ``_copy`` whose twin is not registered in
    the same keyspace: the first ``CREATE TABLE ... ;`` statement of its
    exported DDL with only the qualified name after ``CREATE TABLE`` renamed.
    Comment lines before the statement and later statements are dropped;
    every other character is kept.
    """
    origins = registry.where(~F.col("table_name").endswith(COPY_SUFFIX))
    twins = registry.select(F.col("keyspace").alias("_ks"),
                            F.col("table_name").alias("_twin"))
    missing = origins.join(
        twins,
        (F.col("keyspace") == F.col("_ks"))
        & (F.concat(F.col("table_name"), F.lit(COPY_SUFFIX)) == F.col("_twin")),
        "left_anti")
    stmt = F.substr(F.col("ddl"), F.instr(F.col("ddl"), "CREATE TABLE"))
    stmt = F.substr(stmt, F.lit(1), F.instr(stmt, ";"))
    heads = [F.concat(F.lit(start), F.col("keyspace"), F.lit("."), F.col("table_name"))
             for start in ("CREATE TABLE ", "CREATE TABLE IF NOT EXISTS ")]
    renamed = F.coalesce(*[
        F.when(F.startswith(F.col("_stmt"), head),
               F.concat(head, F.lit(COPY_SUFFIX), F.substr(F.col("_stmt"), F.length(head) + 1)))
        for head in heads])
    unnamed = F.raise_error(F.concat(F.lit("no CREATE TABLE statement names "), "table_name")).cast("string")
    return (missing.withColumn("_stmt", stmt)
            .select("keyspace",
                    F.concat(F.col("table_name"), F.lit(COPY_SUFFIX)).alias("table_name"),
                    F.coalesce(renamed, F.when(F.col("_stmt").isNotNull(), unnamed)).alias("ddl")))


def twin_schema_check(registry: DataFrame) -> DataFrame:
    """Each registered ``_copy`` twin against its origin: columns, key, expiry."""
    twins = registry.where(F.col("table_name").endswith(COPY_SUFFIX)).select(
        "keyspace", F.col("table_name").alias("target"),
        origin_name(F.col("table_name")).alias("origin"),
        F.col("columns").alias("t_columns"), F.col("partition_key").alias("t_pk"),
        F.col("clustering_key").alias("t_ck"), F.col("default_ttl").alias("t_ttl"))
    origins = registry.select(
        F.col("keyspace").alias("_ks"), F.col("table_name").alias("_origin"),
        "columns", "partition_key", "clustering_key", "default_ttl")
    pairs = twins.join(origins, (F.col("keyspace") == F.col("_ks"))
                       & (F.col("origin") == F.col("_origin")))
    return pairs.select(
        "keyspace", "target", "origin",
        F.coalesce(F.col("t_columns") == F.col("columns"), F.lit(False)).alias("columns_match"),
        F.coalesce((F.col("t_pk") == F.col("partition_key"))
                   & (F.col("t_ck") == F.col("clustering_key")), F.lit(False)).alias("keys_match"),
        F.coalesce(F.col("t_ttl") == F.col("default_ttl"), F.lit(False)).alias("ttl_match"))
