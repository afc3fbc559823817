"""Backfill manifests: JSON arrays of ``{"table_name", "as_of_date_conditions"}``.

Decoding needs strict JSON: a body with trailing text, a byte-order mark or
only white space must be rejected, while duplicate keys and escaped Unicode
are legal. Spark's built-in JSON readers are lenient about trailing text, so
bodies are decoded by a small Arrow-batched pandas UDF (one ``json.loads``
per manifest). Everything after decoding — exploding entries and conditions,
naming origins and targets, statuses — is plain Spark SQL.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# reason (null when the body is a JSON array) and the typed entries.
DECODED_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("entries", T.ArrayType(T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("well_formed", T.BooleanType()),
    ]))),
])

COPY_SUFFIX = "_copy"


def _make_decoder():
    """Build the decoding UDF.

    The helpers are defined inside this factory so they travel to the Python
    workers by value: executors need no copy of this package installed.
    """
    suffix = COPY_SUFFIX

    def reject_constant(name: str):
        raise ValueError(f"non-standard JSON constant {name}")

    def decode_one(body) -> dict:
        if body is None or body == "" or body.isspace():
            return {"reason": "EMPTY", "entries": None}
        try:
            value = json.loads(body, parse_constant=reject_constant)
            if "\\u" in body:  # half of a surrogate pair is no character: it becomes a question mark
                value = json.loads(json.dumps(value, ensure_ascii=False).encode("utf-8", "replace"))
        except ValueError:
            return {"reason": "NOT_JSON", "entries": None}
        if not isinstance(value, list):
            return {"reason": "NOT_ARRAY", "entries": None}
        entries = []
        for entry in value:
            name = entry.get("table_name") if isinstance(entry, dict) else None
            name = name if isinstance(name, str) else None
            conds = entry.get("as_of_date_conditions") if isinstance(entry, dict) else None
            conds = conds if isinstance(conds, list) and all(isinstance(c, str) for c in conds) else None
            well_formed = bool(name) and name.endswith(suffix) and bool(conds)
            entries.append({"table_name": name, "conditions": conds, "well_formed": well_formed})
        return {"reason": None, "entries": entries}

    def decode(body: pd.Series) -> pd.DataFrame:
        decoded = [decode_one(b) for b in body]
        return pd.DataFrame({"reason": [d["reason"] for d in decoded],
                             "entries": [d["entries"] for d in decoded]})

    return pandas_udf(decode, DECODED_TYPE), decode_one


# Decode manifest bodies: reason (null when valid) and typed entries.
decode_manifest, decode_body = _make_decoder()


def origin_name(table_name: Column) -> Column:
    """Table name without one trailing ``_copy`` (null when it has none)."""
    return F.when(table_name.endswith(COPY_SUFFIX),
                  F.substr(table_name, F.lit(1), F.length(table_name) - len(COPY_SUFFIX)))


def qualified(keyspace: Column, table: Column) -> Column:
    return F.concat(keyspace, F.lit("."), table)


def plan_jobs(manifests: DataFrame, id_col: str = "manifest_id",
              keyspace_col: str = "keyspace", body_col: str = "body") -> DataFrame:
    """One row per copy job, skipped entry or invalid manifest.

    Columns: manifest_id, entry_no, condition_no, origin, target, condition,
    status ('PLANNED', 'SKIPPED' or 'INVALID'). Positions are 0-based in file
    order; repeated conditions are kept. Each body is decoded once; entries
    and conditions are expanded with higher-order functions and one explode.
    """
    decoded = manifests.select(F.col(id_col).alias("manifest_id"),
                               F.col(keyspace_col).alias("_ks"),
                               decode_manifest(F.col(body_col)).alias("_d"))
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")

    def job(entry_no, condition_no, origin, target, condition, status):
        return F.struct(entry_no.alias("entry_no"), condition_no.alias("condition_no"),
                        origin.alias("origin"), target.alias("target"),
                        condition.alias("condition"), F.lit(status).alias("status"))

    def entry_rows(e, i):
        base = origin_name(e["table_name"])
        target = F.when(base.isNotNull(), qualified(F.col("_ks"), e["table_name"]))
        origin = qualified(F.col("_ks"), base)
        planned = F.transform(e["conditions"], lambda c, j: job(i, j, origin, target, c, "PLANNED"))
        skipped = F.array(job(i, null_int, origin, target, null_str, "SKIPPED"))
        return F.when(e["well_formed"], planned).otherwise(skipped)

    rows = F.when(F.col("_d.reason").isNull(),
                  F.flatten(F.transform(F.col("_d.entries"), entry_rows))) \
        .otherwise(F.array(job(null_int, null_int, null_str, null_str, null_str, "INVALID")))
    return decoded.select("manifest_id", F.explode(rows).alias("_j")).select("manifest_id", "_j.*")


def quarantine(manifests: DataFrame, id_col: str = "manifest_id",
               body_col: str = "body") -> DataFrame:
    """Manifests whose body is not a JSON array: manifest_id, reason, body."""
    decoded = manifests.select(F.col(id_col).alias("manifest_id"), F.col(body_col).alias("body"),
                               decode_manifest(F.col(body_col)).alias("_d"))
    return (decoded.where(F.col("_d.reason").isNotNull())
            .select("manifest_id", F.col("_d.reason").alias("reason"), "body"))
