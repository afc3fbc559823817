"""Row-level differences between an origin and its copy, by key.

Missing and extra keys are anti-joins that shuffle only the key columns of
the other side. Changed rows need an inner join of whole rows on the full
key; the key is high-cardinality, so hash partitioning spreads even a hot
book or day evenly. Column comparison is null-safe (``<=>``): null equals
null, strings compare exactly, numbers by value, lists element by element in
order, structs field by field.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_keys(origin: DataFrame, copy: DataFrame, keys: Sequence[str],
                 carry: Sequence[str] = ()) -> DataFrame:
    """Origin rows whose key the copy lacks (keys plus ``carry`` columns)."""
    return origin.join(copy.select(*keys), list(keys), "left_anti").select(*keys, *carry)


def differs(left: Column, right: Column) -> Column:
    """True when two values differ (null-safe; never null)."""
    return ~left.eqNullSafe(right)


def changed_rows(origin: DataFrame, copy: DataFrame, keys: Sequence[str],
                 compare: Sequence[str] | None = None) -> DataFrame:
    """Keys in both tables whose rows differ, naming the differing columns.

    Output: keys, changed_columns (in table order), origin_updated_at,
    copy_updated_at.
    """
    compare = [c for c in (compare or origin.columns) if c not in keys]
    o = origin.select(*keys, *[F.col(c).alias(f"o_{c}") for c in compare])
    c = copy.select(*keys, *[F.col(x).alias(f"c_{x}") for x in compare])
    joined = o.join(c, list(keys), "inner")
    flags = [F.when(differs(F.col(f"o_{x}"), F.col(f"c_{x}")), F.lit(x)) for x in compare]
    changed = F.filter(F.array(*flags), lambda v: v.isNotNull())
    return (joined.select(*keys, changed.alias("changed_columns"),
                          F.col("o_updated_at").alias("origin_updated_at"),
                          F.col("c_updated_at").alias("copy_updated_at"))
            .where(F.size("changed_columns") > 0))


def rows_equal(origin_cols: Sequence[Column], copy_cols: Sequence[Column]) -> Column:
    """True when every compared column is null-safe equal."""
    eq = F.lit(True)
    for a, b in zip(origin_cols, copy_cols):
        eq = eq & a.eqNullSafe(b)
    return eq


def row_diff_summary(origin: DataFrame, copy: DataFrame, keys: Sequence[str],
                     by: str = "as_of_date") -> DataFrame:
    """Per ``by`` value (a key column): equal, changed, missing and extra keys."""
    compare = [c for c in origin.columns if c not in keys]
    o = origin.select(*keys, F.struct(*compare).alias("_o"), F.lit(True).alias("_in_o"))
    c = copy.select(*keys, F.struct(*compare).alias("_c"), F.lit(True).alias("_in_c"))
    joined = o.join(c, list(keys), "full_outer")
    both = F.col("_in_o") & F.col("_in_c")
    same = rows_equal([F.col(f"_o.{x}") for x in compare], [F.col(f"_c.{x}") for x in compare])
    return joined.groupBy(by).agg(
        F.count_if(both & same).alias("equal_rows"),
        F.count_if(both & ~same).alias("changed_rows"),
        F.count_if(F.col("_in_o") & F.col("_in_c").isNull()).alias("missing_rows"),
        F.count_if(F.col("_in_c") & F.col("_in_o").isNull()).alias("extra_rows"),
    )


def explain_difference(origin: DataFrame, copy: DataFrame, keys: Sequence[str], amount: str,
                       by: Sequence[str], label: str = "pnl") -> DataFrame:
    """By how much the sums of ``amount`` differ for each ``by`` group of either table, split by cause.

    An amount counts in its own row's group, and a null as 0. ``missing`` comes
    from keys that the copy lacks, ``removed`` from keys that the origin lacks,
    and ``restated`` from all others; together they are ``difference``.
    """
    groups = [c for c in by if c not in keys]
    sides = [df.select(*keys, F.struct(*groups, F.coalesce(amount, F.lit(0)).alias("amount")).alias(name))
             for df, name in ((origin, "_o"), (copy, "_c"))]
    joined = sides[0].join(sides[1], list(keys), "full_outer")
    zero, o, c = F.lit(0).cast("decimal(28,2)"), F.col("_o.amount").cast("decimal(28,2)"), F.col("_c.amount").cast("decimal(28,2)")
    alone_o, alone_c = F.col("_c").isNull(), F.col("_o").isNull()

    def part(side: str, *amounts: Column) -> Column:
        names = (f"origin_{label}", f"copy_{label}", "missing", "removed", "restated")
        return F.when(F.col(side).isNotNull(), F.struct(
            *[F.col(f"{side}.{g}").alias(g) for g in groups], *[a.alias(n) for a, n in zip(amounts, names)]))

    both = F.array_compact(F.array(
        part("_o", o, zero, F.when(alone_o, o).otherwise(zero), zero, F.when(alone_o, zero).otherwise(o)),
        part("_c", zero, c, zero, F.when(alone_c, -c).otherwise(zero), F.when(alone_c, zero).otherwise(-c))))
    sums = [F.sum(n).cast("decimal(28,2)").alias(n) for n in (f"origin_{label}", f"copy_{label}", "missing", "removed", "restated")]
    return (joined.select(*keys, F.explode(both).alias("p")).select(*keys, "p.*").groupBy(*by).agg(*sums)
            .withColumn("difference", (F.col(f"origin_{label}") - F.col(f"copy_{label}")).cast("decimal(28,2)")))


def key_text(keys: Sequence[str]) -> Column:
    """Key parts joined with '|': dates as YYYY-MM-DD, null as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def key_problems(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Keys with a null part or more than one row: table_name, key_text, occurrences."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | any_null)
            .select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"),
                    "occurrences"))
