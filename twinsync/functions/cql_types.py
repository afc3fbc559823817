"""Spark types for wide-column (CQL) column types.

Only needed for registry tables that hold no rows yet: their Spark schema is
derived from the registered column list. Tables with rows keep the types
their files carry.
"""

from __future__ import annotations

# CQL scalar type -> Spark SQL type. ``decimal`` and ``varint`` are unbounded
# in CQL; the widest Spark decimals stand in for them.
SCALAR_TYPES = {
    "ascii": "string",
    "bigint": "bigint",
    "blob": "binary",
    "boolean": "boolean",
    "counter": "bigint",
    "date": "date",
    "decimal": "decimal(38,10)",
    "double": "double",
    "duration": "string",
    "float": "float",
    "inet": "string",
    "int": "int",
    "smallint": "smallint",
    "text": "string",
    "time": "bigint",
    "timestamp": "timestamp",
    "timeuuid": "string",
    "tinyint": "tinyint",
    "uuid": "string",
    "varchar": "string",
    "varint": "decimal(38,0)",
}


def _split_args(text: str) -> list[str]:
    """Split ``a, map<b, c>`` at top-level commas."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(text[start:i].strip())
            start = i + 1
    parts.append(text[start:].strip())
    return [p for p in parts if p]


def spark_type(cql_type: str) -> str:
    """Spark SQL type text for one CQL type; user-defined types become JSON text."""
    t = cql_type.strip()
    low = t.lower()
    if "<" not in low:
        return SCALAR_TYPES.get(low, "string")
    outer, inner = low.split("<", 1)
    args = _split_args(t[len(outer) + 1 : t.rfind(">")])
    outer = outer.strip()
    if outer == "frozen" and len(args) == 1:
        return spark_type(args[0])
    if outer in ("list", "set") and len(args) == 1:
        return f"array<{spark_type(args[0])}>"
    if outer == "map" and len(args) == 2:
        return f"map<{spark_type(args[0])},{spark_type(args[1])}>"
    if outer == "tuple":
        fields = ",".join(f"_{i + 1}:{spark_type(a)}" for i, a in enumerate(args))
        return f"struct<{fields}>"
    return "string"


def schema_ddl(columns) -> str:
    """``name type, ...`` DDL for a registered column list (name, cql_type)."""
    return ", ".join(f"`{c['name']}` {spark_type(c['cql_type'])}" for c in columns)
