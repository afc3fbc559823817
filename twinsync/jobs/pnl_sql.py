"""Reference SQL (DuckDB dialect) for the P&L jobs whose result SQL can state.

Each constant computes, over the extract tables registered as views under
their own names, exactly what the job of the same purpose returns. Tests run
both and compare rows. Jobs whose outcome depends on evaluating condition
text, on estimates or on random samples have no entry here.
"""

_SLICE_KEY = "s.as_of_date = c.as_of_date AND s.book_id = c.book_id AND s.trade_id = c.trade_id"


def _upserted_copy(slice_filter: str) -> str:
    """trade_pnl_copy after upserting the trade_pnl rows meeting a filter."""
    return (
        f"WITH s AS (SELECT * FROM trade_pnl WHERE {slice_filter}) "
        f"SELECT * FROM trade_pnl_copy c WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_SLICE_KEY}) "
        f"UNION ALL SELECT * FROM s"
    )


ALL_PNL_ROWS_SQL = "SELECT * FROM trade_pnl"

ACTIVE_PNL_ROWS_SQL = "SELECT * FROM trade_pnl WHERE status = 'active'"

ACTIVE_PNL_COUNT_SQL = "SELECT count(*) AS row_count FROM trade_pnl WHERE status = 'active'"

PNL_ROWS_OF_ONE_DAY_SQL = "SELECT * FROM trade_pnl WHERE as_of_date = DATE '2025-03-14'"

PNL_ROWS_SINCE_DAY_SQL = "SELECT * FROM trade_pnl WHERE as_of_date >= DATE '2025-06-02'"

INVOICES_IN_RANGE_SQL = (
    "SELECT * FROM invoice_ledger "
    "WHERE as_of_date >= DATE '2025-03-03' AND as_of_date < DATE '2025-03-08'"
)

PNL_ROWS_IN_ANY_SLICE_SQL = (
    "SELECT * FROM trade_pnl WHERE as_of_date >= DATE '2025-06-16' "
    "OR as_of_date = DATE '2025-06-20' OR as_of_date < DATE '2024-01-05'"
)

COPY_AFTER_ONE_SLICE_SQL = _upserted_copy("as_of_date >= DATE '2025-06-02'")

COPY_AFTER_SLICES_SQL = _upserted_copy(
    "as_of_date = DATE '2024-11-15' OR as_of_date >= DATE '2025-06-02' "
    "OR as_of_date BETWEEN DATE '2025-06-10' AND DATE '2025-06-13'")

COPY_AFTER_SYNC_SQL = _upserted_copy("updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'")

COPY_AFTER_RANGE_SQL = _upserted_copy("as_of_date BETWEEN DATE '2025-01-02' AND DATE '2025-06-30'")

COPY_UNCHANGED_SQL = "SELECT * FROM trade_pnl_copy"

COPY_AFTER_MIRROR_SQL = (
    "SELECT * FROM trade_pnl UNION ALL SELECT * FROM trade_pnl_copy c "
    "WHERE NOT EXISTS (SELECT 1 FROM trade_pnl s WHERE " + _SLICE_KEY + ")"
)

RECENT_PNL_CLONE_SQL = "SELECT * FROM trade_pnl WHERE as_of_date >= DATE '2025-06-02'"

INVOICE_CLONE_SQL = (
    "SELECT * FROM invoice_ledger WHERE as_of_date >= DATE '2025-06-02' "
    "OR as_of_date IN (DATE '2024-12-31', DATE '2025-01-02')"
)

PNL_CLONE_DEFINITION_SQL = (
    "SELECT keyspace, 'trade_pnl_hist' AS table_name, columns, partition_key, clustering_key, "
    "comment, default_ttl, CAST(0 AS BIGINT) AS row_count FROM table_catalog "
    "WHERE keyspace = 'pnl_ops' AND table_name = 'trade_pnl'"
)

ACTIVE_COUNTS_COMPARED_SQL = (
    "SELECT l AS left_count, r AS right_count, l = r AS counts_equal, abs(l - r) AS abs_diff FROM "
    "(SELECT (SELECT count(*) FROM trade_pnl WHERE status = 'active') AS l, "
    "(SELECT count(*) FROM trade_pnl_copy WHERE status = 'active') AS r)"
)


def _grouped_counts(keys: list[str], where: str = "") -> str:
    on = " AND ".join(f"o.{k} IS NOT DISTINCT FROM c.{k}" for k in keys)
    cols = ", ".join(keys)
    picked = ", ".join(f"coalesce(o.{k}, c.{k}) AS {k}" for k in keys)
    return (
        f"WITH o AS (SELECT {cols}, count(*) AS n FROM trade_pnl GROUP BY ALL), "
        f"c AS (SELECT {cols}, count(*) AS n FROM trade_pnl_copy GROUP BY ALL), "
        f"j AS (SELECT {picked}, coalesce(o.n, 0) AS origin_count, coalesce(c.n, 0) AS copy_count "
        f"FROM o FULL JOIN c ON {on}) "
        f"SELECT *, origin_count = copy_count AS counts_equal, "
        f"abs(origin_count - copy_count) AS abs_diff FROM j {where}"
    )


DAILY_COUNTS_COMPARED_SQL = _grouped_counts(["as_of_date"])

BOOK_DAY_COUNT_DIFFERENCES_SQL = (
    "SELECT as_of_date, book_id, origin_count, copy_count, abs_diff FROM ("
    + _grouped_counts(["as_of_date", "book_id"], "WHERE origin_count <> copy_count") + ")"
)

STATUS_COUNTS_COMPARED_SQL = (
    "SELECT status, origin_count, copy_count, counts_equal FROM (" + _grouped_counts(["status"]) + ")"
)

PNL_KEYS_MISSING_FROM_COPY_SQL = (
    "SELECT as_of_date, book_id, trade_id, updated_at FROM trade_pnl s WHERE NOT EXISTS "
    "(SELECT 1 FROM trade_pnl_copy c WHERE " + _SLICE_KEY + ")"
)

COPY_KEYS_NOT_IN_PNL_SQL = (
    "SELECT as_of_date, book_id, trade_id, updated_at FROM trade_pnl_copy c WHERE NOT EXISTS "
    "(SELECT 1 FROM trade_pnl s WHERE " + _SLICE_KEY + ")"
)

_COMPARED = ["desk", "counterparty", "instrument", "currency", "status", "notional",
             "pnl_amount", "pnl_usd", "risk", "tags", "comment", "updated_at"]

_FLAGS = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _COMPARED)

CHANGED_PNL_ROWS_SQL = (
    "SELECT * FROM (SELECT o.as_of_date, o.book_id, o.trade_id, "
    f"list_filter([{_FLAGS}], lambda x: x IS NOT NULL) AS changed_columns, "
    "o.updated_at AS origin_updated_at, c.updated_at AS copy_updated_at "
    "FROM trade_pnl o JOIN trade_pnl_copy c "
    "ON o.as_of_date = c.as_of_date AND o.book_id = c.book_id AND o.trade_id = c.trade_id) "
    "WHERE len(changed_columns) > 0"
)

_SAME = " AND ".join(f"o.{c} IS NOT DISTINCT FROM c.{c}" for c in _COMPARED)

ROW_DIFFERENCES_BY_DAY_SQL = (
    "SELECT coalesce(o.as_of_date, c.as_of_date) AS as_of_date, "
    f"count(*) FILTER (WHERE o.trade_id IS NOT NULL AND c.trade_id IS NOT NULL AND {_SAME}) AS equal_rows, "
    f"count(*) FILTER (WHERE o.trade_id IS NOT NULL AND c.trade_id IS NOT NULL AND NOT ({_SAME})) AS changed_rows, "
    "count(*) FILTER (WHERE c.trade_id IS NULL) AS missing_rows, "
    "count(*) FILTER (WHERE o.trade_id IS NULL) AS extra_rows "
    "FROM trade_pnl o FULL JOIN trade_pnl_copy c "
    "ON o.as_of_date = c.as_of_date AND o.book_id = c.book_id AND o.trade_id = c.trade_id "
    "GROUP BY 1"
)


def _key_problems(table: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, {text} AS key_text, count(*) AS occurrences "
            f"FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR bool_or({nulls})")


KEY_PROBLEMS_SQL = " UNION ALL ".join([
    _key_problems("trade_pnl", ["as_of_date", "book_id", "trade_id"]),
    _key_problems("trade_pnl_copy", ["as_of_date", "book_id", "trade_id"]),
    _key_problems("invoice_ledger", ["invoice_id"]),
])

TWIN_SCHEMA_CHECK_SQL = (
    "SELECT t.keyspace, t.table_name AS target, o.table_name AS origin, "
    "t.columns = o.columns AS columns_match, "
    "t.partition_key = o.partition_key AND t.clustering_key = o.clustering_key AS keys_match, "
    "t.default_ttl = o.default_ttl AS ttl_match "
    "FROM table_catalog t JOIN table_catalog o ON t.keyspace = o.keyspace "
    "AND suffix(t.table_name, '_copy') AND o.table_name = t.table_name[1:-6]"
)

TWIN_DDL_SQL = (
    "WITH t AS (SELECT keyspace, table_name, "
    "substr(ddl, strpos(ddl, 'CREATE TABLE')) AS d FROM table_catalog c "
    "WHERE NOT suffix(table_name, '_copy') AND NOT EXISTS (SELECT 1 FROM table_catalog x "
    "WHERE x.keyspace = c.keyspace AND x.table_name = c.table_name || '_copy')), "
    "s AS (SELECT keyspace, table_name, substr(d, 1, strpos(d, ';')) AS stmt, "
    "'CREATE TABLE ' || keyspace || '.' || table_name AS head FROM t) "
    "SELECT keyspace, table_name || '_copy' AS table_name, "
    "CASE WHEN starts_with(stmt, head) THEN head || '_copy' || substr(stmt, length(head) + 1) "
    "ELSE stmt END AS ddl FROM s"
)

_TIME = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] "
_COPY_FORM = _TIME + r"(SUCCESS|FAILED \(exit (-?\d+)\)): (.*?) → (.*?) \| as_of_date (.*) \| Log: (.+\.log)$"
_SKIP_FORM = _TIME + r"SKIPPED: Invalid entry → (.*)$"

PARSED_LOG_SQL = (
    "WITH d AS (SELECT DISTINCT ON (run_id, line_no) * FROM copy_run_log), "
    f"p AS (SELECT *, regexp_matches(line, '{_COPY_FORM}') AS is_copy, "
    f"NOT regexp_matches(line, '{_COPY_FORM}') AND regexp_matches(line, '{_SKIP_FORM}') AS is_skip FROM d) "
    "SELECT run_id, line_no, "
    "CASE WHEN is_copy THEN timezone('UTC', strptime(regexp_extract(line, "
    f"'{_COPY_FORM}', 1), '%Y-%m-%d %H:%M:%S')) WHEN is_skip THEN timezone('UTC', strptime(regexp_extract(line, "
    f"'{_SKIP_FORM}', 1), '%Y-%m-%d %H:%M:%S')) END AS logged_at, "
    f"CASE WHEN is_copy AND regexp_extract(line, '{_COPY_FORM}', 2) = 'SUCCESS' THEN 'SUCCESS' "
    "WHEN is_copy THEN 'FAILED' WHEN is_skip THEN 'SKIPPED' ELSE 'UNPARSED' END AS status, "
    f"CASE WHEN is_copy AND regexp_extract(line, '{_COPY_FORM}', 2) <> 'SUCCESS' "
    f"THEN CAST(regexp_extract(line, '{_COPY_FORM}', 3) AS INTEGER) END AS exit_code, "
    f"CASE WHEN is_copy THEN regexp_extract(line, '{_COPY_FORM}', 4) END AS origin, "
    f"CASE WHEN is_copy THEN regexp_extract(line, '{_COPY_FORM}', 5) END AS target, "
    f"CASE WHEN is_copy THEN regexp_extract(line, '{_COPY_FORM}', 6) END AS condition, "
    f"CASE WHEN is_copy THEN regexp_extract(line, '{_COPY_FORM}', 7) END AS log_file, "
    f"CASE WHEN is_skip THEN regexp_extract(line, '{_SKIP_FORM}', 2) END AS entry_text, "
    "written_at, manifest_id FROM p"
)

_PARSED_COLUMNS = ("run_id, line_no, logged_at, status, exit_code, origin, target, condition, "
                   "log_file, entry_text")

PARSED_LOG_ROWS_SQL = f"SELECT {_PARSED_COLUMNS} FROM ({PARSED_LOG_SQL})"

RUN_SUMMARY_SQL = (
    f"SELECT run_id, max(manifest_id) AS manifest_id, min(written_at) AS started_at, "
    "max(written_at) AS ended_at, count(*) AS lines, "
    "count(*) FILTER (WHERE status = 'SUCCESS') AS successes, "
    "count(*) FILTER (WHERE status = 'FAILED') AS failures, "
    "count(*) FILTER (WHERE status = 'SKIPPED') AS skipped, "
    "count(*) FILTER (WHERE status = 'UNPARSED') AS unparsed "
    f"FROM ({PARSED_LOG_SQL}) GROUP BY run_id"
)

LATEST_JOB_STATUS_SQL = (
    "SELECT target, condition, arg_max(status, (logged_at, run_id, line_no)) AS last_status, "
    "max(logged_at) AS last_at, count(*) FILTER (WHERE status = 'SUCCESS') AS successes, "
    "count(*) FILTER (WHERE status = 'FAILED') AS failures "
    f"FROM ({PARSED_LOG_SQL}) WHERE status IN ('SUCCESS', 'FAILED') GROUP BY target, condition"
)

FAILURES_BY_TARGET_SQL = (
    "SELECT target, exit_code, count(*) AS failed_lines, count(DISTINCT run_id) AS runs, "
    "min(logged_at) AS first_at, max(logged_at) AS last_at "
    f"FROM ({PARSED_LOG_SQL}) WHERE status = 'FAILED' GROUP BY target, exit_code"
)

HOURLY_FAILURES_SQL = (
    "SELECT target, to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS window_start, "
    f"count(*) AS failed_lines FROM ({PARSED_LOG_SQL}) WHERE status = 'FAILED' GROUP BY ALL"
)

DAILY_PNL_COUNTS_SQL = (
    "SELECT as_of_date, count(*) AS row_count, count(DISTINCT book_id) AS book_count, "
    "max(updated_at) AS last_updated_at FROM trade_pnl GROUP BY as_of_date"
)

LATE_PNL_ROWS_SQL = (
    "SELECT as_of_date, count(*) AS late_rows, max(updated_at) AS last_updated_at "
    "FROM trade_pnl WHERE epoch_us(updated_at) >= "
    "(date_diff('day', DATE '1970-01-01', as_of_date) + 2) * 86400000000 GROUP BY as_of_date"
)
