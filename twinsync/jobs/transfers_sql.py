"""Reference SQL (DuckDB) for the jobs that move whole tables."""

LAST_ROW_OF_EACH_TRADE_SQL = """
SELECT * FROM trade_pnl
QUALIFY row_number() OVER (PARTITION BY trade_id
    ORDER BY updated_at DESC NULLS LAST, as_of_date DESC, book_id DESC) = 1
"""

REPAIRED_PNL_COPY_SQL = """
SELECT o.*, CASE WHEN c.trade_id IS NULL THEN 'ADDED' WHEN o IS DISTINCT FROM c THEN 'REPLACED' ELSE 'KEPT' END AS action
FROM trade_pnl o LEFT JOIN trade_pnl_copy c USING (as_of_date, book_id, trade_id)
UNION ALL
SELECT c.*, 'KEPT' FROM trade_pnl_copy c ANTI JOIN trade_pnl o USING (as_of_date, book_id, trade_id)
"""

CLONED_KEYSPACE_SQL = """
WITH counts AS (
    SELECT 'trade_pnl' AS table_name, count(*) AS n FROM trade_pnl
    UNION ALL SELECT 'trade_pnl_copy', count(*) FROM trade_pnl_copy
    UNION ALL SELECT 'invoice_ledger', count(*) FROM invoice_ledger
)
SELECT 'pnl_ops_dr' AS keyspace, table_name, columns, partition_key, clustering_key, comment, default_ttl,
       coalesce(n, 0) AS origin_count, coalesce(n, 0) AS target_count, true AS counts_equal, 0::BIGINT AS abs_diff
FROM table_catalog LEFT JOIN counts USING (table_name) WHERE lower(keyspace) = 'pnl_ops'
"""

INVOICE_LINES_SQL = """
SELECT counterparty, as_of_date, invoice_id, line_no::INT AS line_no, line_amounts[line_no] AS line_amount,
       currency, status, issued_at, due_date
FROM (SELECT *, unnest(range(1, len(line_amounts) + 1)) AS line_no FROM invoice_ledger)
WHERE counterparty IS NOT NULL AND as_of_date IS NOT NULL AND invoice_id IS NOT NULL
"""

MARKS_AFTER_COPY_SQL = """
WITH both_sides AS (
    SELECT o.as_of_date AS day, o.mark_id AS mark, o AS sent, c AS held
    FROM (SELECT * FROM trade_mark WHERE as_of_date >= '2024-09-30' OR as_of_date = '2024-10-01') o
    LEFT JOIN trade_mark_copy c ON o.as_of_date = c.as_of_date AND o.mark_id = c.mark_id
)
SELECT day AS as_of_date, mark AS mark_id, {cells}
FROM both_sides
UNION ALL
SELECT * FROM trade_mark_copy c WHERE NOT EXISTS (SELECT 1 FROM both_sides WHERE day = c.as_of_date AND mark = c.mark_id)
""".format(cells=", ".join(f"""
    CASE WHEN sent.{c}.value IS NULL OR sent.{c}.write_time IS NULL
         THEN CASE WHEN held.{c}.value IS NOT NULL AND held.{c}.write_time IS NOT NULL THEN held.{c} END
         WHEN held.{c}.value IS NULL OR held.{c}.write_time IS NULL THEN sent.{c}
         WHEN (sent.{c}.write_time, sent.{c}.value, coalesce(sent.{c}.ttl, 2147483648::BIGINT))
            > (held.{c}.write_time, held.{c}.value, coalesce(held.{c}.ttl, 2147483648::BIGINT)) THEN sent.{c} ELSE held.{c} END AS {c}"""
    for c in ("price", "source", "status", "note")))

DIFFERING_PNL_KEYS_SQL = """
SELECT as_of_date, book_id, trade_id,
       CASE WHEN c.trade_id IS NULL THEN 'MISSING' WHEN o.trade_id IS NULL THEN 'EXTRA' ELSE 'CHANGED' END AS difference
FROM trade_pnl o FULL JOIN trade_pnl_copy c USING (as_of_date, book_id, trade_id)
WHERE o IS DISTINCT FROM c
"""

PNL_DIFFERENCE_SQL = """
WITH o AS (SELECT *, coalesce(pnl_amount, 0) AS amount,
                  EXISTS (SELECT 1 FROM trade_pnl_copy c WHERE (c.as_of_date, c.book_id, c.trade_id) = (t.as_of_date, t.book_id, t.trade_id)) AS known FROM trade_pnl t),
     c AS (SELECT *, coalesce(pnl_amount, 0) AS amount,
                  EXISTS (SELECT 1 FROM trade_pnl o WHERE (o.as_of_date, o.book_id, o.trade_id) = (t.as_of_date, t.book_id, t.trade_id)) AS known FROM trade_pnl_copy t),
     parts AS (
        SELECT as_of_date, book_id, currency, amount AS origin_pnl, 0 AS copy_pnl, if(known, 0, amount) AS missing, 0 AS removed, if(known, amount, 0) AS restated FROM o
        UNION ALL
        SELECT as_of_date, book_id, currency, 0, amount, 0, if(known, 0, -amount), if(known, -amount, 0) FROM c)
SELECT as_of_date, book_id, currency, sum(origin_pnl) AS origin_pnl, sum(copy_pnl) AS copy_pnl, sum(missing) AS missing,
       sum(removed) AS removed, sum(restated) AS restated, sum(origin_pnl) - sum(copy_pnl) AS difference
FROM parts GROUP BY ALL
"""
