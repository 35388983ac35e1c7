"""Reference SQL (DuckDB dialect) for the quality jobs, over the raw tables as views."""

from kpiloom.plans.kpi_sql import ORDER_ROWS_CTE

ISO = r"'\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?'"

DQ_REPORT_SQL = """
WITH o AS (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS r1,
         count(*) FILTER (WHERE created_at IS NULL) AS r2,
         count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) AS r3,
         count(*) FILTER (WHERE cost < 0 AND NOT isnan(cost)) AS r4
  FROM site_orders),
p AS (SELECT count(*) FILTER (WHERE percent_complete < 0 OR percent_complete > 100) AS r5 FROM production_lots),
r AS (
  SELECT 1 AS rule_no, 'site_orders' AS table_name, 'Nulls in orders.order_id' AS message, r1 AS v FROM o
  UNION ALL SELECT 2, 'site_orders', 'Nulls in orders.created_at', r2 FROM o
  UNION ALL SELECT 3, 'site_orders', 'Duplicated order_id in orders', r3 FROM o
  UNION ALL SELECT 4, 'site_orders', 'Negative cost values found', r4 FROM o
  UNION ALL SELECT 5, 'production_lots', 'percent_complete out of range 0-100', r5 FROM p)
SELECT CAST(rule_no AS BIGINT) AS rule_no, table_name, message, CAST(v AS BIGINT) AS violations, v > 0 AS failed
FROM r"""


def _single(expr: str, table: str) -> str:
    return f"SELECT CAST({expr} AS BIGINT) AS violations, {expr} > 0 AS failed FROM {table}"


DQ_NULL_ORDER_ID_SQL = _single("count(*) FILTER (WHERE order_id IS NULL)", "site_orders")
DQ_NULL_CREATED_AT_SQL = _single("count(*) FILTER (WHERE created_at IS NULL)", "site_orders")
DQ_DUPLICATE_ORDER_ID_SQL = _single(
    "(count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')))", "site_orders")
DQ_NEGATIVE_COST_SQL = _single("count(*) FILTER (WHERE cost < 0 AND NOT isnan(cost))", "site_orders")
DQ_PERCENT_RANGE_SQL = _single(
    "count(*) FILTER (WHERE percent_complete < 0 OR percent_complete > 100)", "production_lots")

DQ_VIOLATING_ROWS_SQL = """
WITH ids AS (SELECT order_id FROM site_orders GROUP BY order_id HAVING count(*) >= 2)
SELECT 'site_orders' AS table_name, CAST(1 AS BIGINT) AS rule_no, order_id AS record_id, site, extracted_at
FROM site_orders WHERE order_id IS NULL
UNION ALL
SELECT 'site_orders', 2, order_id, site, extracted_at FROM site_orders WHERE created_at IS NULL
UNION ALL
SELECT 'site_orders', 3, s.order_id, s.site, s.extracted_at
FROM site_orders s JOIN ids ON s.order_id IS NOT DISTINCT FROM ids.order_id
UNION ALL
SELECT 'site_orders', 4, order_id, site, extracted_at FROM site_orders WHERE cost < 0 AND NOT isnan(cost)
UNION ALL
SELECT 'production_lots', 5, prod_id, site, extracted_at FROM production_lots
WHERE percent_complete < 0 OR percent_complete > 100"""

ORDERS_VALIDATED_SPLIT_SQL = f"""
SELECT order_id, site, created_at, completed_at,
       CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost, extracted_at
FROM site_orders
WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND trim(created_at) <> ''
  AND regexp_full_match(created_at, {ISO}) AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL
  AND NOT coalesce(cost < 0 AND NOT isnan(cost), false)"""

ROWS_WITHOUT_SITE_SQL = """
SELECT 'site_orders' AS table_name, count(*) AS dropped_rows,
       CAST(coalesce(sum(CAST(CASE WHEN isnan(cost) THEN NULL ELSE cost END AS DECIMAL(28,2))), 0) AS DOUBLE)
         AS dropped_cost
FROM site_orders WHERE site IS NULL
UNION ALL
SELECT 'production_lots', count(*), NULL FROM production_lots WHERE site IS NULL
UNION ALL
SELECT 'staff_roster', count(*), NULL FROM staff_roster WHERE site IS NULL"""

UNPARSEABLE_COMPLETION_DATES_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT s.completed_at AS completed_text, count(*) AS rows
FROM site_orders s
WHERE s.completed_at IS NOT NULL
  AND NOT (regexp_full_match(s.completed_at, {ISO}) AND TRY_CAST(s.completed_at AS TIMESTAMP) IS NOT NULL)
GROUP BY 1"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT 'site_orders' AS table_name, (SELECT count(*) FROM site_orders) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM site_orders)) AS distinct_rows
UNION ALL SELECT 'production_lots', (SELECT count(*) FROM production_lots),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM production_lots))
UNION ALL SELECT 'staff_roster', (SELECT count(*) FROM staff_roster),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_roster))
UNION ALL SELECT 'supplier_register', (SELECT count(*) FROM supplier_register),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM supplier_register))"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows
FROM ({EXACT_DUPLICATE_ROWS_SQL})"""

EXTRACT_SOURCES_SQL = """
SELECT 'site_orders' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE order_id IS NULL) AS null_first_column FROM site_orders
UNION ALL SELECT 'production_lots', count(*), count(*) FILTER (WHERE prod_id IS NULL) FROM production_lots
UNION ALL SELECT 'site_teams', count(*), count(*) FILTER (WHERE emp_id IS NULL) FROM site_teams"""

DQ_REPORT_BY_SITE_SQL = """
WITH o AS (
  SELECT site, count(*) FILTER (WHERE order_id IS NULL) AS r1, count(*) FILTER (WHERE created_at IS NULL) AS r2,
         count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), '<null>')) AS r3,
         count(*) FILTER (WHERE cost < 0 AND NOT isnan(cost)) AS r4
  FROM site_orders GROUP BY site),
p AS (SELECT site, count(*) FILTER (WHERE percent_complete < 0 OR percent_complete > 100) AS r5
      FROM production_lots GROUP BY site),
r AS (
  SELECT site, 1 AS rule_no, 'site_orders' AS table_name, 'Nulls in orders.order_id' AS message, r1 AS v FROM o
  UNION ALL SELECT site, 2, 'site_orders', 'Nulls in orders.created_at', r2 FROM o
  UNION ALL SELECT site, 3, 'site_orders', 'Duplicated order_id in orders', r3 FROM o
  UNION ALL SELECT site, 4, 'site_orders', 'Negative cost values found', r4 FROM o
  UNION ALL SELECT site, 5, 'production_lots', 'percent_complete out of range 0-100', r5 FROM p)
SELECT site, CAST(rule_no AS BIGINT) AS rule_no, table_name, message, CAST(v AS BIGINT) AS violations
FROM r WHERE v > 0"""
