"""Reference SQL (DuckDB dialect) stating what the KPI jobs return.

Each constant is a complete query over the raw tables registered as views under their own
names (``site_orders``, ``production_lots``, ``staff_roster``, ``supplier_register``). They
are used by the test-suite to check the Spark jobs; the run stamp ``generated_at`` is left out
because it is the time of the run.
"""

# Order rows with parsed dates: the same ISO layouts the Spark job accepts.
ORDER_ROWS_CTE = r"""
ord AS (
  SELECT order_id, site, extracted_at,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_ts,
         CASE WHEN regexp_full_match(completed_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(completed_at AS TIMESTAMP) END AS completed_ts,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost
  FROM site_orders),
ordx AS (
  SELECT *, CAST(floor((epoch_us(completed_ts) - epoch_us(created_ts)) / 86400e6) AS BIGINT) AS lead_days,
         coalesce(strftime(created_ts, '%Y-%m'), 'NaT') AS year_month
  FROM ord)"""

PRODUCTION_ROWS_CTE = r"""
prd AS (
  SELECT prod_id, site, percent_complete, defects, extracted_at,
         CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(start_date AS TIMESTAMP) END AS start_ts
  FROM production_lots),
prdx AS (SELECT *, coalesce(strftime(start_ts, '%Y-%m'), 'NaT') AS year_month FROM prd)"""

ORDER_KPIS_CTE = """
o AS (
  SELECT site, year_month, count(order_id) AS n, count(completed_ts) AS done,
         avg(lead_days) AS lead_mean, sum(CAST(cost AS DECIMAL(28,2))) AS cost_sum
  FROM ordx WHERE site IS NOT NULL GROUP BY 1, 2)"""

PRODUCTION_KPIS_CTE = """
p AS (
  SELECT site, year_month, avg(CAST(percent_complete AS DOUBLE)) AS pct_mean,
         sum(defects) AS defect_sum, count(prod_id) AS lots
  FROM prdx WHERE site IS NOT NULL GROUP BY 1, 2)"""

ALIGNED_COLUMNS = """
       coalesce(n, 0) AS orders_count, coalesce(done, 0) AS completed_count,
       round_even(coalesce(lead_mean, 0) * 100, 0) / 100 AS avg_lead_days,
       CAST(coalesce(cost_sum, 0) AS DOUBLE) AS cost_total,
       round_even(coalesce(pct_mean, 0) * 100, 0) / 100 AS avg_percent_complete,
       CAST(coalesce(defect_sum, 0) AS BIGINT) AS defects_total,
       coalesce(lots, 0) AS production_count"""

RATE_AND_DATE = """
       round_even(coalesce(done / nullif(n, 0), 0) * 1000, 0) / 1000 AS completion_rate,
       TRY_CAST(year_month || '-01' AS DATE) AS year_month_date"""

ORDER_KPIS_SQL = f"""
WITH {ORDER_ROWS_CTE}, {ORDER_KPIS_CTE}
SELECT site, year_month, n AS orders_count, done AS completed_count,
       round_even(coalesce(lead_mean, 0) * 100, 0) / 100 AS avg_lead_days,
       CAST(coalesce(cost_sum, 0) AS DOUBLE) AS cost_total
FROM o"""

PRODUCTION_KPIS_SQL = f"""
WITH {PRODUCTION_ROWS_CTE}, {PRODUCTION_KPIS_CTE}
SELECT site, year_month, round_even(pct_mean * 100, 0) / 100 AS avg_percent_complete,
       CAST(coalesce(defect_sum, 0) AS BIGINT) AS defects_total, lots AS production_count
FROM p"""

KPI_ALIGN_SQL = f"""
WITH {ORDER_ROWS_CTE}, {PRODUCTION_ROWS_CTE}, {ORDER_KPIS_CTE}, {PRODUCTION_KPIS_CTE}
SELECT site, year_month, {ALIGNED_COLUMNS}
FROM o FULL JOIN p USING (site, year_month)"""

# Monthly KPI table without the run stamp.
KPI_MONTHLY_SQL = f"""
WITH {ORDER_ROWS_CTE}, {PRODUCTION_ROWS_CTE}, {ORDER_KPIS_CTE}, {PRODUCTION_KPIS_CTE}
SELECT site, year_month, {ALIGNED_COLUMNS}, {RATE_AND_DATE}
FROM o FULL JOIN p USING (site, year_month)"""

# Enriched KPI table without the run stamp.
KPI_ENRICHED_SQL = f"""
WITH {ORDER_ROWS_CTE}, {PRODUCTION_ROWS_CTE}, {ORDER_KPIS_CTE}, {PRODUCTION_KPIS_CTE},
e AS (SELECT site, count(*) AS heads FROM staff_roster WHERE site IS NOT NULL GROUP BY 1)
SELECT site, year_month, {ALIGNED_COLUMNS}, {RATE_AND_DATE},
       coalesce(heads, 0) AS employee_count,
       (SELECT count(*) FROM supplier_register) AS supplier_count
FROM o FULL JOIN p USING (site, year_month) LEFT JOIN e USING (site)"""

ORDER_ROWS_DERIVED_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT order_id, site, created_ts, completed_ts,
       CAST(floor((epoch_us(completed_ts) - epoch_us(created_ts)) / 86400e6) AS BIGINT) AS lead_days,
       CAST(completed_ts IS NOT NULL AS BIGINT) AS is_completed,
       coalesce(strftime(created_ts, '%Y-%m'), 'NaT') AS year_month, cost, extracted_at
FROM ord"""

PRODUCTION_ROWS_DERIVED_SQL = f"""
WITH {PRODUCTION_ROWS_CTE}
SELECT prod_id, site, start_ts, year_month, percent_complete, defects,
       percent_complete IS NULL OR percent_complete BETWEEN 0 AND 100 AS pct_in_range
FROM prdx"""

STAFF_HEADCOUNT_SQL = """
SELECT site, count(*) AS employee_count FROM staff_roster WHERE site IS NOT NULL GROUP BY 1"""

SUPPLIER_TOTAL_SQL = """
SELECT count(*) AS supplier_count FROM supplier_register"""
