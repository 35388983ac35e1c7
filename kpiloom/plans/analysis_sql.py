"""Reference SQL (DuckDB dialect) for the analysis jobs, over the raw tables as views."""

from kpiloom.plans.kpi_sql import (
    ALIGNED_COLUMNS,
    KPI_MONTHLY_SQL,
    ORDER_KPIS_CTE,
    ORDER_ROWS_CTE,
    PRODUCTION_KPIS_CTE,
    PRODUCTION_ROWS_CTE,
    RATE_AND_DATE,
)

MONEY = "CAST(cost AS DECIMAL(28,2))"
KPI = f"kpi AS ({KPI_MONTHLY_SQL})"
KEYS = f"WITH {ORDER_ROWS_CTE}, {PRODUCTION_ROWS_CTE}"
MONTH_INDEX = "(year(year_month_date) * 12 + month(year_month_date) - 1)"

SITES_WITHOUT_STAFF_SQL = f"""
{KEYS},
k AS (SELECT site, year_month FROM ordx WHERE site IS NOT NULL
      UNION SELECT site, year_month FROM prdx WHERE site IS NOT NULL)
SELECT site, count(*) AS kpi_rows FROM k
WHERE site NOT IN (SELECT site FROM staff_roster WHERE site IS NOT NULL)
GROUP BY site"""

STAFF_ONLY_SITES_SQL = """
SELECT site, count(*) AS employee_count FROM staff_roster
WHERE site IS NOT NULL
  AND site NOT IN (SELECT site FROM site_orders WHERE site IS NOT NULL
                   UNION SELECT site FROM production_lots WHERE site IS NOT NULL)
GROUP BY site"""

STAFF_DUPLICATE_IDS_SQL = """
SELECT emp_id, count(*) AS rows_with_id,
       count(DISTINCT (coalesce(name, chr(0)) || chr(1) || coalesce(site, chr(0)))) AS distinct_rows,
       count(DISTINCT site) AS sites
FROM staff_roster WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) >= 2"""

KPI_RECONCILIATION_SQL = f"""
WITH {ORDER_ROWS_CTE}, {PRODUCTION_ROWS_CTE}, {ORDER_KPIS_CTE}, {PRODUCTION_KPIS_CTE},
m AS (SELECT site, year_month, {ALIGNED_COLUMNS} FROM o FULL JOIN p USING (site, year_month)),
ks AS (SELECT site, sum(orders_count) AS kpi_orders, CAST(sum(CAST(cost_total AS DECIMAL(28,2))) AS DOUBLE) AS kpi_cost,
              sum(production_count) AS kpi_lots, sum(defects_total) AS kpi_defects FROM m GROUP BY site),
ro AS (SELECT site, count(order_id) AS raw_orders,
              CAST(coalesce(sum(CAST(cost AS DECIMAL(28,2))), 0) AS DOUBLE) AS raw_cost
       FROM ord WHERE site IS NOT NULL GROUP BY site),
rp AS (SELECT site, count(prod_id) AS raw_lots, coalesce(sum(defects), 0) AS raw_defects
       FROM production_lots WHERE site IS NOT NULL GROUP BY site),
r AS (SELECT site, coalesce(raw_orders, 0) AS raw_orders, coalesce(raw_cost, 0) AS raw_cost,
             coalesce(raw_lots, 0) AS raw_lots, coalesce(raw_defects, 0) AS raw_defects
      FROM ro FULL JOIN rp USING (site))
SELECT site, raw_orders, CAST(kpi_orders AS BIGINT) AS kpi_orders, raw_cost, kpi_cost, raw_lots,
       CAST(kpi_lots AS BIGINT) AS kpi_lots, CAST(raw_defects AS BIGINT) AS raw_defects,
       CAST(kpi_defects AS BIGINT) AS kpi_defects,
       raw_orders = kpi_orders AND raw_cost = kpi_cost AND raw_lots = kpi_lots AND raw_defects = kpi_defects
         AS balanced
FROM r JOIN ks USING (site)"""

ORDERS_LATEST_STATE_SQL = """
SELECT order_id, site, created_at, completed_at, cost, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, site DESC NULLS LAST,
         created_at DESC NULLS LAST, completed_at DESC NULLS LAST, cost DESC NULLS LAST) AS rn
  FROM site_orders WHERE order_id IS NOT NULL)
WHERE rn = 1"""


def _as_of(at: str) -> str:
    body = KPI_MONTHLY_SQL.replace("FROM site_orders", f"FROM site_orders WHERE extracted_at <= TIMESTAMP '{at}'")
    return body.replace("FROM production_lots", f"FROM production_lots WHERE extracted_at <= TIMESTAMP '{at}'")


KPI_AS_OF_SQL = _as_of("2025-07-01 00:00:00")

KPI_RESTATEMENTS_SQL = f"""
WITH cur AS ({KPI_MONTHLY_SQL}), pub AS ({KPI_AS_OF_SQL})
SELECT c.site, c.year_month, CASE WHEN p.site IS NULL THEN 'new' ELSE 'changed' END AS change_kind,
       p.orders_count AS published_orders_count, c.orders_count,
       p.completed_count AS published_completed_count, c.completed_count,
       p.cost_total AS published_cost_total, c.cost_total,
       p.production_count AS published_production_count, c.production_count
FROM cur c LEFT JOIN pub p USING (site, year_month)
WHERE p.site IS NULL OR c.orders_count <> p.orders_count OR c.completed_count <> p.completed_count
   OR c.cost_total <> p.cost_total OR c.defects_total <> p.defects_total
   OR c.production_count <> p.production_count"""

LATE_ARRIVALS_REPORT_SQL = f"""
{KEYS}
SELECT 'site_orders' AS table_name, site, year_month, count(*) AS late_rows, max(extracted_at) AS latest_extracted_at
FROM ordx WHERE site IS NOT NULL AND created_ts IS NOT NULL
  AND extracted_at > CAST(date_trunc('month', created_ts) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY site, year_month
UNION ALL
SELECT 'production_lots', site, year_month, count(*), max(extracted_at)
FROM prdx WHERE site IS NOT NULL AND start_ts IS NOT NULL
  AND extracted_at > CAST(date_trunc('month', start_ts) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY site, year_month"""

OPEN_ORDERS_AGING_SQL = f"""
WITH latest AS ({ORDERS_LATEST_STATE_SQL}),
{ORDER_ROWS_CTE.replace("FROM site_orders", "FROM latest")},
a AS (SELECT site, cost, date_diff('day', CAST(created_ts AS DATE), DATE '2026-01-01') AS age FROM ord
      WHERE site IS NOT NULL AND created_ts < TIMESTAMP '2026-01-01'
        AND (completed_ts IS NULL OR completed_ts > TIMESTAMP '2026-01-01'))
SELECT site, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
                  WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS age_band,
       count(*) AS open_orders, CAST(sum({MONEY}) AS DOUBLE) AS open_cost
FROM a GROUP BY 1, 2"""

LEAD_TIME_DISTRIBUTION_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT site, CAST(floor(lead_days / 10) * 10 AS BIGINT) AS bucket_start, count(*) AS orders
FROM ordx WHERE site IS NOT NULL AND lead_days IS NOT NULL GROUP BY 1, 2"""

ORDERS_BY_COMPLETION_MONTH_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT site, strftime(completed_ts, '%Y-%m') AS completion_month, count(*) AS completed_orders,
       round_even(coalesce(avg(lead_days), 0) * 100, 0) / 100 AS avg_lead_days
FROM ordx WHERE site IS NOT NULL AND completed_ts IS NOT NULL GROUP BY 1, 2"""

PRODUCTION_PROGRESS_BUCKETS_SQL = """
SELECT site, CASE WHEN percent_complete IS NULL THEN 'missing' WHEN percent_complete < 0 THEN 'below 0'
                  WHEN percent_complete <= 24 THEN '0-24' WHEN percent_complete <= 49 THEN '25-49'
                  WHEN percent_complete <= 74 THEN '50-74' WHEN percent_complete <= 99 THEN '75-99'
                  WHEN percent_complete = 100 THEN '100' ELSE 'above 100' END AS band,
       count(*) AS lots, CAST(coalesce(sum(defects), 0) AS BIGINT) AS defects
FROM production_lots WHERE site IS NOT NULL GROUP BY 1, 2"""

DEFECTS_PER_LOT_BY_SITE_SQL = f"""
WITH {PRODUCTION_ROWS_CTE}
SELECT site, coalesce(strftime(start_ts, '%Y'), 'NaT') AS year, count(prod_id) AS lots,
       CAST(coalesce(sum(defects), 0) AS BIGINT) AS defects_total,
       round_even(coalesce(coalesce(sum(defects), 0) / nullif(count(prod_id), 0), 0) * 1000, 0) / 1000 AS defects_per_lot
FROM prd WHERE site IS NOT NULL GROUP BY 1, 2"""

DEFECT_SPIKE_MONTHS_SQL = f"""
WITH {PRODUCTION_ROWS_CTE},
m AS (SELECT site, year_month, count(prod_id) AS lots, coalesce(sum(defects), 0) AS defects
      FROM prdx WHERE site IS NOT NULL AND year_month <> 'NaT' GROUP BY 1, 2),
s AS (SELECT site, sum(defects) / nullif(sum(lots), 0) AS site_rate FROM m GROUP BY 1),
r AS (SELECT m.*, defects / nullif(lots, 0) AS month_rate, site_rate FROM m JOIN s USING (site))
SELECT site, year_month, lots, round_even(month_rate * 1000, 0) / 1000 AS month_rate,
       round_even(site_rate * 1000, 0) / 1000 AS site_rate
FROM r WHERE lots >= 5 AND month_rate > 3 * site_rate"""

COST_PER_COMPLETED_ORDER_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT site, year_month,
  round_even(CAST(sum({MONEY}) FILTER (WHERE completed_ts IS NOT NULL) AS DOUBLE)
             / count(cost) FILTER (WHERE completed_ts IS NOT NULL) * 100, 0) / 100 AS avg_cost_completed,
  round_even(CAST(sum({MONEY}) FILTER (WHERE completed_ts IS NULL) AS DOUBLE)
             / count(cost) FILTER (WHERE completed_ts IS NULL) * 100, 0) / 100 AS avg_cost_open
FROM ordx WHERE site IS NOT NULL GROUP BY 1, 2"""


def _grain_sql(label_expr_o: str, label_expr_p: str, key: str, show_key: bool = True) -> str:
    o = ORDER_KPIS_CTE.replace("year_month", key).replace("FROM ordx", f"FROM (SELECT *, {label_expr_o} AS {key} FROM ordx)")
    p = PRODUCTION_KPIS_CTE.replace("year_month", key).replace("FROM prdx", f"FROM (SELECT *, {label_expr_p} AS {key} FROM prdx)")
    rate = RATE_AND_DATE.split(",\n")[0]
    return f"""
WITH {ORDER_ROWS_CTE}, {PRODUCTION_ROWS_CTE}, {o}, {p}
SELECT site, {key + ", " if show_key else ""}{ALIGNED_COLUMNS}, {rate}
FROM o FULL JOIN p USING (site, {key})"""


KPI_QUARTERLY_SQL = _grain_sql(
    "coalesce(strftime(created_ts, '%Y') || '-Q' || CAST(quarter(created_ts) AS VARCHAR), 'NaT')",
    "coalesce(strftime(start_ts, '%Y') || '-Q' || CAST(quarter(start_ts) AS VARCHAR), 'NaT')", "quarter")

KPI_SITE_TOTALS_SQL = _grain_sql("'all'", "'all'", "whole", show_key=False)

KPI_ROLLUP_SQL = f"""
WITH {ORDER_ROWS_CTE}, {PRODUCTION_ROWS_CTE},
o AS (SELECT site, CASE WHEN year_month = 'NaT' THEN 'NaT' ELSE substr(year_month, 1, 4) END AS year,
             count(order_id) AS n, count(completed_ts) AS done, sum({MONEY}) AS cost
      FROM ordx WHERE site IS NOT NULL GROUP BY 1, 2),
p AS (SELECT site, CASE WHEN year_month = 'NaT' THEN 'NaT' ELSE substr(year_month, 1, 4) END AS year,
             sum(defects) AS defects, count(prod_id) AS lots
      FROM prdx WHERE site IS NOT NULL GROUP BY 1, 2),
b AS (SELECT * FROM o FULL JOIN p USING (site, year)),
r AS (SELECT CASE grouping(site, year) WHEN 0 THEN 'site_year' WHEN 1 THEN 'site' ELSE 'all' END AS grouping_level,
             site, year, CAST(coalesce(sum(n), 0) AS BIGINT) AS orders_count,
             CAST(coalesce(sum(done), 0) AS BIGINT) AS completed_count,
             CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost_total,
             CAST(coalesce(sum(defects), 0) AS BIGINT) AS defects_total,
             CAST(coalesce(sum(lots), 0) AS BIGINT) AS production_count
      FROM b GROUP BY ROLLUP (site, year))
SELECT *, round_even(coalesce(completed_count / nullif(orders_count, 0), 0) * 1000, 0) / 1000 AS completion_rate
FROM r"""

DISTINCT_ORDERS_EXACT_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT site, year_month, count(order_id) AS orders_count, count(DISTINCT order_id) AS distinct_orders,
       count(order_id) - count(DISTINCT order_id) AS repeated
FROM ordx WHERE site IS NOT NULL GROUP BY 1, 2"""

TOP_SITES_BY_COST_SQL = f"""
WITH {KPI}
SELECT year_month, rank_no, site, cost_total FROM (
  SELECT year_month, site, cost_total,
         row_number() OVER (PARTITION BY year_month ORDER BY cost_total DESC, site) AS rank_no FROM kpi)
WHERE rank_no <= 3"""

SITE_RANK_BY_COMPLETION_SQL = f"""
WITH {KPI}
SELECT site, year_month, completion_rate,
       rank() OVER (PARTITION BY year_month ORDER BY completion_rate DESC) AS rank_in_month,
       count(*) OVER (PARTITION BY year_month) AS sites_in_month
FROM kpi WHERE orders_count > 0"""

ROLLING_COMPLETION_RATE_SQL = f"""
WITH {KPI},
d AS (SELECT *, {MONTH_INDEX} AS m FROM kpi WHERE year_month_date IS NOT NULL),
r AS (SELECT a.site, a.year_month, CAST(sum(b.orders_count) AS BIGINT) AS orders_3m,
             CAST(sum(b.completed_count) AS BIGINT) AS completed_3m
      FROM d a JOIN d b ON a.site = b.site AND b.m BETWEEN a.m - 2 AND a.m GROUP BY 1, 2)
SELECT *, round_even(coalesce(completed_3m / nullif(orders_3m, 0), 0) * 1000, 0) / 1000 AS rolling_rate FROM r"""

MONTH_OVER_MONTH_ORDERS_SQL = f"""
WITH {KPI},
d AS (SELECT *, {MONTH_INDEX} AS m FROM kpi WHERE year_month_date IS NOT NULL)
SELECT a.site, a.year_month, a.orders_count, b.orders_count AS prev_orders_count,
       a.orders_count - b.orders_count AS change
FROM d a LEFT JOIN d b ON a.site = b.site AND b.m = a.m - 1"""

KPI_YEAR_OVER_YEAR_SQL = f"""
WITH {KPI},
d AS (SELECT *, {MONTH_INDEX} AS m FROM kpi WHERE year_month_date IS NOT NULL)
SELECT a.site, a.year_month, a.orders_count, a.completion_rate, b.orders_count AS prior_orders_count,
       b.completion_rate AS prior_completion_rate, a.orders_count - b.orders_count AS orders_change
FROM d a LEFT JOIN d b ON a.site = b.site AND b.m = a.m - 12"""

KPI_GAP_FILLED_SQL = f"""
WITH {KPI},
b AS (SELECT site, min(year_month_date) AS lo, max(year_month_date) AS hi FROM kpi
      WHERE year_month_date IS NOT NULL GROUP BY site),
s AS (SELECT site, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS d FROM b)
SELECT site, year_month, orders_count, completed_count, avg_lead_days, cost_total, avg_percent_complete,
       defects_total, production_count, completion_rate, year_month_date, false AS filled FROM kpi
UNION ALL
SELECT s.site, strftime(s.d, '%Y-%m'), 0, 0, 0.0, 0.0, 0.0, 0, 0, 0.0, s.d, true
FROM s LEFT JOIN kpi k ON k.site = s.site AND k.year_month_date = s.d WHERE k.site IS NULL"""

MISSING_MONTHS_SQL = f"""
{KEYS},
a AS (SELECT DISTINCT site, CAST(date_trunc('month', created_ts) AS DATE) AS d FROM ord
      WHERE site IS NOT NULL AND created_ts IS NOT NULL
      UNION SELECT DISTINCT site, CAST(date_trunc('month', start_ts) AS DATE) FROM prd
      WHERE site IS NOT NULL AND start_ts IS NOT NULL),
b AS (SELECT site, min(d) AS lo, max(d) AS hi FROM a GROUP BY site),
s AS (SELECT site, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS d FROM b)
SELECT s.site, strftime(s.d, '%Y-%m') AS year_month
FROM s LEFT JOIN a ON a.site = s.site AND a.d = s.d WHERE a.site IS NULL"""

COMPLETION_RATE_SERIES_SQL = f"""
WITH {KPI}
SELECT site, list({{'month': year_month_date, 'completion_rate': completion_rate}} ORDER BY year_month_date) AS points,
       count(*) AS n_points
FROM kpi WHERE year_month_date IS NOT NULL GROUP BY site"""

ORDER_COUNT_SERIES_SQL = f"""
WITH {KPI}
SELECT site, list({{'month': year_month_date, 'orders_count': orders_count}} ORDER BY year_month_date) AS points,
       count(*) AS n_points
FROM kpi WHERE year_month_date IS NOT NULL GROUP BY site"""

KPI_SORTED_SQL = f"""
WITH {KPI.replace("kpi AS (", "base AS (")},
e AS (SELECT site, count(*) AS heads FROM staff_roster WHERE site IS NOT NULL GROUP BY 1)
SELECT base.*, coalesce(heads, 0) AS employee_count, (SELECT count(*) FROM supplier_register) AS supplier_count,
       row_number() OVER (ORDER BY encode(site), encode(year_month)) AS position
FROM base LEFT JOIN e USING (site)"""

KPI_PREVIEW_SQL = f"""
WITH {KPI}
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY encode(site), encode(year_month)) AS position FROM kpi)
WHERE position <= 3"""

# The final state of the continuous KPI query: the monthly KPI table without run stamp.
KPI_STREAMING_SQL = KPI_MONTHLY_SQL
