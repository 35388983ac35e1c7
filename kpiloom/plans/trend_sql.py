"""Reference SQL (DuckDB dialect) for the trend jobs, over the raw tables as views."""

from kpiloom.operators.quality import RULE_MESSAGES
from kpiloom.plans.analysis_sql import KPI, MONTH_INDEX
from kpiloom.plans.kpi_sql import ORDER_ROWS_CTE
from kpiloom.schemas import SOURCE_TABLES

# The current row of each order, with parsed dates; nulls come last in a descending order.
CURRENT_ORDERS_CTE = ORDER_ROWS_CTE.replace("FROM site_orders", """FROM (
    SELECT * FROM site_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, encode(completed_at) DESC NULLS LAST,
      encode(created_at) DESC NULLS LAST, encode(site) DESC NULLS LAST) = 1)""") + """,
cur AS (SELECT *, year(created_ts) * 12 + month(created_ts) - 1 AS created_m,
               greatest(year(created_ts) * 12 + month(created_ts), year(completed_ts) * 12 + month(completed_ts)) - 1 AS latest_m
        FROM ordx WHERE site IS NOT NULL AND created_ts IS NOT NULL)"""


def month_label_sql(number: str) -> str:
    return f"printf('%04d-%02d', {number} // 12, {number} % 12 + 1)"


# Each order is looked up for each month, instead of adding up events.
ORDER_BACKLOG_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (SELECT site, created_m, CASE WHEN completed_ts IS NOT NULL THEN latest_m END AS done_m FROM cur),
s AS (SELECT site, unnest(generate_series(min(created_m), greatest(max(created_m), max(done_m)))) AS m FROM d GROUP BY site)
SELECT site, {month_label_sql("m")} AS year_month,
       count(*) FILTER (created_m < m AND (done_m IS NULL OR done_m >= m)) AS opening_backlog,
       count(*) FILTER (created_m = m) AS created, count(*) FILTER (done_m = m) AS completed,
       count(*) FILTER (created_m <= m AND (done_m IS NULL OR done_m > m)) AS closing_backlog
FROM s JOIN d USING (site) GROUP BY site, m"""

COMPLETION_RATE_BY_AGE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT site, year_month, age_days, count(*) AS orders_count,
       count(*) FILTER (lead_days <= age_days) AS completed_within,
       round_even(count(*) FILTER (lead_days <= age_days) / count(*) * 1000, 0) / 1000 AS rate
FROM cur, (SELECT unnest([30, 60, 90, 120])::BIGINT AS age_days)
WHERE date_trunc('month', created_ts) + INTERVAL 1 MONTH + to_days(age_days::INTEGER) <= TIMESTAMP '2026-01-01'
GROUP BY ALL"""

# The line of each window is fitted anew for each held-out month.
KPI_FORECAST_ACCURACY_SQL = f"""
WITH {ORDER_ROWS_CTE},
c AS (SELECT site, year(created_ts) * 12 + month(created_ts) - 1 AS m, count(order_id) AS y
      FROM ordx WHERE site IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL),
s AS (SELECT site, unnest(generate_series(min(m), max(m))) AS m FROM c GROUP BY site),
f AS (SELECT site, m, coalesce(y, 0) AS y, row_number() OVER (PARTITION BY site ORDER BY m) AS k
      FROM s LEFT JOIN c USING (site, m)),
h AS (SELECT a.site, a.m, a.y, w, regr_intercept(b.y, b.m - a.m) AS forecast
      FROM f a, (SELECT unnest([3, 6, 12, 24, 0])::BIGINT AS w) JOIN f b
        ON b.site = a.site AND b.m < a.m AND (w = 0 OR b.m >= a.m - w)
      WHERE a.k > 24 GROUP BY ALL)
SELECT site, w AS window_months, count(*) AS held_out_months, round(avg(abs(forecast - y)), 6) AS mean_abs_error,
       avg(y) AS mean_orders
FROM h GROUP BY ALL"""

SITE_KPI_OUTLIERS_SQL = f"""
WITH {KPI},
v AS (SELECT site, year_month, 'completion_rate' AS metric, completion_rate AS value FROM kpi
      WHERE year_month_date IS NOT NULL AND orders_count > 0
      UNION ALL SELECT site, year_month, 'avg_lead_days', avg_lead_days FROM kpi
      WHERE year_month_date IS NOT NULL AND completed_count > 0),
m AS (SELECT site, metric, median(value) AS site_median FROM v GROUP BY ALL),
d AS (SELECT site, metric, 1.4826 * median(abs(value - site_median)) AS site_spread FROM v JOIN m USING (site, metric) GROUP BY ALL)
SELECT site, year_month, metric, value, site_median, site_spread, (value - site_median) / site_spread AS deviation
FROM v JOIN m USING (site, metric) JOIN d USING (site, metric)
WHERE site_spread > 0 AND abs(value - site_median) > 3 * site_spread"""

_RULES = "\nUNION ALL ".join(
    f"SELECT extracted_month, {number}::BIGINT AS rule_no, '{table}' AS table_name, '{RULE_MESSAGES[number]}' AS message,"
    f" count(*) AS rows_checked, count(*) FILTER ({broken}) AS violations FROM {rows} GROUP BY ALL"
    for number, table, rows, broken in [
        (1, "site_orders", "o", "order_id IS NULL"), (2, "site_orders", "o", "created_at IS NULL"),
        (3, "site_orders", "o", "seen > 1"), (4, "site_orders", "o", "cost < 0"),
        (5, "production_lots", "p", "percent_complete < 0 OR percent_complete > 100")])

DQ_REPORT_TREND_SQL = f"""
WITH o AS (SELECT *, strftime(extracted_at, '%Y-%m') AS extracted_month,
                  row_number() OVER (PARTITION BY order_id ORDER BY extracted_at) AS seen FROM site_orders),
p AS (SELECT *, strftime(extracted_at, '%Y-%m') AS extracted_month FROM production_lots),
r AS ({_RULES})
SELECT *, violations / rows_checked AS violation_rate FROM r"""

COMPLETION_RATE_CHANGE_DRIVERS_SQL = f"""
WITH {ORDER_ROWS_CTE},
c AS (SELECT site, year(created_ts) * 12 + month(created_ts) - 1 AS m, count(*) AS n, count(completed_ts) AS done
      FROM ordx WHERE order_id IS NOT NULL AND site IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL),
t AS (SELECT m, sum(n) AS n, sum(done) AS done FROM c GROUP BY m),
k AS (SELECT DISTINCT site, b.m FROM t a JOIN t b ON a.m = b.m - 12 JOIN c ON c.m IN (a.m, b.m)),
x AS (SELECT k.site, k.m, coalesce(l.n, 0) / tl.n AS s1, coalesce(e.n, 0) / te.n AS s0,
             coalesce(l.done / l.n, e.done / e.n) AS r1, coalesce(e.done / e.n, l.done / l.n) AS r0,
             tl.done / tl.n AS o1, te.done / te.n AS o0
      FROM k JOIN t tl ON tl.m = k.m JOIN t te ON te.m = k.m - 12
      LEFT JOIN c l ON l.site = k.site AND l.m = k.m LEFT JOIN c e ON e.site = k.site AND e.m = k.m - 12)
SELECT {month_label_sql("m")} AS year_month, site, round((r1 - r0) * (s1 + s0) / 2, 6) AS rate_effect,
       round((s1 - s0) * ((r1 + r0) / 2 - (o1 + o0) / 2), 6) AS share_effect, round(o1 - o0, 6) AS overall_change
FROM x"""


def _column_sql(table: str, name: str, kind: str) -> str:
    """Profile of one column; every kind leaves out what doesn't apply to it."""
    value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if kind == "double" else name
    text, number, time = kind == "string", kind in ("bigint", "double"), kind in ("date", "timestamp_ntz")
    return f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count({value}) AS nulls,
       count(DISTINCT {value}) AS distinct_values,
       {f"count(*) FILTER (regexp_full_match({name}, '[\\s\\p{{Z}}\\x0B\\x{{85}}]*'))" if text else "NULL::BIGINT"} AS blanks,
       {f"min(length({name}))" if text else "NULL::BIGINT"} AS min_length,
       {f"max(length({name}))" if text else "NULL::BIGINT"} AS max_length,
       {f"min({value})::DOUBLE" if number else "NULL::DOUBLE"} AS min_number,
       {f"max({value})::DOUBLE" if number else "NULL::DOUBLE"} AS max_number,
       {f"min({name})::TIMESTAMP" if time else "NULL::TIMESTAMP"} AS first_time,
       {f"max({name})::TIMESTAMP" if time else "NULL::TIMESTAMP"} AS last_time
FROM {table}"""


SOURCE_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    _column_sql(table, field.name, field.dataType.simpleString()) for table, schema in SOURCE_TABLES.items() for field in schema.fields)
