"""Declared schemas of the raw inputs and the published KPI table.

Every input column is nullable: the quality rules exist to find bad rows. Dates in the
operational tables are text, exactly as the source system stores them.
"""

from pyspark.sql import types as T

SITE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("completed_at", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

PRODUCTION_LOTS = T.StructType([
    T.StructField("prod_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("percent_complete", T.LongType()),
    T.StructField("defects", T.LongType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

STAFF_ROSTER = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("site", T.StringType()),
])

SUPPLIER_REGISTER = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("listed_since", T.DateType()),
])

SITE_TEAMS = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("site", T.StringType()),
])

SOURCE_TABLES = {
    "site_orders": SITE_ORDERS,
    "production_lots": PRODUCTION_LOTS,
    "staff_roster": STAFF_ROSTER,
    "supplier_register": SUPPLIER_REGISTER,
    "site_teams": SITE_TEAMS,
}

ORDER_KPI_COLUMNS = ["orders_count", "completed_count", "avg_lead_days", "cost_total"]
PRODUCTION_KPI_COLUMNS = ["avg_percent_complete", "defects_total", "production_count"]

KPI_MONTHLY = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("orders_count", T.LongType()),
    T.StructField("completed_count", T.LongType()),
    T.StructField("avg_lead_days", T.DoubleType()),
    T.StructField("cost_total", T.DoubleType()),
    T.StructField("avg_percent_complete", T.DoubleType()),
    T.StructField("defects_total", T.LongType()),
    T.StructField("production_count", T.LongType()),
    T.StructField("completion_rate", T.DoubleType()),
    T.StructField("year_month_date", T.DateType()),
    T.StructField("generated_at", T.TimestampNTZType()),
])

KPI_ENRICHED = T.StructType(KPI_MONTHLY.fields + [
    T.StructField("employee_count", T.LongType()),
    T.StructField("supplier_count", T.LongType()),
])

KPI_COLUMNS = KPI_ENRICHED.fieldNames()
