"""Incremental maintenance of the current-state order table and the warehouse KPI table.

Extracts arrive in batches (a day or a month of extraction time). Instead of recomputing the
KPI table from every row after each batch, the job keeps the KPIs' additive running sums per
site and month (counts, sums and the numerators and denominators of the means), adds each
batch's sums for the keys it touches, and re-derives only those keys' KPI rows. A commit
record per batch makes restarts resume after the last committed batch.
"""

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.dates import run_stamp
from kpiloom.operators import history, kpi
from kpiloom.plans.report_jobs import WAREHOUSE_TABLE, fresh_output_dir
from kpiloom.schemas import KPI_COLUMNS
from kpiloom.sinks.state_table import add_commit, last_commit, merge_pending_days, read_state_table
from kpiloom.sinks.writers import sink_table
from kpiloom.sources.tables import scan_table

KEYS = ["site", "year_month"]
SUM_COLUMNS = kpi.SUM_COLUMNS
COMMIT_SCHEMA = "batch long, sums string"


def add_sums(state: DataFrame, batch: DataFrame, stamp) -> DataFrame:
    """Running sums after a batch: touched keys get the batch added and a new stamp."""
    touched = batch.select(*KEYS).withColumn("_touched", F.lit(True))
    tagged = batch.withColumn("generated_at", stamp)
    if state is None:
        return tagged.select(*KEYS, *SUM_COLUMNS, "generated_at")
    keep = state.join(touched, KEYS, "left_anti")
    changed = state.join(touched.drop("_touched"), KEYS, "left_semi").drop("generated_at").unionByName(
        tagged.drop("generated_at"), allowMissingColumns=True)
    changed = changed.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS]).withColumn("generated_at", stamp)
    return keep.select(*KEYS, *SUM_COLUMNS, "generated_at").unionByName(changed)


def kpis_from_sums(sums: DataFrame, staff: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The enriched KPI table from the running sums; headcount and supplier total refreshed.

    ``staff`` and ``suppliers`` may be the raw sources or, inside a batch loop, their kept
    aggregates (``site, employee_count`` and a one-row ``supplier_count``).
    """
    table = kpi.finish_sums(sums).join(sums.select(*KEYS, "generated_at"), KEYS)
    if staff is not None and "employee_count" in staff.columns:
        table = kpi.enrich_lookup(table, staff, "site", {"employee_count": 0})
        table = kpi.attach_scalar(table, suppliers, "supplier_count")
        return table.select(*KPI_COLUMNS)
    return kpi.enrich_kpis(table, staff, suppliers).select(*KPI_COLUMNS)


def batch_number(bounds):
    """Number of the batch whose extraction-time bounds hold a row; null outside all of them."""
    number = F
    for n, (start, end) in enumerate(bounds):
        low, high = (F.lit(str(x)).cast("timestamp_ntz") for x in (start, end))
        number = number.when((F.col("extracted_at") >= low) & (F.col("extracted_at") < high), n)
    return number


def incremental_kpis(spark: SparkSession, orders: DataFrame, production: DataFrame, staff: DataFrame,
                     suppliers: DataFrame, root: str, batch_bounds, table: str = WAREHOUSE_TABLE,
                     stop_after: int = None) -> DataFrame:
    """Apply extract batches in order and keep warehouse table ``table`` current.

    ``batch_bounds`` lists ``(start, end)`` extraction-time bounds, one per batch (rows with
    start <= extracted_at < end). The running sums after a batch go to a new folder below
    ``root``, and a commit there names it and records the batch as done; a restart resumes after the last
    marker, so no batch is added twice. ``stop_after`` ends the run after that batch (for controlled
    restarts). Returns the rows written last; without a pending batch, the table is written as it stands.
    """
    done = last_commit(spark, f"{root}/commits", COMMIT_SCHEMA)
    last = done.batch if done else -1
    state = spark.read.parquet(f"{root}/{done.sums}") if done else None
    pending = [n for n in range(len(batch_bounds)) if n > last]
    # the side inputs are given whole: aggregate them once and keep the small results
    heads = kpi.staff_headcount(staff).persist()
    total = kpi.supplier_total(suppliers).persist()
    if pending:  # both fact tables are read once, whatever the number of batches
        sums = kpi.additive_sums(orders, production, batch=batch_number(batch_bounds)).where(F.col("batch") > last)
        path = f"{root}/batches-{uuid.uuid4().hex}"
        sums.write.partitionBy("batch").parquet(path)
        batches = spark.read.schema(sums.schema).parquet(path)
    else:
        if state is None:
            state = add_sums(None, kpi.additive_sums(orders.limit(0), production.limit(0)), run_stamp())
        written = sink_table(kpis_from_sums(state, heads, total), table)
    for n in pending:
        state = add_sums(state, batches.where(F.col("batch") == n).drop("batch"), run_stamp())
        name = f"sums-{uuid.uuid4().hex}"
        state.write.parquet(f"{root}/{name}")
        state = spark.read.parquet(f"{root}/{name}")
        written = sink_table(kpis_from_sums(state, heads, total), table)
        add_commit(spark, f"{root}/commits", (n, name), COMMIT_SCHEMA)
        if stop_after is not None and n >= stop_after:
            break
    heads.unpersist()
    total.unpersist()
    return written


def month_bounds(spark: SparkSession, *tables: DataFrame):
    """Calendar-month extraction windows covering the rows of ``tables`` (one small aggregate)."""
    span = None
    for t in tables:
        s = t.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi"))
        span = s if span is None else span.unionByName(s)
    lo, hi = span.agg(F.min("lo"), F.max("hi")).first()
    if lo is None:
        return []
    bounds = []
    cur = _dt.datetime(lo.year, lo.month, 1)
    while cur <= hi:
        nxt = _dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        bounds.append((cur, nxt))
        cur = nxt
    return bounds


def kpi_incremental_merge_job(spark: SparkSession, base_dir: str, root: str = None) -> DataFrame:
    """Keep warehouse table kpis current from monthly extract batches; returns the final table."""
    root = root or fresh_output_dir(spark, "kpi-incremental")
    orders = scan_table(spark, "site_orders", base_dir)
    production = scan_table(spark, "production_lots", base_dir)
    staff = scan_table(spark, "staff_roster", base_dir)
    suppliers = scan_table(spark, "supplier_register", base_dir)
    return incremental_kpis(spark, orders, production, staff, suppliers, root, month_bounds(spark, orders, production))


def orders_upsert_merge_job(spark: SparkSession, base_dir: str, table_path: str = None,
                            until: _dt.date = None) -> DataFrame:
    """Merge the pending extraction days into the current-state order table; return the table.

    ``table_path`` is the stored table of earlier runs; without it a new one is made.
    """
    table_path = table_path or fresh_output_dir(spark, "orders-current")
    orders = scan_table(spark, "site_orders", base_dir).select(*history.ORDER_COLUMNS)
    merge_pending_days(orders, table_path, until)
    return read_state_table(spark, table_path).select(*history.ORDER_COLUMNS)
