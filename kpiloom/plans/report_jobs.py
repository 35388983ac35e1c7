"""The monthly reporting job and its publishing steps.

``run_report`` is the whole job: extract the sources, run the quality report, compute the
KPI table, replace the warehouse table, export CSV, workbooks and Parquet, and derive the
chart series. Each step replaces earlier contents of its target, so a rerun after a stop
part-way leaves every target as one clean run would.
"""

import datetime as _dt
import logging
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kpiloom.functions.dates import month_start
from kpiloom.operators import kpi, quality, reports
from kpiloom.schemas import KPI_ENRICHED, STAFF_ROSTER, SUPPLIER_REGISTER
from kpiloom.session import checkpoint_dir, checkpoint_frame
from kpiloom.sinks import targets as pub
from kpiloom.sinks import writers
from kpiloom.sources.files import scan_optional
from kpiloom.sources.tables import scan_table

log = logging.getLogger(__name__)

WAREHOUSE_TABLE = "kpis"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's outputs, under the session's shared checkpoint location."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


@dataclass
class ReportRun:
    """What one run of the reporting job produced."""

    kpis: DataFrame
    quality: DataFrame
    status: DataFrame
    completion_series: DataFrame
    order_series: DataFrame
    preview: DataFrame = None
    reasons: dict = None


def read_side_inputs(spark: SparkSession, staff_reader=None, supplier_reader=None):
    """Optional staff and supplier sources: (staff, suppliers, reasons); absent ones are empty."""
    reasons = {}
    staff = suppliers = None
    if staff_reader is not None:
        staff, reasons["staff"] = scan_optional(spark, staff_reader, STAFF_ROSTER, "staff")
    else:
        reasons["staff"] = "staff source not configured"
    if supplier_reader is not None:
        suppliers, reasons["suppliers"] = scan_optional(spark, supplier_reader, SUPPLIER_REGISTER, "suppliers")
    else:
        reasons["suppliers"] = "supplier source not configured"
    for name, why in reasons.items():
        if why:
            log.warning("%s is empty: %s", name, why)
    return staff, suppliers, reasons


def run_report(spark: SparkSession, base_dir: str, out_dir: str, staff_reader=None, supplier_reader=None,
               at=None, table: str = WAREHOUSE_TABLE, targets=None, partition_by: str = None, sources: dict = None) -> ReportRun:
    """Run the whole monthly reporting job over the tables in ``base_dir``.

    ``sources`` may give any of the source tables as a DataFrame instead, for instance from a
    database; without ``base_dir`` the others are read from the session catalog.

    Outputs go to warehouse table ``table`` and under ``out_dir`` (CSV, workbooks, Parquet,
    quality report and chart series). The quality report is computed and stored before the
    transform; violations are reported, never fatal. All targets get the same rows and stamp.
    """
    at = at or _dt.datetime.now()
    sources = sources or {}
    orders, production = (sources[name] if name in sources else scan_table(spark, name, base_dir)
                          for name in ("site_orders", "production_lots"))
    if "site_teams" not in sources:
        scan_table(spark, "site_teams", base_dir)  # extracted with the sources; no KPI uses it
    staff, suppliers, reasons = read_side_inputs(spark, staff_reader, supplier_reader)

    dq = quality.dq_report(orders, production)
    dq_path = os.path.join(out_dir, "quality_report")
    writers.sink_parquet(dq, dq_path)
    for row in spark.read.parquet(dq_path).where("failed").orderBy("rule_no").collect():
        log.warning("quality rule %s failed: %s (%s rows)", row.rule_no, row.message, row.violations)

    kpis = kpi.kpi_enriched(orders, production, staff, suppliers, at=at)
    targets = targets if targets is not None else pub.standard_targets(out_dir, table, partition_by=partition_by)
    status = pub.publish(spark, kpis, targets)

    published = targets[0].result  # the warehouse's rows
    comp = reports.completion_rate_series(published)
    orders_series = reports.order_count_series(published)
    writers.sink_parquet(comp, os.path.join(out_dir, "completion_rate_series"))
    writers.sink_parquet(orders_series, os.path.join(out_dir, "order_count_series"))
    for side in (staff, suppliers):
        if side is not None:
            side.unpersist()
    return ReportRun(published, spark.read.parquet(dq_path), status, comp, orders_series, reasons=reasons)


def run_report_basic(spark: SparkSession, base_dir: str, out_dir: str, at=None, table: str = WAREHOUSE_TABLE) -> ReportRun:
    """The first version of the job: orders and lots only, quality report, KPI table without
    month date or side inputs, three-row preview, warehouse table, CSV and chart series."""
    import os as _os

    at = at or _dt.datetime.now()
    orders = scan_table(spark, "site_orders", base_dir)
    production = scan_table(spark, "production_lots", base_dir)
    scan_table(spark, "site_teams", base_dir)
    dq_path = _os.path.join(out_dir, "quality_report")
    writers.sink_parquet(quality.dq_report(orders, production), dq_path)
    kpis = kpi.kpi_monthly(orders, production, at=at, with_date=False)
    targets = [
        pub.Target("warehouse", lambda df: writers.sink_table(df, table)),
        pub.Target("csv", lambda df: writers.sink_csv(df, _os.path.join(out_dir, "kpi_export_csv"))),
    ]
    status = pub.publish(spark, kpis, targets)
    published = targets[0].result
    preview = reports.kpi_preview(published)
    for row in preview.collect():
        log.info("preview %s", row)
    dated = published.withColumn("year_month_date", month_start("year_month"))
    comp = reports.completion_rate_series(dated)
    orders_series = reports.order_count_series(dated)
    writers.sink_parquet(comp, _os.path.join(out_dir, "completion_rate_series"))
    writers.sink_parquet(orders_series, _os.path.join(out_dir, "order_count_series"))
    return ReportRun(published, spark.read.parquet(dq_path), status, comp, orders_series, preview=preview)


def _parquet_reader(spark, base_dir, name, schema):
    return lambda: spark.read.schema(schema).parquet(os.path.join(base_dir, f"{name}.parquet"))


def snapshot(df: DataFrame) -> DataFrame:
    """A copy of a table's current rows that later replacements of the table do not affect."""
    return checkpoint_frame(df)


def kpi_report_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reporting job; returns (a snapshot of) the final warehouse table."""
    run = run_report(spark, base_dir, fresh_output_dir(spark, "kpi-report"),
                     staff_reader=_parquet_reader(spark, base_dir, "staff_roster", STAFF_ROSTER),
                     supplier_reader=_parquet_reader(spark, base_dir, "supplier_register", SUPPLIER_REGISTER))
    return snapshot(run.kpis)


def kpi_report_run_basic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first version of the reporting job; returns the final warehouse table."""
    return snapshot(run_report_basic(spark, base_dir, fresh_output_dir(spark, "kpi-report-basic")).kpis)


def _enriched(spark, base_dir, at=None):
    return kpi.kpi_enriched(
        scan_table(spark, "site_orders", base_dir), scan_table(spark, "production_lots", base_dir),
        scan_table(spark, "staff_roster", base_dir), scan_table(spark, "supplier_register", base_dir), at=at)


def write_kpi_warehouse_job(spark: SparkSession, base_dir: str, table: str = WAREHOUSE_TABLE) -> DataFrame:
    """Replace warehouse table ``kpis`` with the enriched KPI rows (twice) and read it back."""
    result = _enriched(spark, base_dir)
    for _ in range(2):
        written = writers.sink_table(result, table)
    return written


def read_csv_export(spark: SparkSession, path: str, schema=KPI_ENRICHED) -> DataFrame:
    """Read a CSV export back with the declared KPI schema."""
    return (spark.read.options(**writers.CSV_READ_OPTIONS)
            .option("timestampNTZFormat", writers.CSV_TIMESTAMP_FORMAT).schema(schema).csv(path))


def export_kpi_csv_job(spark: SparkSession, base_dir: str, out_dir: str = None) -> DataFrame:
    """Export the enriched KPI table as CSV (written twice, replacing) and read it back."""
    path = os.path.join(out_dir or fresh_output_dir(spark, "kpi-csv"), "kpi_export_csv")
    result = _enriched(spark, base_dir).persist()
    for _ in range(2):
        writers.sink_csv(result, path)
    result.unpersist()
    return read_csv_export(spark, path)


def export_kpi_parquet_job(spark: SparkSession, base_dir: str, out_dir: str = None, partition_by: str = "site") -> DataFrame:
    """Export the enriched KPI table as Parquet partitioned by site; read it back.

    A failed write is logged and reported, and the job goes on (returning no rows).
    """
    path = os.path.join(out_dir or fresh_output_dir(spark, "kpi-parquet"), "kpi_export_parquet")
    result = _enriched(spark, base_dir)
    try:
        writers.sink_parquet(result, path, partition_by=partition_by)
    except Exception as exc:
        log.error("Parquet export failed: %s", exc)
        return spark.createDataFrame([], KPI_ENRICHED)
    return writers.read_parquet_export(spark, path, partition_by).select(*KPI_ENRICHED.fieldNames())


def export_kpi_workbooks_by_site_job(spark: SparkSession, base_dir: str, out_dir: str = None) -> DataFrame:
    """Write one workbook per site; return the manifest (site, path, row_count)."""
    folder = os.path.join(out_dir or fresh_output_dir(spark, "kpi-xlsx"), "kpi_workbooks")
    manifest = f"{folder}_manifest"
    writers.sink_parquet(writers.sink_workbooks(_enriched(spark, base_dir), folder), manifest)
    return spark.read.parquet(manifest)


def publish_kpis_job(spark: SparkSession, base_dir: str, out_dir: str = None) -> DataFrame:
    """Send the KPI table to warehouse, CSV, workbook and Parquet; return the status rows."""
    out_dir = out_dir or fresh_output_dir(spark, "kpi-publish")
    return pub.publish(spark, _enriched(spark, base_dir), pub.standard_targets(out_dir))


def workbook_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read every KPI workbook of a folder back into the KPI schema."""
    from kpiloom.sources.files import scan_workbooks

    return scan_workbooks(spark, folder, KPI_ENRICHED)


def kpi_without_side_inputs_job(spark: SparkSession, base_dir: str, at=None) -> DataFrame:
    """The enriched KPI table when the staff and supplier sources are not available.

    The reason for each empty side input is logged; headcount and supplier total read 0.
    """
    staff, suppliers, _ = read_side_inputs(spark, None, None)
    return kpi.kpi_enriched(scan_table(spark, "site_orders", base_dir), scan_table(spark, "production_lots", base_dir),
                            staff, suppliers, at=at)
