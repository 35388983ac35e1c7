"""KPI report jobs over a folder of source tables.

Each ``*_job(spark, base_dir)`` reads the tables it needs from ``base_dir`` (one
``<table>.parquet`` per table) and returns the lazy result DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from kpiloom.operators import kpi
from kpiloom.sources.tables import scan_table


def _orders(spark, base_dir):
    return scan_table(spark, "site_orders", base_dir)


def _production(spark, base_dir):
    return scan_table(spark, "production_lots", base_dir)


def kpi_enriched_job(spark: SparkSession, base_dir: str, at=None) -> DataFrame:
    """Monthly KPIs per site with staff headcount and supplier total (the flagship table)."""
    return kpi.kpi_enriched(
        _orders(spark, base_dir),
        _production(spark, base_dir),
        scan_table(spark, "staff_roster", base_dir),
        scan_table(spark, "supplier_register", base_dir),
        at=at,
    )


def kpi_monthly_job(spark: SparkSession, base_dir: str, at=None) -> DataFrame:
    """Monthly KPIs per site from orders and production lots alone."""
    return kpi.kpi_monthly(_orders(spark, base_dir), _production(spark, base_dir), at=at)


def order_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order side of the monthly KPIs."""
    return kpi.order_kpis(_orders(spark, base_dir))


def production_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production side of the monthly KPIs."""
    return kpi.production_kpis(_production(spark, base_dir))


def kpi_align_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and production KPIs aligned on site and month, the missing side zero-filled."""
    return kpi.align_kpis(kpi.order_kpis(_orders(spark, base_dir)),
                          kpi.production_kpis(_production(spark, base_dir)))


def order_rows_derived_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows with parsed dates, completion flag, lead days and month label."""
    return kpi.derive_order_rows(_orders(spark, base_dir))


def production_rows_derived_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production lots with parsed start, month label and percent range flag."""
    return kpi.derive_production_rows(_production(spark, base_dir))


def staff_headcount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff rows per exact site text."""
    return kpi.staff_headcount(scan_table(spark, "staff_roster", base_dir))


def supplier_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total number of supplier rows."""
    return kpi.supplier_total(scan_table(spark, "supplier_register", base_dir))
