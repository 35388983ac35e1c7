"""Analysis jobs over a folder of source tables: sites, history, distributions, rankings.

Each ``*_job(spark, base_dir)`` reads what it needs from ``base_dir`` and returns a lazy
DataFrame.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kpiloom.operators import analytics, history, kpi, reports, sites
from kpiloom.sources.tables import scan_table

DEFAULT_AS_OF = "2025-07-01 00:00:00"
DEFAULT_AGING_DATE = "2026-01-01"


def _t(spark, base_dir, name):
    return scan_table(spark, name, base_dir)


def _monthly(spark, base_dir, at=None):
    return kpi.kpi_monthly(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"), at=at)


def _enriched(spark, base_dir, at=None):
    return kpi.kpi_enriched(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"),
                            _t(spark, base_dir, "staff_roster"), _t(spark, base_dir, "supplier_register"), at=at)


# --- sites -----------------------------------------------------------------------------------

def sites_without_staff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites with orders or lots but no staff row, with their number of KPI rows."""
    return sites.sites_without_staff(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"),
                                     _t(spark, base_dir, "staff_roster"))


def staff_only_sites_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff sites that never appear in the KPI table."""
    return sites.staff_only_sites(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"),
                                  _t(spark, base_dir, "staff_roster"))


def staff_duplicate_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff numbers on several rows of the staff file."""
    return sites.staff_duplicate_ids(_t(spark, base_dir, "staff_roster"))


def site_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site spellings that are not canonical, with the canonical name they match."""
    tables = {n: _t(spark, base_dir, n) for n in ("site_orders", "production_lots", "staff_roster")}
    return sites.site_name_variants(tables, _t(spark, base_dir, "site_teams"))


def kpi_enriched_normalized_sites_job(spark: SparkSession, base_dir: str, at=None) -> DataFrame:
    """The enriched KPI table with site spellings mapped onto canonical names."""
    return sites.kpi_enriched_normalized_sites(
        _t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"),
        _t(spark, base_dir, "staff_roster"), _t(spark, base_dir, "supplier_register"),
        _t(spark, base_dir, "site_teams"), at=at)


def kpi_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw per-site totals against the sums of the monthly KPI rows."""
    return sites.kpi_reconciliation(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"))


# --- history ---------------------------------------------------------------------------------

def orders_latest_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently extracted row of every order."""
    return history.orders_latest_state(_t(spark, base_dir, "site_orders"))


def order_versions_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each order's versions."""
    return history.order_versions(_t(spark, base_dir, "site_orders"))


def kpi_as_of_job(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The monthly KPI table as it stood at a past extraction time."""
    return history.kpi_as_of(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"), as_of)


def kpi_restatements_job(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Site-months whose KPIs changed after the publishing cutoff."""
    return history.kpi_restatements(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"), cutoff)


def late_arrivals_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows extracted more than 30 days after their month ended, per table, site and month."""
    return history.late_arrivals(_t(spark, base_dir, "site_orders"), "created_at", "site_orders").unionByName(
        history.late_arrivals(_t(spark, base_dir, "production_lots"), "start_date", "production_lots"))


def open_orders_aging_job(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AGING_DATE) -> DataFrame:
    """Open orders per site and age band at a reporting date."""
    return history.open_orders_aging(_t(spark, base_dir, "site_orders"), as_of)


# --- distributions and other grains ----------------------------------------------------------

def lead_time_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of lead days per site in ten-day buckets."""
    return analytics.lead_time_distribution(_t(spark, base_dir, "site_orders"))


def orders_by_completion_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders per site in the month of completion."""
    return analytics.orders_by_completion_month(_t(spark, base_dir, "site_orders"))


def production_progress_buckets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lots per site and progress band."""
    return analytics.production_progress_buckets(_t(spark, base_dir, "production_lots"))


def defects_per_lot_by_site_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defects per lot per site and year."""
    return analytics.defects_per_lot_by_site(_t(spark, base_dir, "production_lots"))


def defect_spike_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-months with more than three times the site's defects per lot."""
    return analytics.defect_spike_months(_t(spark, base_dir, "production_lots"))


def cost_per_completed_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cost of completed and of open orders per site and month."""
    return analytics.cost_per_completed_order(_t(spark, base_dir, "site_orders"))


def kpi_site_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per site over the whole period."""
    return analytics.kpi_site_totals(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"))


def kpi_quarterly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per site and calendar quarter."""
    return analytics.kpi_quarterly(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"))


def kpi_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive KPIs at site-year, site and total level."""
    return analytics.kpi_rollup(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"))


def distinct_orders_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order numbers beside the repeat-inclusive count per site and month."""
    return analytics.distinct_orders_exact(_t(spark, base_dir, "site_orders"))


def distinct_orders_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct order numbers per site and month."""
    return analytics.distinct_orders_approx(_t(spark, base_dir, "site_orders"))


def lead_time_quantiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of lead days per site and month."""
    return analytics.lead_time_quantiles_approx(_t(spark, base_dir, "site_orders"))


# --- rankings and calendar series on the monthly table ---------------------------------------

def top_sites_by_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the three sites with the highest cost total."""
    return analytics.top_sites_by_cost(_monthly(spark, base_dir))


def site_rank_by_completion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites ranked within each month by completion rate."""
    return analytics.site_rank_by_completion(_monthly(spark, base_dir))


def rolling_completion_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month rolling completion rate per site."""
    return analytics.rolling_completion_rate(_monthly(spark, base_dir))


def month_over_month_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count change against the previous calendar month."""
    return analytics.month_over_month_orders(_monthly(spark, base_dir))


def kpi_year_over_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and completion rate beside the same month a year earlier."""
    return analytics.kpi_year_over_year(_monthly(spark, base_dir))


def kpi_gap_filled_job(spark: SparkSession, base_dir: str, at=None) -> DataFrame:
    """Calendar-complete monthly KPI series per site."""
    at = at or _dt.datetime.now()
    return analytics.kpi_gap_filled(_monthly(spark, base_dir, at=at), at=at)


def missing_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar months without orders or lots inside each site's active span."""
    return analytics.missing_months(_t(spark, base_dir, "site_orders"), _t(spark, base_dir, "production_lots"))


# --- report datasets -------------------------------------------------------------------------

def completion_rate_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data: completion-rate points per site."""
    return reports.completion_rate_series(_enriched(spark, base_dir))


def order_count_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data: order-count points per site."""
    return reports.order_count_series(_enriched(spark, base_dir))


def order_count_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data: one row per month with the order count of every site."""
    return reports.order_count_pivot(_enriched(spark, base_dir))


def kpi_sorted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched KPI table in report order with an explicit position."""
    return reports.kpi_sorted(_enriched(spark, base_dir))


def kpi_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first three monthly KPI rows in report order."""
    return reports.kpi_preview(_monthly(spark, base_dir))


# --- models ----------------------------------------------------------------------------------

def site_kpi_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites clustered by their monthly KPI profiles."""
    from kpiloom.operators import modeling

    return modeling.site_kpi_clusters(_monthly(spark, base_dir))


def order_volume_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's order count per site from its monthly history."""
    from kpiloom.operators import modeling

    orders = _t(spark, base_dir, "site_orders")
    return modeling.order_volume_forecast(kpi.order_kpis(orders).withColumn(
        "year_month_date", kpi.month_start("year_month")))


def completion_time_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted lead days of open orders, from a model trained on completed orders."""
    from kpiloom.operators import modeling

    return modeling.predict_open_lead_times(_t(spark, base_dir, "site_orders"))
