"""Analysis jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from compare import assert_same_rows
from kpiloom.plans import analysis_jobs as aj
from kpiloom.plans import analysis_sql as asql

CASES = [
    (aj.sites_without_staff_job, asql.SITES_WITHOUT_STAFF_SQL),
    (aj.staff_only_sites_job, asql.STAFF_ONLY_SITES_SQL),
    (aj.staff_duplicate_ids_job, asql.STAFF_DUPLICATE_IDS_SQL),
    (aj.kpi_reconciliation_job, asql.KPI_RECONCILIATION_SQL),
    (aj.orders_latest_state_job, asql.ORDERS_LATEST_STATE_SQL),
    (aj.kpi_as_of_job, asql.KPI_AS_OF_SQL),
    (aj.kpi_restatements_job, asql.KPI_RESTATEMENTS_SQL),
    (aj.late_arrivals_report_job, asql.LATE_ARRIVALS_REPORT_SQL),
    (aj.open_orders_aging_job, asql.OPEN_ORDERS_AGING_SQL),
    (aj.lead_time_distribution_job, asql.LEAD_TIME_DISTRIBUTION_SQL),
    (aj.orders_by_completion_month_job, asql.ORDERS_BY_COMPLETION_MONTH_SQL),
    (aj.production_progress_buckets_job, asql.PRODUCTION_PROGRESS_BUCKETS_SQL),
    (aj.defects_per_lot_by_site_job, asql.DEFECTS_PER_LOT_BY_SITE_SQL),
    (aj.defect_spike_months_job, asql.DEFECT_SPIKE_MONTHS_SQL),
    (aj.cost_per_completed_order_job, asql.COST_PER_COMPLETED_ORDER_SQL),
    (aj.kpi_site_totals_job, asql.KPI_SITE_TOTALS_SQL),
    (aj.kpi_quarterly_job, asql.KPI_QUARTERLY_SQL),
    (aj.kpi_rollup_job, asql.KPI_ROLLUP_SQL),
    (aj.distinct_orders_exact_job, asql.DISTINCT_ORDERS_EXACT_SQL),
    (aj.top_sites_by_cost_job, asql.TOP_SITES_BY_COST_SQL),
    (aj.site_rank_by_completion_job, asql.SITE_RANK_BY_COMPLETION_SQL),
    (aj.rolling_completion_rate_job, asql.ROLLING_COMPLETION_RATE_SQL),
    (aj.month_over_month_orders_job, asql.MONTH_OVER_MONTH_ORDERS_SQL),
    (aj.kpi_year_over_year_job, asql.KPI_YEAR_OVER_YEAR_SQL),
    (aj.kpi_gap_filled_job, asql.KPI_GAP_FILLED_SQL),
    (aj.missing_months_job, asql.MISSING_MONTHS_SQL),
    (aj.completion_rate_series_job, asql.COMPLETION_RATE_SERIES_SQL),
    (aj.order_count_series_job, asql.ORDER_COUNT_SERIES_SQL),
    (aj.kpi_sorted_job, asql.KPI_SORTED_SQL),
    (aj.kpi_preview_job, asql.KPI_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)
