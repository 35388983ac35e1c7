"""Physical-plan checks: filters reach the scan, unused columns are not read, shuffles stay few."""

from kpiloom.plans import analysis_jobs, kpi_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(analysis_jobs.kpi_as_of_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(extracted_at), LessThanOrEqual(extracted_at" in plan


def test_kpi_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(kpi_jobs.kpi_enriched_job(spark, sf001))
    order_scan = [line for line in plan.split("\n") if "site_orders.parquet" in line][0]
    assert "extracted_at" not in order_scan.split("ReadSchema")[-1]
    staff_scan = [line for line in plan.split("\n") if "staff_roster.parquet" in line][0]
    assert "emp_id" not in staff_scan.split("ReadSchema")[-1]


def test_monthly_kpis_shuffle_only_partial_aggregates(spark, sf001):
    plan = _plan(kpi_jobs.kpi_monthly_job(spark, sf001))
    # one exchange per fact table: the full outer join reuses the aggregates' partitioning
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan
