"""Monthly KPI jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from compare import assert_same_rows
from kpiloom.plans import kpi_jobs, kpi_sql

CASES = [
    (kpi_jobs.kpi_enriched_job, kpi_sql.KPI_ENRICHED_SQL),
    (kpi_jobs.kpi_monthly_job, kpi_sql.KPI_MONTHLY_SQL),
    (kpi_jobs.order_kpis_job, kpi_sql.ORDER_KPIS_SQL),
    (kpi_jobs.production_kpis_job, kpi_sql.PRODUCTION_KPIS_SQL),
    (kpi_jobs.kpi_align_job, kpi_sql.KPI_ALIGN_SQL),
    (kpi_jobs.order_rows_derived_job, kpi_sql.ORDER_ROWS_DERIVED_SQL),
    (kpi_jobs.production_rows_derived_job, kpi_sql.PRODUCTION_ROWS_DERIVED_SQL),
    (kpi_jobs.staff_headcount_job, kpi_sql.STAFF_HEADCOUNT_SQL),
    (kpi_jobs.supplier_total_job, kpi_sql.SUPPLIER_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)
