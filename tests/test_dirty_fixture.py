"""Hand-worked dirty rows: every null, date and rounding rule of the KPI table and the checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.operators import kpi, quality
from kpiloom.schemas import PRODUCTION_LOTS, SITE_ORDERS, STAFF_ROSTER

T0 = dt.datetime(2024, 6, 1)

# Order rows made up for the test: (order_id, site, created_at, completed_at, cost).
ORDERS = [
    (1, "North", "2024-01-05", "2024-01-15", 100.10),        # lead 10
    (2, "North", "2024-01-31", "2024-03-01", 200.20),        # lead 30 over a leap day, counts in January
    (2, "North", "2024-01-20", None, -50.00),                # duplicate id, negative cost, open
    (3, "North", "2024-02-01", "not-a-date", None),          # junk completion is open; all-null sum is 0
    (None, "South", "2024-01-10", "2024-01-12", 10.00),      # null id: ratio 1/0 is 0
    (4, "South", "2024-02-01 23:00:00", "2024-02-02 01:00:00", 20.00),  # lead 0
    (5, "South", "2024-02-10 12:00:00", "2024-02-10 06:00:00", 30.00),  # lead -1
    (6, None, "2024-01-01", "2024-01-02", 999.00),           # null site is dropped
    (7, "South", None, "2024-01-09", 40.00),                 # null date goes to the NaT bucket
]
# Lot rows made up for the test: (prod_id, site, start_date, percent_complete, defects).
LOTS = [
    (1, "North", "2024-01-03", 50, 1),
    (2, "North", "2024-01-09", 101, None),    # out of range, still averaged
    (3, "North", "2024-03-01", 0, 2),         # production-only month; bound passes
    (4, "West", "2024-01-15", None, 0),       # production-only site without staff
    (5, None, "2024-01-15", -1, 7),           # dropped from the KPIs, still checked
]
# Staff rows made up for the test: (emp_id, name, site).
STAFF = [(1, "a", "North"), (1, "a", "North"), (None, "c", "South"), (4, "d", "East"), (5, "e", None)]

EXPECTED = {
    ("North", "2024-01"): (3, 2, 20.0, 250.3, 75.5, 1, 2, 0.667, dt.date(2024, 1, 1), 2, 3),
    ("North", "2024-02"): (1, 0, 0.0, 0.0, 0.0, 0, 0, 0.0, dt.date(2024, 2, 1), 2, 3),
    ("North", "2024-03"): (0, 0, 0.0, 0.0, 0.0, 2, 1, 0.0, dt.date(2024, 3, 1), 2, 3),
    ("South", "2024-01"): (0, 1, 2.0, 10.0, 0.0, 0, 0, 0.0, dt.date(2024, 1, 1), 1, 3),
    ("South", "2024-02"): (2, 2, -0.5, 50.0, 0.0, 0, 0, 1.0, dt.date(2024, 2, 1), 1, 3),
    ("South", "NaT"): (1, 1, 0.0, 40.0, 0.0, 0, 0, 1.0, None, 1, 3),
    ("West", "2024-01"): (0, 0, 0.0, 0.0, 0.0, 0, 1, 0.0, dt.date(2024, 1, 1), 0, 3),
}


def _orders(spark, rows=ORDERS):
    return spark.createDataFrame([r + (T0,) for r in rows], SITE_ORDERS)


def _lots(spark, rows=LOTS):
    return spark.createDataFrame([r + (T0,) for r in rows], PRODUCTION_LOTS)


def _suppliers(spark):
    return spark.createDataFrame([(1,), (2,), (3,)], "supplier_id long")


def test_enriched_kpis_of_dirty_rows(spark):
    out = kpi.kpi_enriched(_orders(spark), _lots(spark), spark.createDataFrame(STAFF, STAFF_ROSTER),
                           _suppliers(spark), at="2024-06-30 12:00:00")
    rows = {(r.site, r.year_month): r for r in out.collect()}
    assert set(rows) == set(EXPECTED)
    for key, exp in EXPECTED.items():
        r = rows[key]
        got = (r.orders_count, r.completed_count, r.avg_lead_days, r.cost_total, r.avg_percent_complete,
               r.defects_total, r.production_count, r.completion_rate, r.year_month_date, r.employee_count,
               r.supplier_count)
        assert got == exp, key
    assert {r.generated_at for r in rows.values()} == {dt.datetime(2024, 6, 30, 12)}
    assert out.schema.fieldNames() == [f.name for f in kpi.KPI_ENRICHED_FIELDS]


def test_quality_counts_of_dirty_rows(spark):
    report = {r.rule_no: r.violations for r in quality.dq_report(_orders(spark), _lots(spark)).collect()}
    assert report == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2}


def test_second_null_id_is_a_duplicate(spark):
    rows = ORDERS + [(None, "South", "2024-01-11", None, 1.0)]
    report = {r.rule_no: r.violations for r in quality.dq_report(_orders(spark, rows), _lots(spark)).collect()}
    assert report[1] == 2 and report[3] == 2


def test_nan_cost_is_missing(spark):
    rows = [r if r[0] != 3 else (3, "North", "2024-02-01", "not-a-date", float("nan")) for r in ORDERS]
    out = {(r.site, r.year_month): r.cost_total for r in kpi.order_kpis(_orders(spark, rows)).collect()}
    assert out[("North", "2024-02")] == 0.0
    assert {r.rule_no: r.violations for r in quality.dq_report(_orders(spark, rows), _lots(spark)).collect()}[4] == 1


def test_malformed_creation_date_fails_the_job(spark):
    rows = ORDERS + [(8, "North", "not-a-date", None, 1.0)]
    with pytest.raises(Exception, match="unparseable"):
        kpi.order_kpis(_orders(spark, rows)).collect()
    # the quality rule on the raw text does not count it
    assert {r.rule_no: r.violations for r in quality.dq_report(_orders(spark, rows), _lots(spark)).collect()}[2] == 1


@pytest.mark.parametrize("staff", ["missing", "empty", "no_site"])
def test_absent_side_inputs_give_zero(spark, staff):
    source = {"missing": None,
              "empty": spark.createDataFrame([], STAFF_ROSTER),
              "no_site": spark.createDataFrame([(1, "a")], "emp_id long, name string")}[staff]
    out = kpi.kpi_enriched(_orders(spark), _lots(spark), source, None).collect()
    assert {r.employee_count for r in out} == {0}
    assert {r.supplier_count for r in out} == {0}
    assert len(out) == len(EXPECTED)


def test_empty_inputs_give_no_rows_and_all_columns(spark):
    out = kpi.kpi_enriched(_orders(spark, []), _lots(spark, []), None, None)
    assert out.count() == 0
    assert len(out.columns) == 14


@pytest.mark.parametrize("days,n,expected", [(629, 8, 78.62), (547, 8, 68.38)])
def test_mean_lead_days_round_half_to_even(spark, days, n, expected):
    # n completed orders whose lead days sum to ``days`` (made up to hit a tie)
    leads = [days // n] * n
    leads[0] += days - sum(leads)
    start = dt.date(2024, 5, 1)
    rows = [(i, "S", start.isoformat(), (start + dt.timedelta(days=d)).isoformat(), 1.0) for i, d in enumerate(leads)]
    out = kpi.order_kpis(_orders(spark, rows)).first()
    assert out.avg_lead_days == expected


@pytest.mark.parametrize("total,expected", [(313, 39.12), (475, 59.38)])
def test_mean_progress_round_half_to_even(spark, total, expected):
    values = [total // 8] * 8
    values[0] += total - sum(values)
    rows = [(i, "S", "2024-05-02", v, 0) for i, v in enumerate(values)]
    assert kpi.production_kpis(_lots(spark, rows)).first().avg_percent_complete == expected


def test_completion_rate_three_places(spark):
    rows = [(i, "S", "2024-05-02", "2024-05-09" if i < 12 else None, 1.0) for i in range(17)]
    out = kpi.kpi_monthly(_orders(spark, rows), _lots(spark, [])).first()
    assert out.completion_rate == 0.706
    assert (out.avg_percent_complete, out.defects_total, out.production_count) == (0.0, 0, 0)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_results_do_not_depend_on_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        # 2024-03-31 02:30 does not exist in Berlin and 2024-03-10 02:30 not in New York
        rows = [(1, "S", "2024-03-31 02:30:00", "2024-04-01 02:00:00", 1.0),
                (2, "S", "2024-03-10 02:30:00", "2024-03-11 02:29:59", 1.0)]
        out = kpi.derive_order_rows(_orders(spark, rows)).orderBy("order_id").collect()
        assert [r.lead_days for r in out] == [0, 0]
        assert [r.year_month for r in out] == ["2024-03", "2024-03"]
        assert out[0].created_ts == dt.datetime(2024, 3, 31, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_kpi_plan_runs_no_python(spark):
    out = kpi.kpi_enriched(_orders(spark), _lots(spark), spark.createDataFrame(STAFF, STAFF_ROSTER), _suppliers(spark))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_totals_reconcile_with_rows_that_have_a_site(spark):
    out = kpi.kpi_monthly(_orders(spark), _lots(spark)).agg(
        F.sum("orders_count"), F.sum("completed_count"), F.sum("defects_total"), F.sum("production_count")).first()
    assert tuple(out) == (7, 6, 3, 4)


def test_building_the_kpi_plan_runs_no_job(spark, sf001):
    from kpiloom.plans import kpi_jobs

    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("kpi-build-check", "building only")
    try:
        kpi_jobs.kpi_enriched_job(spark, sf001)
        assert list(tracker.getJobIdsForGroup("kpi-build-check")) == []
    finally:
        spark.sparkContext.setJobGroup(None, None)


def test_results_do_not_depend_on_ansi_mode(spark):
    def table():
        out = kpi.kpi_enriched(_orders(spark), _lots(spark), spark.createDataFrame(STAFF, STAFF_ROSTER),
                               _suppliers(spark), at="2024-06-30 12:00:00")
        return sorted(out.collect())

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        with_ansi = table()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        without = table()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert with_ansi == without


def test_absent_side_inputs_are_logged(spark, sf001, caplog):
    import logging

    from kpiloom.plans import report_jobs

    with caplog.at_level(logging.WARNING, logger="kpiloom.plans.report_jobs"):
        out = report_jobs.kpi_without_side_inputs_job(spark, sf001)
    messages = " ".join(r.getMessage() for r in caplog.records)
    assert "staff is empty" in messages and "suppliers is empty" in messages
    assert out.where("employee_count <> 0 OR supplier_count <> 0").count() == 0
    assert len(out.columns) == 14
