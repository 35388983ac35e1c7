"""Cleansed warehouse, table sets and publication history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import plain
from kpiloom.operators import kpi
from kpiloom.plans import warehouse_jobs
from kpiloom.schemas import PRODUCTION_LOTS, SITE_ORDERS
from kpiloom.sinks.table_set import TableSet

FOLDERS = pytest.mark.parametrize("which", ["sf001", "odd", "empty_tables"])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@FOLDERS
def test_cleansed_warehouse(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    sites = {}
    for team in plain.rows(spark, base, "site_teams"):
        key = plain.match_key(team["site"])
        sites[key] = min(sites.get(key, team["site"]), team["site"])
    orders = plain.rows(spark, base, "site_orders")
    known = [r | {"site": sites.get(plain.match_key(r["site"])) if r["site"] is not None else None} for r in orders]
    good = [r for r in known if r["order_id"] is not None and r["site"] and plain.parsed(r["created_at"]) and not (plain.number(r["cost"]) or 0) < 0]
    lots = plain.rows(spark, base, "production_lots")
    known = [r | {"site": sites.get(plain.match_key(r["site"])) if r["site"] is not None else None} for r in lots]
    good_lots = [r for r in known if r["site"] and plain.parsed(r["start_date"]) and 0 <= (r["percent_complete"] or 0) <= 100]
    kept = spark.createDataFrame([tuple(r[f] for f in SITE_ORDERS.fieldNames()) for r in plain.current(good)], SITE_ORDERS)
    different = {tuple(r[f] for f in PRODUCTION_LOTS.fieldNames()) for r in good_lots}
    expected = kpi.kpi_monthly(kept, spark.createDataFrame(list(different), PRODUCTION_LOTS), with_stamp=False)

    got = warehouse_jobs.cleansed_warehouse_build_job(spark, base, scratch)
    assert _rows(got) == _rows(expected)
    store = TableSet(spark, scratch)
    assert _rows(store.read("orders").select(*SITE_ORDERS.fieldNames())) == _rows(kept)
    assert store.read("quarantined_orders").count() == len(orders) - len(good)
    assert store.read("quarantined_lots").count() == len(lots) - len(good_lots)
    assert store.read("quarantined_lots").where("size(reasons) = 0").count() == 0


def test_every_reason_is_given(spark, scratch):
    order = (None, "nowhere", "soon", None, -1.0, dt.datetime(2024, 1, 1))
    lot = (None, None, "", 101, 0, dt.datetime(2024, 1, 1))
    store = TableSet(spark, scratch)
    teams = spark.createDataFrame([(1, "a", "Here")], "emp_id long, name string, site string")
    result = warehouse_jobs.build_cleansed_warehouse(
        spark.createDataFrame([order], SITE_ORDERS), spark.createDataFrame([lot], PRODUCTION_LOTS), teams, store)
    assert result.count() == 0
    assert store.read("quarantined_orders").first().reasons == [
        "order_id is null", "created_at is not a date", "cost is negative", "site is not a known site"]
    assert store.read("quarantined_lots").first().reasons == ["start_date is missing", "percent_complete is out of range 0-100", "site is null"]


def test_stopped_run_changes_no_table_of_a_set(spark, scratch):
    store = TableSet(spark, scratch)
    for name in ("a", "b"):
        store.write(name, spark.range(3))
    with pytest.raises(ValueError):
        store.read("a")
    store.commit()
    stopped = TableSet(spark, scratch)  # a run that ends between its tables
    stopped.write("a", spark.range(9))
    assert [store.read(name).count() for name in ("a", "b")] == [3, 3]
    rerun = TableSet(spark, scratch)
    before = rerun.read("b")
    rerun.write("a", spark.range(5))
    rerun.write("b", spark.range(5).withColumn("more", F.lit("x")))
    rerun.commit()
    assert [store.read(name).count() for name in ("a", "b")] == [5, 5] and before.count() == 3
    assert store.read("b").columns == ["id", "more"]
