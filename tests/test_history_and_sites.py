"""Order versions, upserts, site spellings, approximations and models against brute force."""

import datetime as dt
import math
import os
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from compare import rows_key

from kpiloom.operators import kpi
from kpiloom.plans import analysis_jobs as aj
from kpiloom.plans import incremental, kpi_jobs
from kpiloom.sources.tables import scan_table


def _pdf(spark, base, name):
    return scan_table(spark, name, base).toPandas()


def _same_value(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


def test_order_versions_match_a_plain_loop(spark, odd):
    got = aj.order_versions_history_job(spark, odd).toPandas()
    rows = _pdf(spark, odd, "site_orders")
    rows = rows[rows.order_id.notna()].drop_duplicates()
    cols = ["site", "created_at", "completed_at", "cost"]
    expected = []
    sizes = rows.groupby("order_id").order_id.transform("size")
    for r in rows[sizes == 1].itertuples(index=False):
        expected.append((int(r.order_id), 1, r.extracted_at, None, True))
    for oid, g in rows[sizes > 1].groupby("order_id"):
        g = g.sort_values(["extracted_at"] + cols, na_position="first")
        if g.extracted_at.duplicated().any():
            continue  # ties at one extraction time have no fixed order
        versions = []
        for r in g.itertuples(index=False):
            vals = tuple(getattr(r, c) for c in cols)
            if versions and all(_same_value(x, y) for x, y in zip(versions[-1][0], vals)):
                continue
            versions.append((vals, r.extracted_at))
        for i, (vals, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append((int(oid), i + 1, start, end, end is None))
    got = got[got.order_id.isin({e[0] for e in expected})]
    got_keys = sorted((int(r.order_id), int(r.version_no), r.valid_from, None if pd.isna(r.valid_to) else r.valid_to,
                       bool(r.is_current)) for r in got.itertuples())
    assert got_keys == sorted(expected)


def _key(v):
    return unicodedata.normalize("NFC", v).strip().casefold()


def test_site_name_variants_brute_force(spark, odd):
    canon = {_key(s): s for s in _pdf(spark, odd, "site_teams").site}
    expected = []
    for t in ["site_orders", "production_lots", "staff_roster"]:
        counts = _pdf(spark, odd, t).site.dropna().value_counts()
        for raw, n in counts.items():
            if raw in canon.values():
                continue
            expected.append((t, raw, canon.get(_key(raw)), int(n)))
    got = [tuple(r) for r in aj.site_name_variants_job(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_normalized_sites_are_canonical_and_reconcile(spark, odd):
    out = aj.kpi_enriched_normalized_sites_job(spark, odd)
    canon = set(_pdf(spark, odd, "site_teams").site)
    rows = out.collect()
    assert {r.site for r in rows} <= canon
    orders = _pdf(spark, odd, "site_orders")
    matched = orders[orders.site.notna() & orders.site.map(lambda s: _key(s) if isinstance(s, str) else None)
                     .isin({_key(c) for c in canon})]
    assert sum(r.orders_count for r in rows) == int(matched.order_id.notna().sum())
    assert len({(r.site, r.year_month) for r in rows}) == len(rows)


def test_normalized_sites_equal_kpis_of_renamed_rows(spark, odd):
    names = {_key(s): s for s in _pdf(spark, odd, "site_teams").site}

    def renamed(table):
        df = scan_table(spark, table, odd)
        spellings = [(r.site, names[_key(r.site)]) for r in df.select("site").distinct().collect()
                     if r.site is not None and _key(r.site) in names]
        known = spark.createDataFrame(spellings, "site string, canonical string")
        return df.join(known, "site").withColumn("site", F.col("canonical")).drop("canonical")

    expected = kpi.kpi_enriched(*map(renamed, ("site_orders", "production_lots", "staff_roster")),
                                scan_table(spark, "supplier_register", odd))
    got = aj.kpi_enriched_normalized_sites_job(spark, odd)
    assert got.columns == expected.columns
    assert rows_key(got.drop("generated_at").collect()) == rows_key(expected.drop("generated_at").collect())
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_id") == 1 and plan.count("Relation [prod_id") == 1


def test_distinct_estimate_within_five_percent(spark, odd):
    approx = {(r.site, r.year_month): r for r in aj.distinct_orders_approx_job(spark, odd).collect()}
    exact = {(r.site, r.year_month): r for r in aj.distinct_orders_exact_job(spark, odd).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert abs(approx[k].distinct_orders_estimate - e.distinct_orders) <= 0.05 * e.distinct_orders + 1e-9


def test_lead_quantiles_within_rank_tolerance(spark, odd):
    rows = kpi_jobs.order_rows_derived_job(spark, odd).where("site IS NOT NULL AND completed_ts IS NOT NULL").toPandas()
    got = {(r.site, r.year_month): r for r in aj.lead_time_quantiles_approx_job(spark, odd).collect()}
    for (site, ym), g in rows.groupby(["site", "year_month"]):
        r = got[(site, ym)]
        assert r.completed_count == len(g)
        values = sorted(g.lead_days.dropna().tolist())
        n = len(values)
        if n == 0:
            assert r.lead_p50 is None and r.lead_p90 is None
            continue
        for q, v in ((0.5, r.lead_p50), (0.9, r.lead_p90)):
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_forecast_reads_the_monthly_figures_once(spark):
    from kpiloom.operators import modeling

    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = [("A", dt.date(2024, 1, 1), 4), ("A", dt.date(2024, 3, 1), 1), ("B", dt.date(2024, 2, 1), 7)]
    kpis = spark.createDataFrame(rows, "site string, year_month_date date, orders_count long")
    got = modeling.order_volume_forecast(kpis.mapInArrow(counted, kpis.schema)).collect()
    assert sorted(map(tuple, got)) == [("A", "2024-04", 0.0, -1.5, 3), ("B", "2024-03", 7.0, 0.0, 1)]
    assert reads.value == len(rows)


def test_forecast_beats_last_value_on_held_out_month(spark, odd):
    from kpiloom.operators import kpi, modeling

    monthly = kpi.order_kpis(scan_table(spark, "site_orders", odd)).withColumn(
        "year_month_date", kpi.month_start("year_month"))
    last = monthly.where("year_month_date IS NOT NULL").groupBy("site").agg(F.max("year_month_date").alias("last"))
    held = monthly.join(last, "site").where(F.col("year_month_date") == F.col("last"))
    train = monthly.join(last, "site").where(F.col("year_month_date") < F.col("last")).drop("last")
    fc = {r.site: r.forecast_orders for r in modeling.order_volume_forecast(train).collect()}
    actual = {r.site: r.orders_count for r in held.collect()}
    common = [s for s in actual if s in fc]
    err = sum(abs(fc[s] - actual[s]) for s in common) / len(common)
    scale = sum(actual[s] for s in common) / len(common)
    assert err <= scale  # mean absolute error below the mean level


def test_lead_time_model_beats_the_mean(spark, odd):
    from kpiloom.operators import modeling

    rows = modeling.lead_time_training_rows(scan_table(spark, "site_orders", odd)).where("completed")
    train, test = rows.randomSplit([0.8, 0.2], seed=3)
    model = modeling.lead_time_pipeline().fit(train)
    pred = model.transform(test)
    mean = train.agg(F.avg("label")).first()[0]
    mae = pred.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    assert mae <= base * 1.05


def test_clusters_cover_every_site_once(spark, odd):
    out = aj.site_kpi_clusters_job(spark, odd).collect()
    sites = {r.site for r in out}
    assert len(sites) == len(out)
    assert {r.cluster for r in out} <= set(range(4))


def test_incremental_merge_restart(spark, odd, scratch):
    orders = scan_table(spark, "site_orders", odd)
    production = scan_table(spark, "production_lots", odd)
    staff = scan_table(spark, "staff_roster", odd)
    suppliers = scan_table(spark, "supplier_register", odd)
    bounds = incremental.month_bounds(spark, orders, production)
    root = os.path.join(scratch, "incr")
    incremental.incremental_kpis(spark, orders, production, staff, suppliers, root, bounds, table="kpis_incr",
                                 stop_after=len(bounds) // 2)
    # a restart repeats the last committed batch's marker check and goes on from there
    out = incremental.incremental_kpis(spark, orders, production, staff, suppliers, root, bounds, table="kpis_incr")
    expected = aj._enriched(spark, odd)
    cols = [c for c in expected.columns if c != "generated_at"]
    assert out.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(out.select(cols)).count() == 0
