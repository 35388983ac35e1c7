"""Further KPI analyses: distributions, coarser grains, rankings and calendar series.

The window functions here run on the *monthly KPI table* (one row per site and month), never on
raw rows, so every window partition holds at most one row per month of one site or one row per
site of one month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.dates import NAT_LABEL, month_label, parse_time_lenient, run_stamp, whole_days
from kpiloom.functions.numeric import from_money, money, round_half_even, safe_ratio
from kpiloom.operators import kpi



def month_index(col: str = "year_month_date"):
    """Months since year 0 of a date column, so calendar-month windows can use a range frame."""
    return F.year(col) * 12 + F.month(col) - 1


def lead_time_distribution(orders: DataFrame, width: int = 10) -> DataFrame:
    """Completed orders per site in ``width``-day lead-time buckets (bucket -10 holds -1)."""
    created, completed = parse_time_lenient("created_at"), parse_time_lenient("completed_at")
    rows = orders.where(F.col("site").isNotNull()).select("site", whole_days(created, completed).alias("lead"))
    rows = rows.where(F.col("lead").isNotNull())
    bucket = (F.floor(F.col("lead") / width) * width).cast("long")
    return rows.groupBy("site", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("orders"))


def orders_by_completion_month(orders: DataFrame) -> DataFrame:
    """Completed orders per site in the month of completion, with their mean lead days."""
    created, completed = parse_time_lenient("created_at"), parse_time_lenient("completed_at")
    rows = orders.where(F.col("site").isNotNull()).select(
        "site", completed.alias("done"), whole_days(created, completed).alias("lead"))
    rows = rows.where(F.col("done").isNotNull())
    agg = rows.groupBy("site", month_label("done").alias("completion_month")).agg(
        F.count(F.lit(1)).alias("completed_orders"), F.avg("lead").alias("lead"))
    return agg.select("site", "completion_month", "completed_orders",
                      round_half_even(F.coalesce("lead", F.lit(0.0)), 2).alias("avg_lead_days"))


# Progress bands of production lots: (label, lowest percent, highest percent).
PROGRESS_BANDS = [("below 0", None, -1), ("0-24", 0, 24), ("25-49", 25, 49), ("50-74", 50, 74),
                  ("75-99", 75, 99), ("100", 100, 100), ("above 100", 101, None)]


def production_progress_buckets(production: DataFrame) -> DataFrame:
    """Lots and defects per site and progress band; missing and out-of-range values kept."""
    pct = F.col("percent_complete")
    band = F.when(pct.isNull(), F.lit("missing"))
    for label, lo, hi in PROGRESS_BANDS:
        cond = pct <= hi if lo is None else (pct >= lo if hi is None else pct.between(lo, hi))
        band = band.when(cond, F.lit(label))
    return production.where(F.col("site").isNotNull()).groupBy("site", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lots"), F.coalesce(F.sum("defects"), F.lit(0)).cast("long").alias("defects"))


def defects_per_lot_by_site(production: DataFrame) -> DataFrame:
    """Defects per lot per site and start year ('NaT' for unknown start)."""
    agg = production_measures_by(production, "year")
    return agg.select("site", "year", F.col("production_count").alias("lots"), "defects_total",
                      round_half_even(safe_ratio("defects_total", "production_count"), 3).alias("defects_per_lot"))


def production_measures_by(production: DataFrame, period: str) -> DataFrame:
    col = {"year": "year", "month": "year_month"}[period]
    return kpi.production_kpis(production, period=period, period_col=col)


def defect_spike_months(production: DataFrame, factor: float = 3.0, min_lots: int = 5) -> DataFrame:
    """Site-months whose defects per lot exceed ``factor`` times the site's overall rate."""
    rows = kpi.derive_production_rows(production).where(
        F.col("site").isNotNull() & (F.col("year_month") != NAT_LABEL))
    monthly = rows.groupBy("site", "year_month").agg(
        F.count("prod_id").alias("lots"), F.coalesce(F.sum("defects"), F.lit(0)).alias("defects"))
    site = monthly.groupBy("site").agg(F.sum("lots").alias("site_lots"), F.sum("defects").alias("site_defects"))
    both = monthly.join(site, "site").withColumns({
        "month_rate": F.try_divide(F.col("defects").cast("double"), F.col("lots").cast("double")),
        "site_rate": F.try_divide(F.col("site_defects").cast("double"), F.col("site_lots").cast("double")),
    })
    spikes = both.where((F.col("lots") >= min_lots) & (F.col("month_rate") > F.lit(factor) * F.col("site_rate")))
    return spikes.select("site", "year_month", "lots", round_half_even("month_rate", 3).alias("month_rate"),
                         round_half_even("site_rate", 3).alias("site_rate"))


def _mean_money(cond):
    amount = F.when(cond, money("cost"))
    return F.try_divide(from_money(F.sum(amount)), F.count(amount).cast("double"))


def cost_per_completed_order(orders: DataFrame) -> DataFrame:
    """Mean cost of completed and of open orders per site and creation month."""
    rows = kpi.derive_order_rows(orders).where(F.col("site").isNotNull())
    done = F.col("completed_ts").isNotNull()
    agg = rows.groupBy("site", "year_month").agg(_mean_money(done).alias("c"), _mean_money(~done).alias("o"))
    return agg.select("site", "year_month", round_half_even("c", 2).alias("avg_cost_completed"),
                      round_half_even("o", 2).alias("avg_cost_open"))


def kpis_by(orders: DataFrame, production: DataFrame, period, period_col) -> DataFrame:
    """KPIs recomputed from the rows at another grain (``period`` None means the whole site)."""
    aligned = kpi.aligned_kpis(orders, production, period=period, period_col=period_col)
    return kpi.finish_kpis(aligned, with_date=False, with_stamp=False)


def kpi_site_totals(orders: DataFrame, production: DataFrame) -> DataFrame:
    """KPIs per site over the whole period (NaT months included)."""
    return kpis_by(orders, production, None, None)


def kpi_quarterly(orders: DataFrame, production: DataFrame) -> DataFrame:
    """KPIs per site and calendar quarter ('YYYY-Qn', 'NaT' for unknown dates)."""
    return kpis_by(orders, production, "quarter", "quarter")


def kpi_rollup(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Additive KPIs at site-and-year, site and grand-total level in one result.

    The raw rows are aggregated once to (site, year), keeping money as exact decimals; the
    roll-up then runs on that small table, so no raw row is expanded per level.
    """
    o = kpi.derive_order_rows(orders).where(F.col("site").isNotNull()).withColumn(
        "year", F.when(F.col("year_month") == NAT_LABEL, F.lit(NAT_LABEL)).otherwise(F.substring("year_month", 1, 4)))
    oa = o.groupBy("site", "year").agg(
        F.count("order_id").alias("orders_count"), F.count("completed_ts").alias("completed_count"),
        F.sum(money("cost")).alias("cost"))
    p = kpi.derive_production_rows(production).where(F.col("site").isNotNull()).withColumn(
        "year", F.when(F.col("year_month") == NAT_LABEL, F.lit(NAT_LABEL)).otherwise(F.substring("year_month", 1, 4)))
    pa = p.groupBy("site", "year").agg(F.sum("defects").alias("defects"), F.count("prod_id").alias("production_count"))
    base = oa.join(pa, ["site", "year"], "full")
    measures = [
        F.coalesce(F.sum("orders_count"), F.lit(0)).cast("long").alias("orders_count"),
        F.coalesce(F.sum("completed_count"), F.lit(0)).cast("long").alias("completed_count"),
        from_money(F.coalesce(F.sum("cost"), F.lit(0))).alias("cost_total"),
        F.coalesce(F.sum("defects"), F.lit(0)).cast("long").alias("defects_total"),
        F.coalesce(F.sum("production_count"), F.lit(0)).cast("long").alias("production_count"),
    ]
    rolled = base.rollup("site", "year").agg(*measures, F.grouping_id().cast("long").alias("_gid")).where("_gid < 3")
    # the grand total is there for empty tables, too
    total = base.agg(*measures).withColumns({c: F.lit(None).cast("string") for c in ("site", "year")})
    rolled = rolled.unionByName(total.withColumn("_gid", F.lit(3).cast("long")))
    level = F.when(F.col("_gid") == 0, "site_year").when(F.col("_gid") == 1, "site").otherwise("all")
    return rolled.select(
        level.alias("grouping_level"), "site", "year", "orders_count", "completed_count", "cost_total",
        "defects_total", "production_count",
        round_half_even(safe_ratio("completed_count", "orders_count"), 3).alias("completion_rate"))


def distinct_orders_exact(orders: DataFrame) -> DataFrame:
    """Order rows, distinct order numbers and repeats per site and creation month."""
    rows = kpi.derive_order_rows(orders).where(F.col("site").isNotNull())
    per_id = rows.groupBy("site", "year_month", "order_id").agg(F.count("order_id").alias("n"))
    agg = per_id.groupBy("site", "year_month").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders_count"),
        F.count("order_id").alias("distinct_orders"))
    return agg.withColumn("repeated", F.col("orders_count") - F.col("distinct_orders"))


def distinct_orders_approx(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Row count and an HLL-sketch estimate of distinct order numbers per site and month.

    The sketches (DataSketches HLL, ``2**lg_config_k`` buckets) are merged from partial
    aggregates on the map side; small groups are counted exactly by the sketch's list mode,
    large ones with a relative standard error of about ``1.04 / sqrt(2**lg_config_k)``.
    """
    rows = kpi.derive_order_rows(orders).where(F.col("site").isNotNull())
    return rows.groupBy("site", "year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).cast("double").alias("distinct_orders_estimate"))


def lead_time_quantiles_approx(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lead days per site and month."""
    rows = kpi.derive_order_rows(orders).where(F.col("site").isNotNull() & F.col("completed_ts").isNotNull())
    agg = rows.groupBy("site", "year_month").agg(
        F.count(F.lit(1)).alias("completed_count"),
        F.percentile_approx("lead_days", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("site", "year_month", "completed_count",
                      F.col("q")[0].cast("double").alias("lead_p50"), F.col("q")[1].cast("double").alias("lead_p90"))


def top_sites_by_cost(kpis: DataFrame, n: int = 3) -> DataFrame:
    """Per month, the ``n`` sites with the highest order cost (ties by site text)."""
    w = Window.partitionBy("year_month").orderBy(F.desc("cost_total"), F.asc("site"))
    ranked = kpis.select("year_month", "site", "cost_total").withColumn("rank_no", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank_no") <= n).select("year_month", "rank_no", "site", "cost_total")


def site_rank_by_completion(kpis: DataFrame) -> DataFrame:
    """Sites ranked within each month by completion rate (ties share a rank)."""
    rows = kpis.where(F.col("orders_count") > 0).select("site", "year_month", "completion_rate")
    w = Window.partitionBy("year_month").orderBy(F.desc("completion_rate"))
    return rows.select(
        "site", "year_month", "completion_rate",
        F.rank().over(w).cast("long").alias("rank_in_month"),
        F.count(F.lit(1)).over(Window.partitionBy("year_month")).alias("sites_in_month"))


def _dated(kpis: DataFrame) -> DataFrame:
    return kpis.where(F.col("year_month_date").isNotNull()).withColumn("_m", month_index())


def rolling_completion_rate(kpis: DataFrame, months: int = 3) -> DataFrame:
    """Completion rate over each site's last ``months`` calendar months (gaps add nothing)."""
    w = Window.partitionBy("site").orderBy("_m").rangeBetween(-(months - 1), 0)
    rows = _dated(kpis).select(
        "site", "year_month",
        F.sum("orders_count").over(w).cast("long").alias("orders_3m"),
        F.sum("completed_count").over(w).cast("long").alias("completed_3m"))
    return rows.withColumn("rolling_rate", round_half_even(safe_ratio("completed_3m", "orders_3m"), 3))


def _months_back(col: str, back: int):
    w = Window.partitionBy("site").orderBy("_m").rangeBetween(-back, -back)
    return F.first(col).over(w)


def month_over_month_orders(kpis: DataFrame) -> DataFrame:
    """Order count per site and month beside the previous calendar month's (no gap bridging)."""
    rows = _dated(kpis).select("site", "year_month", "orders_count", _months_back("orders_count", 1).alias("prev_orders_count"))
    return rows.withColumn("change", F.col("orders_count") - F.col("prev_orders_count"))


def kpi_year_over_year(kpis: DataFrame) -> DataFrame:
    """Order count and completion rate per site and month beside the same month a year before."""
    rows = _dated(kpis).select(
        "site", "year_month", "orders_count", "completion_rate",
        _months_back("orders_count", 12).alias("prior_orders_count"),
        _months_back("completion_rate", 12).alias("prior_completion_rate"))
    return rows.withColumn("orders_change", F.col("orders_count") - F.col("prior_orders_count"))


def _month_spans(active: DataFrame) -> DataFrame:
    """Per site every calendar month between its first and last active month."""
    bounds = active.groupBy("site").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    return bounds.select("site", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def kpi_gap_filled(kpis: DataFrame, at=None) -> DataFrame:
    """Calendar-complete monthly series per site: zero rows (filled) for months without data."""
    dated = kpis.where(F.col("year_month_date").isNotNull())
    spans = _month_spans(dated.select("site", F.col("year_month_date").alias("month")))
    present = kpis.withColumn("filled", F.lit(False))
    missing = spans.join(dated.select("site", F.col("year_month_date").alias("month")), ["site", "month"], "left_anti")
    zeros = missing.select(
        "site",
        F.substring(F.col("month").cast("string"), 1, 7).alias("year_month"),
        F.lit(0).cast("long").alias("orders_count"), F.lit(0).cast("long").alias("completed_count"),
        F.lit(0.0).alias("avg_lead_days"), F.lit(0.0).alias("cost_total"),
        F.lit(0.0).alias("avg_percent_complete"), F.lit(0).cast("long").alias("defects_total"),
        F.lit(0).cast("long").alias("production_count"), F.lit(0.0).alias("completion_rate"),
        F.col("month").alias("year_month_date"),
        run_stamp(at).alias("generated_at") if at is not None else F.lit(None).cast("timestamp_ntz").alias("generated_at"),
        F.lit(True).alias("filled"),
    )
    if at is None:
        stamp = kpis.select(F.max("generated_at")).scalar()
        zeros = zeros.withColumn("generated_at", stamp)
    return present.unionByName(zeros)


def missing_months(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Per site the calendar months with neither orders nor lots inside its active span."""
    o = orders.where(F.col("site").isNotNull()).select("site", parse_time_lenient("created_at").alias("ts"))
    p = production.where(F.col("site").isNotNull()).select("site", parse_time_lenient("start_date").alias("ts"))
    active = o.unionByName(p).where(F.col("ts").isNotNull()).select(
        "site", F.trunc(F.to_date("ts"), "month").alias("month")).distinct()
    spans = _month_spans(active)
    gaps = spans.join(active, ["site", "month"], "left_anti")
    return gaps.select("site", F.substring(F.col("month").cast("string"), 1, 7).alias("year_month"))
