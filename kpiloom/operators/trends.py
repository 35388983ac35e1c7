"""How the KPIs move: trend errors, outlying months, and what drives a change of the completion rate.

The raw rows are summed up per site and month first. All windows run over these sums, so their
partitions hold a site's months, however many orders it has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.dates import parse_time_lenient
from kpiloom.operators import kpi
from kpiloom.operators.backlog import every_month, month_text

MONTH = "year(year_month_date) * 12 + month(year_month_date) - 1"


def _monthly_series(counts: DataFrame) -> DataFrame:
    """``(site, m, y)``: each site's ``orders_count`` for every month of its span, 0 where it has no row."""
    dated = counts.selectExpr("site", "try_cast(year_month || '-01' as date) as year_month_date", "orders_count as y").where(
        "year_month_date is not null").selectExpr("site", f"{MONTH} as m", "y")
    return every_month(dated, "y")


def kpi_forecast_accuracy(orders: DataFrame, windows=(3, 6, 12, 24, 0), least_history: int = 24) -> DataFrame:
    """Mean error of a straight trend line through the months before each held-out month, per site and window.

    Held out is every month with at least ``least_history`` months before it; window 0 takes all
    of them. Running sums of the counts and of month times count give the line of any window, so
    none is fitted again month by month.
    """
    if any(not (w == 0 or 2 <= w <= least_history) for w in windows):
        raise ValueError(f"windows must be 0 or from 2 to {least_history} months")
    site = Window.partitionBy("site").orderBy("m")
    before = site.rowsBetween(Window.unboundedPreceding, -1)
    rows = _monthly_series(kpi.order_kpis(orders)).withColumn("x", F.row_number().over(site).cast("long") - 1)
    rows = rows.withColumns({"sy": F.coalesce(F.sum("y").over(before), F.lit(0)),
                             "sxy": F.coalesce(F.sum(F.col("x") * F.col("y")).over(before), F.lit(0))})
    lines = []
    for window in windows:
        earlier = [F.lag(c, window).over(site) if window else F.lit(0) for c in ("sy", "sxy")]
        lines.append(F.struct(F.lit(window).cast("long").alias("window_months"), (F.lit(window) if window else F.col("x")).cast("long").alias("n"),
                              (F.col("sy") - earlier[0]).alias("sy"), (F.col("sxy") - earlier[1]).alias("sxy")))
    rows = rows.select("site", "x", "y", F.array(*lines).alias("lines")).where(F.col("x") >= least_history)
    rows = rows.select("site", "x", "y", F.inline("lines"))
    # months count from the start of the window: 0 to n - 1, and n for the held-out month
    slope = "(n * (sxy - (x - n) * sy) - n * (n - 1) div 2 * sy) / (n * n * (n * n - 1) div 12)"
    error = F.abs(F.expr(f"sy / n + {slope} * (n + 1) / 2 - y"))
    return rows.groupBy("site", "window_months").agg(
        F.count("*").alias("held_out_months"), F.round(F.avg(error), 6).alias("mean_abs_error"), F.avg("y").alias("mean_orders"))


def site_kpi_outliers(kpis: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Months whose completion rate or lead time lies far from the site's median.

    Far is more than ``threshold`` times the scaled median deviation, which single bad months hardly
    move. A month without orders has no rate, and one without completed orders no lead time. A site
    whose deviation is 0 has no outliers.
    """
    values = kpis.where("year_month_date is not null").select("site", "year_month", F.expr("""inline(array(
        named_struct('metric', 'completion_rate', 'value', if(orders_count > 0, completion_rate, null)),
        named_struct('metric', 'avg_lead_days', 'value', if(completed_count > 0, avg_lead_days, null))))""")).where("value is not null")
    history = Window.partitionBy("site", "metric")
    rows = values.withColumn("site_median", F.median("value").over(history))
    rows = rows.withColumn("site_spread", 1.4826 * F.median(F.abs(F.col("value") - F.col("site_median"))).over(history))
    far = F.abs(F.col("value") - F.col("site_median")) > threshold * F.col("site_spread")
    return rows.where(far & (F.col("site_spread") > 0)).withColumn("deviation", F.expr("(value - site_median) / site_spread"))


def completion_rate_change_drivers(orders: DataFrame) -> DataFrame:
    """Split the yearly change of the overall completion rate by site, into its own rate and its share of orders."""
    rows = orders.where("order_id is not null and site is not null").select(
        "site", parse_time_lenient("created_at").alias("created"), parse_time_lenient("completed_at").alias("completed")).where("created is not null")
    sums = rows.groupBy("site", F.expr("year(created) * 12 + month(created) - 1").alias("m")).agg(
        F.count("*").alias("n"), F.count("completed").alias("done"))
    totals = sums.groupBy("m").agg(F.sum("n").alias("all_n"), F.sum("done").alias("all_done"))

    def earlier(df):
        return df.select((F.col("m") + 12).alias("m"), *[F.col(c).alias(f"{c}_0") for c in df.columns if c not in ("site", "m")],
                         *[c for c in ("site",) if c in df.columns])

    compared = totals.join(earlier(totals), "m")
    both = sums.join(earlier(sums), ["m", "site"], "full").join(compared, "m").fillna(0, ["n", "done", "n_0", "done_0"])
    both = both.selectExpr(
        "m", "site", "n / all_n as share", "n_0 / all_n_0 as share_0", "all_done / all_n as overall", "all_done_0 / all_n_0 as overall_0",
        "if(n > 0, try_divide(done, n), done_0 / n_0) as rate", "if(n_0 > 0, try_divide(done_0, n_0), done / n) as rate_0")
    return both.select(
        month_text("m").alias("year_month"), "site",
        F.expr("round((rate - rate_0) * (share + share_0) / 2, 6)").alias("rate_effect"),
        F.expr("round((share - share_0) * ((rate + rate_0) / 2 - (overall + overall_0) / 2), 6)").alias("share_effect"),
        F.expr("round(overall - overall_0, 6)").alias("overall_change"))
