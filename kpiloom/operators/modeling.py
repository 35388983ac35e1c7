"""Models on the KPI data: site clusters, order-volume forecast, completion-time regression.

All three train with Spark: per-site features are aggregates of the monthly KPI table, the
forecast is a per-site least-squares trend computed from grouped sums, and the lead-time model
is a Spark ML pipeline trained on completed orders.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.numeric import nan_to_null
from kpiloom.operators import kpi
from kpiloom.session import checkpoint_frame

PROFILE_FEATURES = ["mean_orders", "mean_completion_rate", "mean_lead_days", "mean_percent_complete",
                    "defects_per_lot"]


def site_profiles(kpis: DataFrame) -> DataFrame:
    """Per site, the averages of its monthly KPI rows (NaT month excluded)."""
    rows = kpis.where(F.col("year_month_date").isNotNull())
    return rows.groupBy("site").agg(
        F.avg("orders_count").alias("mean_orders"),
        F.avg("completion_rate").alias("mean_completion_rate"),
        F.avg("avg_lead_days").alias("mean_lead_days"),
        F.avg("avg_percent_complete").alias("mean_percent_complete"),
        F.coalesce(F.try_divide(F.sum("defects_total").cast("double"), F.sum("production_count").cast("double")),
                   F.lit(0.0)).alias("defects_per_lot"),
        F.count(F.lit(1)).alias("months"),
    )


def site_kpi_clusters(kpis: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Sites grouped into ``k`` clusters of similar KPI profiles (standardized k-means).

    Fitting reads the few profiles many times, so they are stored first.
    """
    profiles = checkpoint_frame(site_profiles(kpis).na.fill(0.0, subset=PROFILE_FEATURES))
    if profiles.isEmpty():
        return profiles.select("site", F.lit(0).cast("long").alias("cluster"), "months", *PROFILE_FEATURES)
    assembled = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select("site", F.col("cluster").cast("long").alias("cluster"), "months", *PROFILE_FEATURES)


def order_volume_forecast(kpis: DataFrame, window_months: int = None) -> DataFrame:
    """Next month's order count per site from a least-squares trend over its months.

    Per site, the trend is fitted to all calendar months from its first to its last active month,
    or to the ``window_months`` most recent of them if given (months without a row count as 0 orders, months before the first
    active month are not used). With one usable month the forecast is that month's count.
    """
    dated = kpis.where(F.col("year_month_date").isNotNull()).select(
        "site", (F.year("year_month_date") * 12 + F.month("year_month_date") - 1).alias("m"), "orders_count")
    # months without a row add nothing to the sums with orders, and the other sums follow from the number of months
    site = Window.partitionBy("site")
    dated = dated.withColumns({"first_m": F.min("m").over(site), "last_m": F.max("m").over(site)})
    first = F.col("first_m") if window_months is None else F.greatest("first_m", F.col("last_m") - (window_months - 1))
    x = (F.col("m") - F.col("last_m")).cast("double")
    y = F.coalesce("orders_count", F.lit(0)).cast("double")
    fit = dated.where(F.col("m") >= first).groupBy("site", "last_m").agg(
        (F.col("last_m") - F.min(first) + 1).cast("long").alias("n"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    n = F.col("n").cast("double")
    fit = fit.withColumns({"sx": -n * (n - 1) / 2, "sxx": n * (n - 1) * (2 * n - 1) / 6})
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    nxt = F.col("last_m") + 1
    month = F.make_date((nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1))
    return fit.select(
        "site", F.date_format(month, "yyyy-MM").alias("forecast_month"),
        F.greatest(F.lit(0.0), F.round(intercept + slope * F.lit(1.0), 2)).alias("forecast_orders"),
        F.round(slope, 4).alias("trend_per_month"), F.col("n").alias("history_months"))


def lead_time_training_rows(orders: DataFrame) -> DataFrame:
    """Order rows with features: site, creation month of year, cost; label lead days."""
    rows = kpi.derive_order_rows(orders).where(F.col("site").isNotNull() & F.col("created_ts").isNotNull())
    return rows.select(
        "order_id", "site", F.concat(F.lit("site:"), F.col("site")).alias("site_label"), "year_month",
        F.month("created_ts").cast("double").alias("month_of_year"),
        F.coalesce(nan_to_null("cost"), F.lit(0.0)).alias("cost_feature"), "cost",
        F.col("lead_days").cast("double").alias("label"), F.col("completed_ts").isNotNull().alias("completed"))


def lead_time_pipeline() -> Pipeline:
    """Site one-hot, month of year and cost into a linear regression of lead days."""
    return Pipeline(stages=[
        StringIndexer(inputCol="site_label", outputCol="site_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["site_ix"], outputCols=["site_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["site_vec", "month_of_year", "cost_feature"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction", regParam=0.01),
    ])


def completion_time_model(orders: DataFrame):
    """Fit the lead-time model on completed orders; returns the fitted pipeline model."""
    train = lead_time_training_rows(orders).where(F.col("completed"))
    return lead_time_pipeline().fit(train)


def predict_open_lead_times(orders: DataFrame, model=None) -> DataFrame:
    """Predicted lead days of the open orders (trained on completed orders unless given).

    Without a completed order there is nothing to learn from, and the predictions are null.
    """
    rows = lead_time_training_rows(orders)
    open_rows = rows.where(~F.col("completed"))
    if model is None and rows.where("completed").isEmpty():
        predicted = open_rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        predicted = (model or completion_time_model(orders)).transform(open_rows)
    return predicted.select(
        "order_id", "site", "year_month", "cost", F.round("prediction", 2).alias("predicted_lead_days"))
