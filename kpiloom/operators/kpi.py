"""The monthly KPI table: order side, production side, alignment and enrichment.

Plan shape: each fact table is parsed row by row (pure column expressions), partially
aggregated on every executor and shuffled only as partial aggregates keyed by
``(site, period)``. The two small aggregates are then full-outer-joined, the staff headcount
is left-joined and the supplier total arrives as a scalar subquery. A site holding a large
share of the rows costs nothing extra: partial aggregation collapses it before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import (
    as_timestamp,
    month_label,
    month_start,
    period_key,
    period_key_label,
    run_stamp,
    whole_days,
)
from kpiloom.functions.numeric import from_money, money, nan_to_null, round_half_even, safe_ratio
from kpiloom.operators.relational import (
    align_facts,
    attach_scalar,
    default_column,
    drop_null_keys,
    enrich_lookup,
    group_size,
    table_size,
)

from kpiloom.schemas import KPI_ENRICHED as _KPI_ENRICHED

KPI_ENRICHED_FIELDS = _KPI_ENRICHED.fields

ORDER_FILL = {"orders_count": 0, "completed_count": 0, "avg_lead_days": 0.0, "cost_total": 0.0}
PRODUCTION_FILL = {"avg_percent_complete": 0.0, "defects_total": 0, "production_count": 0}


def derive_order_rows(orders: DataFrame) -> DataFrame:
    """Row-level stage of the order KPIs: parsed dates, completion flag, lead days, month.

    ``created_at`` must be an ISO date or date-time (null or blank text means unknown; other
    text stops the job). ``completed_at`` is parsed leniently: junk means the order is open.
    """
    created = as_timestamp(orders, "created_at", strict=True)
    completed = as_timestamp(orders, "completed_at", strict=False)
    rows = orders.withColumns({"created_ts": created, "completed_ts": completed})
    return rows.select(
        "order_id",
        "site",
        "created_ts",
        "completed_ts",
        whole_days("created_ts", "completed_ts").alias("lead_days"),
        F.col("completed_ts").isNotNull().cast("long").alias("is_completed"),
        month_label("created_ts").alias("year_month"),
        nan_to_null("cost").alias("cost"),
        *(["extracted_at"] if "extracted_at" in orders.columns else []),
    )


def derive_production_rows(production: DataFrame, keep=()) -> DataFrame:
    """Row-level stage of the production KPIs: parsed start, month and a 0..100 range flag.

    ``keep`` names further input columns to carry along (such as ``extracted_at``).
    """
    start = as_timestamp(production, "start_date", strict=True)
    pct = F.col("percent_complete")
    return production.withColumn("start_ts", start).select(
        "prod_id",
        "site",
        "start_ts",
        month_label("start_ts").alias("year_month"),
        "percent_complete",
        "defects",
        (pct.isNull() | pct.between(0, 100)).alias("pct_in_range"),
        *keep,
    )


def _order_agg(orders: DataFrame, period, keys) -> DataFrame:
    """Order measures per keys and period key (``_pkey``), before rounding and labelling."""
    rows = drop_null_keys(orders, keys).withColumns({
        "created_ts": as_timestamp(orders, "created_at", strict=True),
        "completed_ts": as_timestamp(orders, "completed_at", strict=False),
    })
    group = [F.col(k) for k in keys]
    if period is not None:
        group.append(period_key("created_ts", period).alias("_pkey"))
    cost = F.sum(money("cost"))
    return rows.groupBy(*group).agg(
        F.count("order_id").alias("orders_count"),
        F.count("completed_ts").alias("completed_count"),
        F.avg(whole_days("created_ts", "completed_ts")).alias("avg_lead_days"),
        from_money(cost).alias("cost_total"),
    )


def _production_agg(production: DataFrame, period, keys) -> DataFrame:
    """Production measures per keys and period key (``_pkey``), before rounding and labelling."""
    rows = drop_null_keys(production, keys).withColumn("start_ts", as_timestamp(production, "start_date", strict=True))
    group = list(keys)
    if period is not None:
        rows = rows.withColumn("_pkey", period_key("start_ts", period))
        group.append("_pkey")
    return rows.groupBy(*group).agg(
        F.avg("percent_complete").alias("avg_percent_complete"),
        F.sum("defects").alias("defects_total"),
        F.count("prod_id").alias("production_count"),
    )


def _order_columns():
    return [
        F.coalesce("orders_count", F.lit(0)).alias("orders_count"),
        F.coalesce("completed_count", F.lit(0)).alias("completed_count"),
        round_half_even(F.coalesce("avg_lead_days", F.lit(0.0)), 2).alias("avg_lead_days"),
        F.coalesce("cost_total", F.lit(0.0)).alias("cost_total"),
    ]


def _label(period, period_col):
    return [period_key_label("_pkey", period).alias(period_col)] if period is not None else []


def order_kpis(orders: DataFrame, period: str = "month", period_col: str = "year_month",
               keys=("site",)) -> DataFrame:
    """Order KPIs per site and creation period.

    orders_count counts non-null ids (repeats included); completed_count counts rows whose
    completion date parses, in the creation period; avg_lead_days is the mean floored lead
    time over them (0 if none, 2 places, ties to even); cost_total is the exact cost sum
    (NaN as missing, 0 if none). Rows are grouped on an integer period key and the text label
    is made once per group, after the aggregation.
    """
    agg = _order_agg(orders, period, keys)
    return agg.select(*keys, *_label(period, period_col), *_order_columns())


def production_kpis(production: DataFrame, period: str = "month", period_col: str = "year_month",
                    keys=("site",)) -> DataFrame:
    """Production KPIs per site and start period.

    avg_percent_complete is the plain mean (out-of-range values included, null when no value,
    2 places, ties to even); defects_total the defect sum (0 if none); production_count the
    number of non-null lot ids (reused numbers and repeats count).
    """
    agg = _production_agg(production, period, keys)
    return agg.select(
        *keys, *_label(period, period_col),
        round_half_even("avg_percent_complete", 2).alias("avg_percent_complete"),
        F.coalesce("defects_total", F.lit(0)).cast("long").alias("defects_total"),
        "production_count",
    )


def align_kpis(order_side: DataFrame, production_side: DataFrame, keys=("site", "year_month")) -> DataFrame:
    """Both KPI sides on one row per key found on either side; the missing side reads 0."""
    fill = {**ORDER_FILL, **PRODUCTION_FILL}
    aligned = align_facts(order_side, production_side, keys, fill)
    return aligned.select(*keys, *fill.keys())


def aligned_kpis(orders: DataFrame, production: DataFrame, period: str = "month", period_col: str = "year_month",
                 keys=("site",)) -> DataFrame:
    """Order and production KPIs of the raw rows aligned per keys and period.

    The two aggregates are joined on the integer period key they are partitioned by, so the
    full outer join needs no further shuffle; labels and rounding follow on the joined rows.
    """
    group = list(keys) + (["_pkey"] if period is not None else [])
    joined = _order_agg(orders, period, keys).join(_production_agg(production, period, keys), group, "full")
    return joined.select(
        *keys, *_label(period, period_col), *_order_columns(),
        round_half_even(F.coalesce("avg_percent_complete", F.lit(0.0)), 2).alias("avg_percent_complete"),
        F.coalesce("defects_total", F.lit(0)).cast("long").alias("defects_total"),
        F.coalesce("production_count", F.lit(0)).alias("production_count"),
    )


def finish_kpis(aligned: DataFrame, at=None, with_date: bool = True, with_stamp: bool = True) -> DataFrame:
    """Add the completion rate (3 places, 0 without orders), month start and run stamp."""
    cols = [
        F.col(c) for c in aligned.columns
    ] + [round_half_even(safe_ratio("completed_count", "orders_count"), 3).alias("completion_rate")]
    if with_date:
        cols.append(month_start("year_month").alias("year_month_date"))
    if with_stamp:
        cols.append(run_stamp(at).alias("generated_at"))
    return aligned.select(*cols)


def kpi_monthly(orders: DataFrame, production: DataFrame, at=None, with_date: bool = True,
                with_stamp: bool = True) -> DataFrame:
    """Monthly KPIs per site from orders and production lots (the first twelve columns)."""
    return finish_kpis(aligned_kpis(orders, production), at=at, with_date=with_date, with_stamp=with_stamp)


# What the monthly KPIs are derived from; the sums of two sets of rows add up to those of both.
SUM_COLUMNS = ["orders_count", "completed_count", "lead_sum", "lead_n", "cost_sum", "pct_sum", "pct_n",
               "defects_total", "production_count"]


def additive_sums(orders: DataFrame, production: DataFrame, **more_keys) -> DataFrame:
    """Additive sums behind the monthly KPIs, per site, month and ``more_keys``.

    These are named expressions over columns that both tables have.
    """
    keys = ["site", *more_keys]
    orders, production = (drop_null_keys(df.withColumns(more_keys) if more_keys else df, keys) for df in (orders, production))
    o = orders.withColumns({
        "created_ts": as_timestamp(orders, "created_at", strict=True),
        "completed_ts": as_timestamp(orders, "completed_at", strict=False),
    }).withColumn("lead_days", whole_days("created_ts", "completed_ts"))
    o = o.groupBy(*keys, period_key("created_ts", "month").alias("_pkey")).agg(
        F.count("order_id").alias("orders_count"), F.count("completed_ts").alias("completed_count"),
        F.sum("lead_days").alias("lead_sum"), F.count("lead_days").alias("lead_n"),
        F.sum(money("cost")).alias("cost_sum"))
    p = production.withColumn("start_ts", as_timestamp(production, "start_date", strict=True))
    p = p.groupBy(*keys, period_key("start_ts", "month").alias("_pkey")).agg(
        F.sum("percent_complete").alias("pct_sum"), F.count("percent_complete").alias("pct_n"),
        F.sum("defects").alias("defects_total"), F.count("prod_id").alias("production_count"))
    label = period_key_label("_pkey", "month").alias("year_month")
    return o.join(p, [*keys, "_pkey"], "full").select(*keys, label, *SUM_COLUMNS)


def finish_sums(sums: DataFrame, *more: str) -> DataFrame:
    """The monthly KPI table (first eleven columns) from the additive sums per site and month, and columns ``more``."""
    def mean(total, n):
        return round_half_even(safe_ratio(total, n), 2)

    def whole(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return sums.select(
        "site", "year_month", whole("orders_count"), whole("completed_count"),
        mean("lead_sum", "lead_n").alias("avg_lead_days"),
        F.coalesce(from_money("cost_sum"), F.lit(0.0)).alias("cost_total"),
        mean("pct_sum", "pct_n").alias("avg_percent_complete"),
        whole("defects_total"), whole("production_count"),
        round_half_even(safe_ratio("completed_count", "orders_count"), 3).alias("completion_rate"),
        month_start("year_month").alias("year_month_date"), *more,
    )


def staff_headcount(staff: DataFrame) -> DataFrame:
    """Staff rows per exact site text; rows without a site are left out."""
    return group_size(drop_null_keys(staff.select("site"), ["site"]), ["site"], "employee_count")


def supplier_total(suppliers: DataFrame) -> DataFrame:
    """Number of supplier rows (not distinct suppliers) as a one-row table."""
    return table_size(suppliers, "supplier_count")


def enrich_kpis(kpis: DataFrame, staff: DataFrame = None, suppliers: DataFrame = None) -> DataFrame:
    """Add employee_count (staff rows of the exact site, else 0) and supplier_count.

    An absent staff source, or one without a ``site`` column, gives 0 on every row; so does an
    absent supplier source. Empty sources give 0 through the joins themselves.
    """
    if staff is not None and "site" in staff.columns:
        kpis = enrich_lookup(kpis, staff_headcount(staff), "site", {"employee_count": 0})
    else:
        kpis = default_column(kpis, "employee_count", 0)
    if suppliers is not None:
        kpis = attach_scalar(kpis, supplier_total(suppliers), "supplier_count")
    else:
        kpis = default_column(kpis, "supplier_count", 0)
    return kpis


def kpi_enriched(orders: DataFrame, production: DataFrame, staff: DataFrame = None,
                 suppliers: DataFrame = None, at=None) -> DataFrame:
    """The flagship report table: monthly KPIs with staff headcount and supplier total."""
    return enrich_kpis(kpi_monthly(orders, production, at=at), staff, suppliers)
