"""Site coverage and site-name hygiene: staff gaps, spellings and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import run_stamp
from kpiloom.functions.numeric import exact_sum, from_money, money
from kpiloom.functions.sites import canonical_site_map, with_canonical_site
from kpiloom.operators import kpi
from kpiloom.operators.relational import attach_scalar, enrich_lookup
from kpiloom.schemas import KPI_COLUMNS


def _kpi_keys(orders: DataFrame, production: DataFrame) -> DataFrame:
    o = kpi.derive_order_rows(orders).select("site", "year_month")
    p = kpi.derive_production_rows(production).select("site", "year_month")
    return o.unionByName(p).where(F.col("site").isNotNull()).select("site", "year_month").distinct()


def _fact_sites(orders: DataFrame, production: DataFrame) -> DataFrame:
    return orders.select("site").unionByName(production.select("site")).where(
        F.col("site").isNotNull()).distinct()


def sites_without_staff(orders: DataFrame, production: DataFrame, staff: DataFrame) -> DataFrame:
    """Sites with orders or lots but no staff row of exactly that text, with their KPI rows."""
    rows_per_site = _kpi_keys(orders, production).groupBy("site").agg(F.count(F.lit(1)).alias("kpi_rows"))
    staff_sites = staff.select("site").where(F.col("site").isNotNull()).distinct()
    return rows_per_site.join(staff_sites, "site", "left_anti")


def staff_only_sites(orders: DataFrame, production: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff sites that have no order or lot row, with their staff row count."""
    heads = kpi.staff_headcount(staff)
    return heads.join(_fact_sites(orders, production), "site", "left_anti")


def staff_duplicate_ids(staff: DataFrame) -> DataFrame:
    """Staff numbers on two or more rows: rows, distinct (name, site) pairs and sites."""
    return (
        staff.where(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(
            F.count(F.lit(1)).alias("rows_with_id"),
            F.count_distinct(F.struct("name", "site")).alias("distinct_rows"),
            F.count_distinct("site").alias("sites"),
        )
        .where(F.col("rows_with_id") >= 2)
    )


def site_name_variants(tables: dict, canonical: DataFrame) -> DataFrame:
    """Site values of each table that are not a canonical name, with the canonical match.

    ``tables`` maps a table name to a DataFrame with a ``site`` column. Counting happens per
    distinct value first; only those few values go through the match-key function.
    """
    exact = canonical.select(F.col("site").alias("raw_site")).distinct()
    out = None
    for name, df in tables.items():
        counts = df.where(F.col("site").isNotNull()).groupBy(F.col("site").alias("raw_site")).agg(
            F.count(F.lit(1)).alias("rows"))
        counts = counts.join(exact, "raw_site", "left_anti")
        mapped = counts.join(canonical_site_map(counts, canonical, "raw_site"), "raw_site", "left")
        part = mapped.select(F.lit(name).alias("source_table"), "raw_site", "canonical_site", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def kpi_enriched_normalized_sites(orders, production, staff, suppliers, canonical, at=None) -> DataFrame:
    """The enriched KPI table after mapping every site spelling onto its canonical name.

    The rows are summed up by raw spelling and month first, so only these few sums are mapped
    and summed again; each fact table is read once, and none of its rows is shuffled.
    """
    sums = with_canonical_site(kpi.additive_sums(orders, production), canonical).groupBy("site", "year_month").agg(
        *[F.sum(c).alias(c) for c in kpi.SUM_COLUMNS])
    heads = with_canonical_site(kpi.staff_headcount(staff), canonical).groupBy("site").agg(
        F.sum("employee_count").alias("employee_count"))
    table = kpi.finish_sums(sums).withColumn("generated_at", run_stamp(at))
    table = enrich_lookup(table, heads, "site", {"employee_count": 0})
    return attach_scalar(table, kpi.supplier_total(suppliers), "supplier_count").select(*KPI_COLUMNS)


def kpi_reconciliation(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Per site: raw totals beside the sums of the monthly KPI rows, and whether they agree.

    Monthly cost totals are exact cent values, so they are summed back as decimals and
    compare exactly with the raw decimal sum.
    """
    raw_o = orders.where(F.col("site").isNotNull()).groupBy("site").agg(
        F.count("order_id").alias("raw_orders"), F.coalesce(exact_sum("cost"), F.lit(0.0)).alias("raw_cost"))
    raw_p = production.where(F.col("site").isNotNull()).groupBy("site").agg(
        F.count("prod_id").alias("raw_lots"), F.coalesce(F.sum("defects"), F.lit(0)).cast("long").alias("raw_defects"))
    monthly = kpi.kpi_monthly(orders, production, with_date=False, with_stamp=False)
    sums = monthly.groupBy("site").agg(
        F.sum("orders_count").alias("kpi_orders"),
        from_money(F.sum(money("cost_total"))).alias("kpi_cost"),
        F.sum("production_count").alias("kpi_lots"),
        F.sum("defects_total").alias("kpi_defects"),
    )
    raw = raw_o.join(raw_p, "site", "full").fillna(0, subset=["raw_orders", "raw_cost", "raw_lots", "raw_defects"])
    out = raw.join(sums, "site", "full").fillna(0, subset=["kpi_orders", "kpi_cost", "kpi_lots", "kpi_defects",
                                                          "raw_orders", "raw_cost", "raw_lots", "raw_defects"])
    balanced = ((F.col("raw_orders") == F.col("kpi_orders")) & (F.col("raw_cost") == F.col("kpi_cost"))
                & (F.col("raw_lots") == F.col("kpi_lots")) & (F.col("raw_defects") == F.col("kpi_defects")))
    return out.select("site", "raw_orders", "kpi_orders", "raw_cost", "kpi_cost", "raw_lots", "kpi_lots",
                      "raw_defects", "kpi_defects", balanced.alias("balanced"))
