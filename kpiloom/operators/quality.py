"""Data-quality rules on the raw order and lot rows.

The rules look at the raw text, before any parsing, and never remove rows or stop a job: they
count violations. All order rules are evaluated in one pass over the orders: the rows are
partially aggregated per ``order_id`` (which the duplicate rule needs anyway), so the only
shuffle carries one small row per distinct id and map task, and a heavily repeated id is
collapsed on the map side.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.dates import month_label, parse_time_lenient
from kpiloom.functions.numeric import exact_sum
from kpiloom.operators.relational import attach_scalar, table_size

# The five rules of the quality report: number, checked table and the report message text.
RULE_MESSAGES = {
    1: "Nulls in orders.order_id",
    2: "Nulls in orders.created_at",
    3: "Duplicated order_id in orders",
    4: "Negative cost values found",
    5: "percent_complete out of range 0-100",
}

ORDER_RULES = (1, 2, 3, 4)
PRODUCTION_RULES = (5,)


def null_order_id(orders: DataFrame):
    """Rule 1: the order number is missing."""
    return F.col("order_id").isNull()


def null_created_at(orders: DataFrame):
    """Rule 2: the raw creation date is null (empty or malformed text passes)."""
    return F.col("created_at").isNull()


def negative_cost():
    """Rule 4: cost below zero (zero, null and NaN pass)."""
    return F.coalesce(F.col("cost") < 0, F.lit(False))


def percent_out_of_range(lo: int = 0, hi: int = 100):
    """Rule 5: percent complete outside ``lo..hi`` (the bounds and null pass)."""
    return F.coalesce(~F.col("percent_complete").between(lo, hi), F.lit(False))


def order_rule_counts(orders: DataFrame) -> DataFrame:
    """One row with the violation counts of rules 1-4 (columns ``r1``..``r4``).

    Duplicates are rows minus distinct ids, a null id counting as one value: k rows sharing an
    id add k-1, and k null ids add k-1.
    """
    per_id = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("created_at").isNull()).alias("n_null_created"),
        F.count_if(negative_cost()).alias("n_negative"),
    )
    return per_id.agg(
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("r1"),
        F.coalesce(F.sum("n_null_created"), F.lit(0)).cast("long").alias("r2"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("r3"),
        F.coalesce(F.sum("n_negative"), F.lit(0)).cast("long").alias("r4"),
    )


def production_rule_counts(production: DataFrame) -> DataFrame:
    """One row with the violation count of rule 5 (column ``r5``)."""
    return production.agg(F.count_if(percent_out_of_range()).cast("long").alias("r5"))


def _rule_rows(counts: DataFrame, rules, table_name: str, *keys: str) -> DataFrame:
    entries = [
        F.struct(
            F.lit(n).cast("long").alias("rule_no"),
            F.lit(table_name).alias("table_name"),
            F.lit(RULE_MESSAGES[n]).alias("message"),
            F.col(f"r{n}").alias("violations"),
        )
        for n in rules
    ]
    return counts.select(*keys, F.inline(F.array(*entries)))


def dq_report(orders: DataFrame, production: DataFrame, orders_name: str = "site_orders",
              production_name: str = "production_lots") -> DataFrame:
    """The five-rule quality report: ``rule_no, table_name, message, violations, failed``."""
    report = _rule_rows(order_rule_counts(orders), ORDER_RULES, orders_name).unionByName(
        _rule_rows(production_rule_counts(production), PRODUCTION_RULES, production_name)
    )
    return report.withColumn("failed", F.col("violations") > 0)


def single_rule(df: DataFrame, rule_no: int) -> DataFrame:
    """One rule alone as one row ``violations, failed``, reading only the columns it needs."""
    if rule_no == 1:
        counts = df.agg(F.count_if(F.col("order_id").isNull()).alias("violations"))
    elif rule_no == 2:
        counts = df.agg(F.count_if(F.col("created_at").isNull()).alias("violations"))
    elif rule_no == 3:
        per_id = df.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        counts = per_id.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
    elif rule_no == 4:
        counts = df.agg(F.count_if(negative_cost()).alias("violations"))
    elif rule_no == 5:
        counts = df.agg(F.count_if(percent_out_of_range()).alias("violations"))
    else:
        raise ValueError(f"unknown rule {rule_no}")
    return counts.select(F.col("violations").cast("long"), (F.col("violations") > 0).alias("failed"))


def violating_rows(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Every raw row that breaks a rule, once per (row, rule), for review or quarantine.

    Rules 1, 2 and 4 are row predicates, evaluated in one pass. Rule 3 names every row whose
    id value (null included) occurs two or more times: ids are counted with a partial
    aggregate, only repeated ids are kept, and the rows are matched back with a join (adaptive
    execution splits a hot id's partition if one id dominates). Rows without an id need only
    their number and take no part in the join.
    """
    row_rules = F.filter(
        F.array(
            F.when(F.col("order_id").isNull(), F.lit(1).cast("long")),
            F.when(F.col("created_at").isNull(), F.lit(2).cast("long")),
            F.when(negative_cost(), F.lit(4).cast("long")),
        ),
        lambda x: x.isNotNull(),
    )
    base = orders.select("order_id", "site", "extracted_at", "created_at", "cost")
    by_rule = base.select(
        F.lit("site_orders").alias("table_name"),
        F.explode(row_rules).alias("rule_no"),
        F.col("order_id").alias("record_id"),
        "site",
        "extracted_at",
    )
    repeated_ids = (
        orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2).select("order_id")
    )
    without_id = base.where(F.col("order_id").isNull())
    several = attach_scalar(without_id, table_size(without_id, "_rows"), "_rows").where(F.col("_rows") >= 2)
    dup_rows = base.join(repeated_ids, "order_id").unionByName(several.drop("_rows")).select(
        F.lit("site_orders").alias("table_name"),
        F.lit(3).cast("long").alias("rule_no"),
        F.col("order_id").alias("record_id"),
        "site",
        "extracted_at",
    )
    lots = production.where(percent_out_of_range()).select(
        F.lit("production_lots").alias("table_name"),
        F.lit(5).cast("long").alias("rule_no"),
        F.col("prod_id").alias("record_id"),
        "site",
        "extracted_at",
    )
    return reduce(DataFrame.unionByName, [by_rule, dup_rows, lots])


# Reasons an order row is quarantined by the validation step.
REASON_NULL_ID = "order_id is null"
REASON_MISSING_CREATED = "created_at is missing"
REASON_BAD_CREATED = "created_at is not a date"
REASON_NEGATIVE_COST = "cost is negative"


def validate_orders(orders: DataFrame) -> DataFrame:
    """Order rows with a ``reasons`` array (empty when the row is accepted).

    A row is rejected when its id is null, its creation date is null, blank or not an ISO
    date, or its cost is negative. NaN cost is kept, as null. Repeated ids and unparseable
    completion dates are not reasons.
    """
    created = F.col("created_at")
    blank = created.isNull() | (F.trim(created) == "")
    reasons = F.filter(
        F.array(
            F.when(F.col("order_id").isNull(), F.lit(REASON_NULL_ID)),
            F.when(blank, F.lit(REASON_MISSING_CREATED)),
            F.when(~blank & parse_time_lenient(created).isNull(), F.lit(REASON_BAD_CREATED)),
            F.when(negative_cost(), F.lit(REASON_NEGATIVE_COST)),
        ),
        lambda x: x.isNotNull(),
    )
    return orders.withColumn("cost", F.nanvl("cost", F.lit(None).cast("double"))).withColumn("reasons", reasons)


def split_validated(orders: DataFrame):
    """``(accepted, quarantined)``: accepted rows as input; quarantined rows with reasons."""
    checked = validate_orders(orders)
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return accepted, quarantined


def rows_without_site(orders: DataFrame, production: DataFrame, staff: DataFrame) -> DataFrame:
    """Rows each table loses from the KPIs because their site is null (blank text is kept)."""
    o = orders.where(F.col("site").isNull()).agg(
        F.count(F.lit(1)).alias("dropped_rows"), F.coalesce(exact_sum("cost"), F.lit(0.0)).alias("dropped_cost"))
    p = production.where(F.col("site").isNull()).agg(F.count(F.lit(1)).alias("dropped_rows"))
    s = staff.where(F.col("site").isNull()).agg(F.count(F.lit(1)).alias("dropped_rows"))
    none = F.lit(None).cast("double")
    return reduce(DataFrame.unionByName, [
        o.select(F.lit("site_orders").alias("table_name"), "dropped_rows", "dropped_cost"),
        p.select(F.lit("production_lots").alias("table_name"), "dropped_rows", none.alias("dropped_cost")),
        s.select(F.lit("staff_roster").alias("table_name"), "dropped_rows", none.alias("dropped_cost")),
    ])


def unparseable_completion_dates(orders: DataFrame) -> DataFrame:
    """Distinct completion texts that are not ISO dates (so the order counts as open)."""
    bad = orders.where(F.col("completed_at").isNotNull() & parse_time_lenient("completed_at").isNull())
    return bad.groupBy(F.col("completed_at").alias("completed_text")).agg(F.count(F.lit(1)).alias("rows"))


def repeated_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Total rows, distinct rows over all columns (null = null, NaN = NaN) and the repeats.

    Rows are grouped on all columns; identical rows collapse on the map side before the
    shuffle, so a table full of copies shuffles little.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def extract_summary(tables: dict) -> DataFrame:
    """Per table read: its row count and the rows whose first column is null."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(df.columns[0]).isNull()).cast("long").alias("null_first_column"),
        ).select(F.lit(name).alias("table_name"), "row_count", "null_first_column")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dq_report_by_site(orders: DataFrame, production: DataFrame) -> DataFrame:
    """The five rules counted per site (null site as its own group), to locate dirty extracts.

    Rule 3 counts, within each site, rows minus distinct order ids (null counting as one
    value). Orders are partially aggregated per (site, order_id) first, so the only shuffle
    of the order side carries one small row per distinct id and site.
    """
    per_id = orders.groupBy("site", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("created_at").isNull()).alias("n_null_created"),
        F.count_if(negative_cost()).alias("n_negative"),
    )
    o = per_id.groupBy("site").agg(
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("r1"),
        F.sum("n_null_created").cast("long").alias("r2"),
        F.sum(F.col("n") - 1).cast("long").alias("r3"),
        F.sum("n_negative").cast("long").alias("r4"),
    )
    p = production.groupBy("site").agg(F.count_if(percent_out_of_range()).cast("long").alias("r5"))
    rows = _rule_rows(o, ORDER_RULES, "site_orders", "site").unionByName(
        _rule_rows(p, PRODUCTION_RULES, "production_lots", "site"))
    return rows.where(F.col("violations") > 0)


def dq_report_trend(orders: DataFrame, production: DataFrame) -> DataFrame:
    """The five rules per extraction month, with the rows checked and the share that breaks the rule.

    A repeated order counts in the month in which it arrives. That takes the first month of each
    order number, found in a pass that reads and shuffles the numbers and months alone; the other rules
    need only one sum per month.
    """
    month = month_label("extracted_at").alias("extracted_month")
    o = orders.select(month, "order_id", "created_at", "cost").groupBy("extracted_month").agg(
        F.count("*").alias("rows_checked"), F.count_if(F.col("order_id").isNull()).alias("r1"),
        F.count_if(F.col("created_at").isNull()).alias("r2"), F.count_if(negative_cost()).alias("r4"))
    first = orders.select(month, "order_id").groupBy("order_id").agg(F.min("extracted_month").alias("extracted_month"))
    new = first.groupBy("extracted_month").agg(F.count("*").alias("new_ids"))
    o = o.join(new, "extracted_month", "left").withColumn("r3", F.expr("rows_checked - coalesce(new_ids, 0)"))
    p = production.select(month, "percent_complete").groupBy("extracted_month").agg(
        F.count("*").alias("rows_checked"), F.count_if(percent_out_of_range()).alias("r5"))
    keys = ("extracted_month", "rows_checked")
    rows = _rule_rows(o, ORDER_RULES, "site_orders", *keys).unionByName(_rule_rows(p, PRODUCTION_RULES, "production_lots", *keys))
    return rows.select("extracted_month", "rule_no", "table_name", "message", "rows_checked", "violations",
                       F.expr("violations / rows_checked").alias("violation_rate"))
