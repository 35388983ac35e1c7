"""Small relational building blocks shared by the KPI jobs.

All of them are lazy DataFrame -> DataFrame functions; none triggers a Spark action.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.session import checkpoint_frame


def fill_missing(df: DataFrame, cols, value=0) -> DataFrame:
    """Replace nulls in ``cols`` with ``value`` (a dict maps column -> value)."""
    if isinstance(cols, dict):
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in cols.items()})
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    """Rows whose grouping keys are all present; a null site never forms a KPI group."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond)


def default_column(df: DataFrame, name: str, value=0, dtype: str = "long") -> DataFrame:
    """Add a constant column, for KPIs whose optional source is absent."""
    return df.withColumn(name, F.lit(value).cast(dtype))


def align_facts(left: DataFrame, right: DataFrame, keys, fill: dict) -> DataFrame:
    """Full outer equi-join of two aggregates on ``keys``; the missing side is filled.

    Both inputs are already aggregated to one row per key, so the join is one-to-one and
    small; the key columns come from whichever side has the row.
    """
    joined = left.join(right, list(keys), "full")
    return fill_missing(joined, fill)


def enrich_lookup(df: DataFrame, lookup: DataFrame, on, defaults: dict) -> DataFrame:
    """Left equi-join of a per-key lookup (many rows to one); unmatched keys get ``defaults``.

    The lookup is an aggregate (one row per key); adaptive execution turns this into a
    broadcast join when the lookup's measured size is small, and keeps a shuffle join beyond.
    """
    return fill_missing(df.join(lookup, on, "left"), defaults)


def attach_scalar(df: DataFrame, one_value: DataFrame, name: str, default=0, dtype: str = "long") -> DataFrame:
    """Repeat a one-row, one-column result on every row, as a scalar subquery."""
    scalar = one_value.select(F.first(F.col(one_value.columns[0])).cast(dtype)).scalar()
    return df.withColumn(name, F.coalesce(scalar, F.lit(default).cast(dtype)))


def group_size(df: DataFrame, keys, name: str) -> DataFrame:
    """Rows per key (every row counts, whatever its other columns hold)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def table_size(df: DataFrame, name: str) -> DataFrame:
    """Rows in the table as a one-row DataFrame (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def report_order(keys):
    """Ascending sort expressions with missing values last."""
    return [F.asc_nulls_last(k) for k in keys]


def sort_report(df: DataFrame, keys) -> DataFrame:
    """Sort ascending by ``keys`` (binary text order), missing values last."""
    return df.orderBy(*report_order(keys))


def preview(df: DataFrame, keys, n: int = 3, position: str = "position") -> DataFrame:
    """The first ``n`` rows in report order, with their position.

    Runs as a distributed top-n (each partition keeps its n smallest rows), so only
    ``n`` rows per partition ever reach the final merge.
    """
    top = df.orderBy(*report_order(keys)).limit(n)
    w = Window.orderBy(*report_order(keys))
    return top.withColumn(position, F.row_number().over(w).cast("long"))


def with_position(df: DataFrame, keys, position: str = "position") -> DataFrame:
    """Attach the 1-based position of each row in report order, without a single-task sort.

    The frame is range-partitioned and sorted by ``keys`` and checkpointed so partition
    contents are fixed; each partition's row count gives its offset (one small row per
    partition), and a row's position is its partition offset plus its index within it.
    """
    ordered = (
        df.orderBy(*report_order(keys))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ordered = checkpoint_frame(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = ordered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    out = out.withColumn(position, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long"))
    return out.drop("_part", "_rid", "_offset", "_first")
