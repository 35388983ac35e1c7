"""Column profiles: nulls, blanks, distinct values and ranges of every column of a set of tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        return "time"
    return "other"


def _exact_text(name: str, dtype: T.DataType):
    """A value as text from which it can be read back; NaN is null, and both zeros are one value."""
    column = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        column = F.nanvl(column.cast("double"), F.lit(None)) + F.lit(0.0)
    return column.cast("string")


def column_profile(tables: dict) -> DataFrame:
    """Profile every column of ``tables``, a dict of DataFrames by table name.

    Each table is scanned once. Its rows turn into pairs of column and value, which are counted before
    they are shuffled; so frequent values cost nothing, distinct counts are exact, and all the rest
    is worked out once per distinct value. Columns of empty tables have a row, too.
    """
    names = [(table, f.name, _kind(f.dataType)) for table, df in tables.items() for f in df.schema.fields]
    spark = next(iter(tables.values())).sparkSession
    # a pair of weight 0 for each column stands in where there are no rows
    pairs = [spark.range(len(names)).select(F.col("id").cast("int").alias("c"), F.lit(None).cast("string").alias("v"), F.lit(0).cast("long").alias("n"))]
    first = 0
    for df in tables.values():
        entries = [F.struct(F.lit(first + k).alias("c"), _exact_text(f.name, f.dataType).alias("v")) for k, f in enumerate(df.schema.fields)]
        pairs.append(df.select(F.inline(F.array(*entries))).withColumn("n", F.lit(1).cast("long")))
        first += len(entries)
    values = reduce(DataFrame.unionByName, pairs).groupBy("c", "v").agg(F.sum("n").alias("n"))

    labels = F.array(*[F.struct(*[F.lit(x).alias(label) for x, label in zip(name, ("table_name", "column_name", "kind"))]) for name in names])
    values = values.withColumn("column", labels[F.col("c")]).select("column.*", "v", "n")
    text, number, time = (F.when(F.col("kind") == kind, F.col("v")) for kind in ("text", "number", "time"))
    blanks = F.sum(F.when(F.col("kind") == "text", F.when(F.col("v").rlike(r"(?U)^\s*$"), F.col("n")).otherwise(0)))
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"),
        blanks.alias("blanks"),
        F.min(F.length(text)).cast("long").alias("min_length"), F.max(F.length(text)).cast("long").alias("max_length"),
        F.min(number.cast("double")).alias("min_number"), F.max(number.cast("double")).alias("max_number"),
        F.min(time.cast("timestamp_ntz")).alias("first_time"), F.max(time.cast("timestamp_ntz")).alias("last_time"))
