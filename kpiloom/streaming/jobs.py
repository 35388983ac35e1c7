"""Structured Streaming versions of the KPI and quality jobs.

Rows arrive as streams of order and lot rows in extraction order. Spark records progress in the
query's checkpoint folder, where the running totals are kept as tables, too. So a restarted query
resumes from the last committed micro-batch without counting rows twice, and a micro-batch costs
what its rows cost, however many shuffle partitions the session has. Results are written with
``foreachBatch`` in a replayable way: each micro-batch replaces the result folder with the full
current table (the KPI tables have one row per site and month, so the complete result is small),
which makes a replayed batch harmless. Steps of a batch that don't need each other run side by side.
"""

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.dates import month_end, parse_time_lenient
from kpiloom.functions.numeric import from_money, money, round_half_even
from kpiloom.operators import history, kpi, quality
from kpiloom.sinks.running_totals import add_batch, add_new_keys
from kpiloom.sinks.state_table import merge_batch
from kpiloom.sources.tables import read_existing

# Measures of the monthly KPIs that can be kept as running state (all additive or countable).
def _order_state_measures(cond=None):
    def only(c):
        return F.when(cond, c) if cond is not None else c

    return [
        F.count(only(F.col("order_id"))).alias("orders_count"),
        F.count(only(F.col("completed_ts"))).alias("completed_count"),
        F.sum(only(F.col("lead_days"))).alias("lead_sum"),
        F.count(only(F.col("lead_days"))).alias("lead_n"),
        F.sum(only(money("cost"))).alias("cost_sum"),
    ]


def _stream_rows(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Order and lot rows as one stream with a common layout, for a single aggregation."""
    o = kpi.derive_order_rows(orders).where(F.col("site").isNotNull()).select(
        "site", "year_month", "order_id", "completed_ts", "lead_days", "cost",
        F.lit(None).cast("long").alias("prod_id"), F.lit(None).cast("long").alias("percent_complete"),
        F.lit(None).cast("long").alias("defects"))
    p = kpi.derive_production_rows(production).where(F.col("site").isNotNull()).select(
        "site", "year_month", F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("timestamp_ntz").alias("completed_ts"), F.lit(None).cast("long").alias("lead_days"),
        F.lit(None).cast("double").alias("cost"), "prod_id", "percent_complete", "defects")
    return o.unionByName(p)


def _kpi_sums(rows: DataFrame) -> DataFrame:
    """Sums behind the monthly KPIs per site and month, over rows of both tables (one aggregation)."""
    return rows.groupBy("site", "year_month").agg(
        *_order_state_measures(),
        F.sum("percent_complete").alias("pct_sum"),
        F.count("percent_complete").alias("pct_n"),
        F.sum("defects").alias("defects_total"),
        F.count("prod_id").alias("production_count"),
    )


def start_kpi_stream(orders: DataFrame, production: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = False):
    """Start the continuous monthly KPI query; the current table is kept at ``out_path``.

    Late rows are included however late: the running state never drops a month.
    """
    def write(batch: DataFrame, batch_id: int):
        totals = add_batch(_kpi_sums(batch), ["site", "year_month"], os.path.join(checkpoint, "totals"), batch_id)
        kpi.finish_sums(totals).write.mode("overwrite").parquet(out_path)

    return _start(_stream_rows(orders, production), write, checkpoint, available_now)


def order_sums_with_cutoff(orders: DataFrame, close_days: int = 120) -> DataFrame:
    """Sums behind the order KPIs where each creation month closes ``close_days`` after its end.

    A row is accepted when its creation date parses and it was extracted no later than the
    month's closing time; later rows are counted as dropped. ``max_extracted`` tracks how far
    extraction time has advanced, which decides which months are closed.
    """
    # one malformed date must not stop the stream for good
    readable = F.col("created_at").isNull() | (F.col("created_at") == "") | parse_time_lenient("created_at").isNotNull()
    rows = kpi.derive_order_rows(orders.where(readable)).where(F.col("site").isNotNull())
    rows = rows.withColumn("close_at", month_end("year_month") + F.expr(f"INTERVAL {int(close_days)} DAYS"))
    accepted = F.col("created_ts").isNotNull() & (F.col("extracted_at") <= F.col("close_at"))
    late = F.col("created_ts").isNotNull() & (F.col("extracted_at") > F.col("close_at"))
    return rows.groupBy("site", "year_month").agg(
        *_order_state_measures(accepted),
        F.count_if(accepted).alias("accepted_rows"),
        F.count_if(late).alias("dropped_late_rows"),
        F.max("close_at").alias("close_at"),
        F.max("extracted_at").alias("max_extracted"),
    )


def finish_order_kpis(state: DataFrame) -> DataFrame:
    """order_kpis columns from the running order state."""
    mean_lead = F.try_divide(F.col("lead_sum").cast("double"), F.col("lead_n").cast("double"))
    return state.select(
        "site", "year_month", "orders_count", "completed_count",
        round_half_even(F.coalesce(mean_lead, F.lit(0.0)), 2).alias("avg_lead_days"),
        F.coalesce(from_money("cost_sum"), F.lit(0.0)).alias("cost_total"))


def _start(rows: DataFrame, write, checkpoint: str, available_now: bool):
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _side_by_side(spark: SparkSession, *steps) -> list:
    """Results of ``steps``, run at once: small writes leave most of a cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # a thread of its own for each step, so that stopping the query stops its jobs, too
        return [future.result() for future in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def start_order_kpis_cutoff_stream(orders: DataFrame, out_dir: str, checkpoint: str, close_days: int = 120,
                                   available_now: bool = False):
    """Start the order KPI query with month closing; writes three outputs under ``out_dir``.

    * ``kpis``: current order KPIs of every month with an accepted row;
    * ``dropped_late``: per site and month, rows dropped for arriving after the month closed;
    * ``closed``: months emitted once closed (closing time passed by the extraction clock),
      each written once with its final figures.
    """
    kpis_path, dropped_path, closed_path = (os.path.join(out_dir, n) for n in ("kpis", "dropped_late", "closed"))

    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        totals = add_batch(order_sums_with_cutoff(batch, close_days), ["site", "year_month"],
                           os.path.join(checkpoint, "totals"), batch_id)

        def write_kpis():
            finish_order_kpis(totals.where(F.col("accepted_rows") > 0)).write.mode("overwrite").parquet(kpis_path)

        def write_dropped():
            totals.where(F.col("dropped_late_rows") > 0).select("site", "year_month", "dropped_late_rows") \
                .write.mode("overwrite").parquet(dropped_path)

        def add_closed():
            clock = totals.agg(F.max("max_extracted")).first()[0]
            if clock is None:
                return
            closed = totals.where((F.col("accepted_rows") > 0) & (F.col("close_at") < F.lit(clock)))
            closed = finish_order_kpis(closed).withColumn("closed_in_batch", F.lit(batch_id).cast("long"))
            seen = read_existing(spark, closed_path, closed.schema)
            if seen is not None:
                closed = closed.join(seen, ["site", "year_month"], "left_anti")
            closed.write.mode("append").parquet(closed_path)

        _side_by_side(spark, write_kpis, write_dropped, add_closed)

    return _start(orders, write, checkpoint, available_now)


def _quality_rows(orders: DataFrame, production: DataFrame) -> DataFrame:
    """Order and lot rows as one stream: the order's id, and 1 for each rule that the row breaks by itself."""
    none = F.lit(0).cast("long")
    o = orders.select(
        "order_id", F.lit(1).cast("long").alias("rows"), F.col("order_id").isNull().cast("long").alias("r1"),
        F.col("created_at").isNull().cast("long").alias("r2"), quality.negative_cost().cast("long").alias("r4"), none.alias("r5"))
    p = production.select(
        F.lit(None).cast("long").alias("order_id"), none.alias("rows"), none.alias("r1"), none.alias("r2"),
        none.alias("r4"), quality.percent_out_of_range().cast("long").alias("r5"))
    return o.unionByName(p)


def finish_quality_counts(counts: DataFrame) -> DataFrame:
    """The five-row quality report from the running counts.

    Rule 3 counts rows whose id was seen before: all rows minus first sightings, null being an id, too.
    """
    c = counts.select(*[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in ("rows", "r1", "r2", "r4", "r5")], "distinct_ids")
    c = c.withColumn("r3", F.col("rows") - F.col("distinct_ids") - (F.col("r1") > 0).cast("long"))
    o = quality._rule_rows(c, quality.ORDER_RULES, "site_orders")
    p = quality._rule_rows(c, quality.PRODUCTION_RULES, "production_lots")
    return o.unionByName(p).withColumn("failed", F.col("violations") > 0)


def start_quality_stream(orders: DataFrame, production: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = False):
    """Start the running quality-count query; the current report is kept at ``out_path``.

    Every order id seen so far is kept in a table of the checkpoint folder, across restarts.
    """
    def write(batch: DataFrame, batch_id: int):
        sums = batch.agg(*[F.sum(c).alias(c) for c in ("rows", "r1", "r2", "r4", "r5")])
        totals, seen = _side_by_side(
            batch.sparkSession,
            lambda: add_batch(sums, [], os.path.join(checkpoint, "totals"), batch_id),
            lambda: add_new_keys(batch.select("order_id"), os.path.join(checkpoint, "seen_orders"), batch_id))
        counts = totals.crossJoin(seen.agg(F.count(F.lit(1)).alias("distinct_ids")))
        finish_quality_counts(counts).write.mode("overwrite").parquet(out_path)

    return _start(_quality_rows(orders, production), write, checkpoint, available_now)


def start_orders_upsert_stream(orders: DataFrame, table_path: str, checkpoint: str, available_now: bool = False):
    """Keep a current-state order table at ``table_path`` by merging every micro-batch.

    The latest extraction of an order wins. Replaying a batch after a restart leaves the table
    unchanged; ``read_state_table`` returns its rows.
    """
    def write(batch: DataFrame, batch_id: int):
        merge_batch(batch.select(*history.ORDER_COLUMNS), table_path)

    return _start(orders.where(F.col("order_id").isNotNull()), write, checkpoint, available_now)
