"""Streaming queries over arrival files built in the test: final state equals the batch job."""

import os

from kpiloom.operators import kpi, quality
from kpiloom.schemas import PRODUCTION_LOTS, SITE_ORDERS
from kpiloom.sinks import running_totals
from kpiloom.sinks.state_table import read_state_table
from kpiloom.streaming import jobs
from test_dirty_fixture import LOTS, ORDERS, T0


def _arrivals(spark, rows, schema, path, pieces=3):
    for i in range(pieces):
        part = [r + (T0,) for j, r in enumerate(rows) if j % pieces == i]
        spark.createDataFrame(part, schema).write.mode("append").parquet(path)


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_kpi_and_quality_streams_equal_batch(spark, scratch):
    op, lp = os.path.join(scratch, "o"), os.path.join(scratch, "l")
    _arrivals(spark, ORDERS, SITE_ORDERS, op)
    _arrivals(spark, LOTS, PRODUCTION_LOTS, lp)
    out, dq = os.path.join(scratch, "kpis"), os.path.join(scratch, "dq")
    jobs.start_kpi_stream(_stream(spark, op, SITE_ORDERS), _stream(spark, lp, PRODUCTION_LOTS), out,
                          os.path.join(scratch, "c1"), available_now=True).awaitTermination()
    jobs.start_quality_stream(_stream(spark, op, SITE_ORDERS), _stream(spark, lp, PRODUCTION_LOTS), dq,
                              os.path.join(scratch, "c2"), available_now=True).awaitTermination()
    orders = spark.read.parquet(op)
    lots = spark.read.parquet(lp)
    expected = kpi.kpi_monthly(orders, lots, with_stamp=False)
    got = spark.read.parquet(out)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert sorted(spark.read.parquet(dq).collect()) == sorted(quality.dq_report(orders, lots).collect())


def test_a_batch_writes_few_files_however_many_partitions_a_shuffle_has(spark, scratch):
    op, lp = os.path.join(scratch, "o"), os.path.join(scratch, "l")
    _arrivals(spark, ORDERS, SITE_ORDERS, op, pieces=1)
    _arrivals(spark, LOTS, PRODUCTION_LOTS, lp, pieces=1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        orders, lots = _stream(spark, op, SITE_ORDERS), _stream(spark, lp, PRODUCTION_LOTS)
        queries = [
            jobs.start_kpi_stream(orders, lots, f"{scratch}/kpis", f"{scratch}/c0", available_now=True),
            jobs.start_quality_stream(orders, lots, f"{scratch}/dq", f"{scratch}/c1", available_now=True),
            jobs.start_order_kpis_cutoff_stream(orders, f"{scratch}/cutoff", f"{scratch}/c2", available_now=True)]
        for query in queries:
            query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for k in range(3):
        files = [name for _, _, names in os.walk(f"{scratch}/c{k}") for name in names if not name.startswith(".")]
        batches = [name for name in os.listdir(f"{scratch}/c{k}/commits") if not name.startswith(".")]
        assert len(files) < 20 * len(batches)


def test_totals_and_keys_count_a_repeated_batch_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(running_totals, "JOINED", 2)
    batches = [[1, 2, None], [2, 3], [], [3, 3, 4], [1, 5], [6], [6, 7], [8]]
    seen, total = set(), 0
    for number, ids in enumerate(batches):
        rows = spark.createDataFrame([(i,) for i in ids], "id long")
        seen |= set(ids) - {None}
        total += len(ids)
        for _ in range(2):
            sums = rows.groupBy().count()
            assert running_totals.add_batch(sums, [], f"{scratch}/totals", number).first()[0] == total
            keys = [r.id for r in running_totals.add_new_keys(rows, f"{scratch}/keys", number).collect()]
            assert sorted(keys) == sorted(seen)
