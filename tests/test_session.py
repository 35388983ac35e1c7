"""Intermediate tables: what their making leaves behind."""

import time

from pyspark.sql import functions as F

from kpiloom.llm.rows import stored
from kpiloom.session import stored_frame


def _shuffle_files(spark) -> set:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    for store in (stored, stored_frame):
        store(spark.range(1000).repartition(3, F.col("id") % 7))
    until = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
