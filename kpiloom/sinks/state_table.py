"""A stored current-state table with one row per key, kept by merging extract batches.

A merge writes the latest row per key of its batch to a new folder, and then one small commit
file that names the folders of the table. Nothing is replaced in place: readers see the table
before or after a merge, and a merge that stops halfway leaves the table as it was. Which row
is the latest is a maximum, so merging a batch again changes nothing, and batches may be merged
one by one or together.

Reading puts the few folders together. Folders that a larger merge has taken over are no longer
named; the store's retention rules remove them. One writer at a time may merge into a table.
"""

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.history import latest_by_key
from kpiloom.sources.tables import read_existing

COMMIT_SCHEMA = "version long, merged_before timestamp_ntz, folders array<string>, sizes array<long>"
#: Folders of similar size that a merge joins into one; reading puts fewer than that together.
JOINED_FOLDERS = 8


def add_commit(spark: SparkSession, path: str, values: tuple, schema: str) -> None:
    """Add one row to the commits in folder ``path``; its single file appears whole or not at all."""
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(path)


def last_commit(spark: SparkSession, path: str, schema: str):
    """The commit with the greatest first column, or None before the first one."""
    commits = read_existing(spark, path, schema)
    return None if commits is None else commits.orderBy(F.desc(commits.columns[0])).first()


def merge_batch(batch: DataFrame, path: str, key: str = "order_id", order_col: str = "extracted_at",
                merged_before: _dt.datetime = None) -> None:
    """Merge ``batch`` into the table at ``path``, which the first merge creates.

    Once there are ``JOINED_FOLDERS`` folders of similar size, they are joined, so a row is rewritten
    a number of times that grows with the logarithm of the number of merges, and a small batch doesn't
    rewrite a large table. ``merged_before`` records up to which extraction time the table is complete.
    """
    spark = batch.sparkSession
    last = last_commit(spark, f"{path}/commits", COMMIT_SCHEMA)
    version, folders, sizes = (last.version + 1, last.folders, last.sizes) if last else (0, [], [])
    keep = len(folders)
    while keep > 0 and sizes[keep - 1] < 4 * max(1, sizes[-1]):
        keep -= 1
    if len(folders) - keep >= JOINED_FOLDERS - 1:
        batch = _rows(spark, path, folders[keep:]).unionByName(batch)
        folders, sizes = folders[:keep], sizes[:keep]
    folder = f"rows-{uuid.uuid4().hex}"
    latest_by_key(batch, key, order_col).write.parquet(f"{path}/{folder}")
    size = _rows(spark, path, [folder]).count()
    merged_before = merged_before or (last.merged_before if last else None)
    add_commit(spark, f"{path}/commits", (version, merged_before, [*folders, folder], [*sizes, size]), COMMIT_SCHEMA)


def _rows(spark: SparkSession, path: str, folders: list) -> DataFrame:
    return spark.read.parquet(*(f"{path}/{folder}" for folder in folders))


def read_state_table(spark: SparkSession, path: str, key: str = "order_id", order_col: str = "extracted_at") -> DataFrame:
    """The table as of its last merge, one row per key."""
    last = last_commit(spark, f"{path}/commits", COMMIT_SCHEMA)
    if last is None:
        raise ValueError(f"no batch has been merged into {path}")
    rows = _rows(spark, path, last.folders)
    if len(last.folders) == 1:
        return rows
    # a folder has a key once, so reducing rows before the shuffle would only cost a sort
    return latest_by_key(rows.repartition(key), key, order_col).select(*rows.columns)


def merge_pending_days(rows: DataFrame, path: str, until: _dt.date = None, key: str = "order_id",
                       order_col: str = "extracted_at") -> None:
    """Merge the extraction days that the table at ``path`` doesn't have yet, up to ``until`` inclusive.

    Several pending days are merged at once. A day is merged when its extract is complete; a
    call without a pending day changes nothing.
    """
    last = last_commit(rows.sparkSession, f"{path}/commits", COMMIT_SCHEMA)
    if last is not None and last.merged_before is not None:
        rows = rows.where(F.col(order_col) >= F.lit(last.merged_before).cast("timestamp_ntz"))
    if until is not None:
        end = _dt.datetime.combine(until, _dt.time()) + _dt.timedelta(days=1)
        rows = rows.where(F.col(order_col) < F.lit(end).cast("timestamp_ntz"))
    newest = rows.agg(F.max(order_col)).first()[0]
    if newest is None and last is not None:
        return
    before = None if newest is None else _dt.datetime.combine(newest.date(), _dt.time()) + _dt.timedelta(days=1)
    merge_batch(rows, path, key, order_col, before)
