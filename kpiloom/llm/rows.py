"""Intermediate tables, and joins of whole documents with small facts about them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.session import checkpoint_dir, write_and_release

#: Facts are broadcast up to this many rows, and joined by a shuffle of the documents beyond it.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it from there.

    Lost executors then cost no earlier step, each row is computed once, and later joins know
    the size of the table.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    write_and_release(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(facts: DataFrame) -> DataFrame:
    """Store ``facts`` and mark them for a broadcast join if they are few enough."""
    facts = stored(facts)
    return F.broadcast(facts) if facts.count() <= BROADCAST_ROWS else facts


def with_columns_by_id(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the columns of ``facts``, which has each ``doc_id`` once; documents without facts get nulls."""
    return docs.join(sized(facts), "doc_id", "left")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``ids``; rows without an id stay."""
    return docs.join(sized(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` a key of each row, and keep the documents' own ids as ``_own_id``.

    Own ids serve as they are if each names one row. Where some are missing or repeated, the documents
    are stored with new keys, which would change if they were computed again.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    docs = docs.withColumn("_own_id", F.col("doc_id"))
    return docs if rows == ids else stored(docs.withColumn("doc_id", F.monotonically_increasing_id()))
