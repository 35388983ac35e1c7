"""Bounded training samples and the split into training and held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_ids(labelled: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``labelled(doc_id, ...)`` outside the held-out third.

    The choice is by the hash of the id, so that it is random, repeatable and free of order.
    """
    rows = labelled.where(F.col("doc_id").isNotNull() & ~held_out())
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def training_rows(labelled: DataFrame, label: str, limit: int) -> DataFrame:
    """About ``limit`` rows for each value of ``label`` outside the held-out third, or all if there are fewer.

    The choice is by the hash of ``doc_id``, as in ``training_ids``, and needs no sorting.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    totals = rows.groupBy(label).agg(F.count("*").alias("_total"))
    return rows.join(F.broadcast(totals), label).where(F.pmod(F.xxhash64("doc_id"), "_total") < limit).drop("_total")
