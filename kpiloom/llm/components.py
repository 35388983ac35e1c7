"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.rows import stored

#: Links that one task joins at once.
TASK_LINKS = 100_000


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each node to the smallest node connected to it here."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (above := root.setdefault(x, x)) != x:
            root[x] = x = root[above]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    nodes = [x for x in root if find(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.array([find(x) for x in nodes], np.int64)), pa.array(np.array(nodes, np.int64))], names=["a", "b"]
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)``; nodes without a link to another node are absent. In each
    round every task first joins what its own share of the links connects. Then each node goes
    over to its first neighbour, in an order that changes from round to round, which keeps
    connected what was connected and removes a constant share of the nodes. Neighbours are
    reduced to partial minima, so a node with very many links is no bottleneck. A round takes as
    many tasks as its links need; the last ones need one, which joins all that is left.
    """
    here = "a long, b long"
    links = links.select("a", "b").where("a != b")
    rounds: list[DataFrame] = []
    orders = random.Random(7)
    while True:
        links = stored(links.mapInArrow(_contracted, here))
        tasks = math.ceil(links.count() / TASK_LINKS)
        if tasks == 0:
            break
        links = stored(links.repartition(tasks, "b").mapInArrow(_contracted, here))
        if tasks == 1:  # every node has one link, to the smallest node of its component
            ends = links.select(F.col("b").alias("node"), F.col("a").alias("label"))
            ends = ends.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct())
            if not rounds:
                return ends.withColumnRenamed("label", "component")
            rounds.append(ends)
            break
        order = F.lit(orders.getrandbits(62) if rounds else 0)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.min(F.col("b").bitwiseXOR(order)), F.col("a").bitwiseXOR(order))
        nearest = stored(
            both.groupBy("a")
            .agg(first.alias("label"))
            .select(F.col("a").alias("node"), F.col("label").bitwiseXOR(order).alias("label"))
        )
        rounds.append(nearest)
        ends = [nearest.select(F.col("node").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab"]
        links = (
            links.join(ends[0], "a")
            .join(ends[1], "b")
            .where("label_a != label_b")
            .select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds.pop()
    for nearest in reversed(rounds):
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = nearest.join(later, "label", "left").select("node", F.coalesce("root", "label").alias("label"))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return stored(labels.join(smallest, "label").select("node", "component"))
