"""Near-duplicate embeddings by an exact range join in a metric space.

The angle between two vectors is a metric, and a cosine of at least 0.9 is an angle within a
fixed range. Pivots partition the vectors into cells. By the triangle inequality, a vector can
have partners only in cells whose border it is near enough to, and it is sent to these alone;
there the cells join independently. Large cells are cut into blocks, so that no task holds more
than two blocks, and tasks return counts and spanning links instead of pairs.

Vectors that spread evenly in many dimensions are all about equally far from every pivot. Their
cells then all are neighbours, and the join compares every pair of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.components import connected_components
from kpiloom.llm.rows import stored
from kpiloom.session import ship_library

COSINE = 0.9
BLOCK_ROWS = 8192
#: Pivots, at most; more vectors make cells of several blocks.
PIVOTS = 1024
#: Allowance for rounding in angles.
SLACK = 1e-6


def _unit(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    vectors = batch.column("vector").flatten().to_numpy().reshape(-1, dimension)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of large numbers overflow
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def _cells(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                angles = _angles(_unit(batch, pivots.shape[1]), pivots)
                cell = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(angles[np.arange(len(cell)), cell])], names=["cell", "angle"])

    return run


def _visits(pivots: np.ndarray, blocks: np.ndarray, radius: np.ndarray):
    """Send each vector to the block pairs that may hold a partner, packed per pair."""
    first = np.concatenate(([0], np.cumsum(blocks)))
    reach = radius + math.acos(COSINE) + SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, nodes, copies = _unit(batch, pivots.shape[1]), *(batch.column(c).to_numpy() for c in ("node", "copies"))
            angles = _angles(vectors, pivots)
            cell = angles.argmin(axis=1)
            own = first[cell] + (nodes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks[cell]
            near = angles <= reach
            near[np.arange(len(cell)), cell] = True
            for mine in np.unique(own):
                here = np.flatnonzero(own == mine)
                for other_cell in np.flatnonzero(near[here].any(axis=0)):
                    rows = here[near[here, other_cell]]
                    packed = [x[rows].tobytes() for x in (nodes, copies, vectors)]
                    for other in range(first[other_cell], first[other_cell + 1]):
                        low, high = sorted((int(mine), other))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([low]), pa.array([high]), pa.array([bool(mine == low)]), *(pa.array([x], pa.binary()) for x in packed)],
                            names=["low", "high", "is_low", "nodes", "copies", "vectors"],
                        )

    return run


def _compared(dimension: int):
    def side(table: pa.Table, is_low: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = [i for i, x in enumerate(table.column("is_low").to_pylist()) if x == is_low]
        nodes, copies, vectors = (b"".join(table.column(c)[i].as_py() for i in rows) for c in ("nodes", "copies", "vectors"))
        return np.frombuffer(nodes, np.int64), np.frombuffer(copies, np.int64), np.frombuffer(vectors).reshape(-1, dimension)

    def run(table: pa.Table) -> pa.Table:
        same = table.column("low")[0] == table.column("high")[0]
        nodes, copies, vectors = side(table, True)
        others = (nodes, copies, vectors) if same else side(table, False)
        ids = nodes if same else np.concatenate((nodes, others[0]))
        shift = 0 if same else len(nodes)
        label, links, joined = np.arange(len(ids)), np.zeros(len(ids), np.int64), []
        coarse, coarse_others = vectors.astype(np.float32), others[2].astype(np.float32)
        for start in range(0, len(nodes), 512):
            likely = coarse[start : start + 512] @ coarse_others.T >= COSINE - 1e-4
            if same:
                at = np.arange(len(likely))
                likely[at, start + at] = False
            rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
            if not len(rows):
                continue
            linked = (vectors[start + rows] @ others[2][columns].T >= COSINE) & likely[np.ix_(rows, columns)]
            links[start + rows] += linked @ others[1][columns]
            if not same:
                links[shift + columns] += copies[start + rows] @ linked
            for row, found in zip(start + rows, linked, strict=True):
                groups = np.unique(label[np.append(shift + columns[found], row)])
                if len(groups) > 1:  # a label is the place of one of its members
                    joined += [(ids[groups[0]], ids[x]) for x in groups[1:]]
                    label[np.isin(label, groups)] = groups[0]
        some = np.flatnonzero(links)
        a = np.concatenate((ids[some], np.array([x for x, _ in joined], np.int64)))
        b = np.concatenate((ids[some], np.array([x for _, x in joined], np.int64)))
        return pa.table({"a": a, "b": b, "links": np.concatenate((links[some], np.zeros(len(joined), np.int64)))})

    return run


def _range_join(vectors: DataFrame, dimension: int) -> DataFrame:
    """Partial link counts ``(a, a, links)`` and spanning links ``(a, b, 0)`` of ``vectors``."""
    wanted = min(PIVOTS, max(1, math.ceil(vectors.count() / BLOCK_ROWS)))
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(wanted).toArrow().combine_chunks().to_batches()[0]
    pivots = _unit(sample, dimension)
    cells = vectors.select("vector").mapInArrow(_cells(pivots), "cell long, angle double")
    blocks, radius = np.ones(len(pivots), np.int64), np.zeros(len(pivots))
    for cell, rows, angle in cells.groupBy("cell").agg(F.count("*"), F.max("angle")).collect():  # one row a pivot
        blocks[cell], radius[cell] = math.ceil(rows / BLOCK_ROWS), angle
    return (
        vectors.mapInArrow(
            _visits(pivots, blocks, radius), "low long, high long, is_low boolean, nodes binary, copies binary, vectors binary"
        )
        .groupBy("low", "high")
        .applyInArrow(_compared(dimension), "a long, b long, links long")
    )


def embedding_components(embeddings: DataFrame) -> DataFrame:
    """Group the rows of ``embeddings(vec_id, embedding)`` by links of cosine 0.9 or more.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` that links lead to, its own included) and ``kept`` (whether it is
    that one). Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different lengths or without a ``vec_id``. Repeated rows count as
    vectors of their own. Other columns are ignored.
    """
    ship_library(embeddings.sparkSession)
    usable = "vec_id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    ).withColumn("vector", F.expr(f"if({usable}, vector, null)"))
    valid = rows.where("vector is not null")
    nodes = stored(valid.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    dimensions = [d for (d,) in nodes.select(F.size("vector")).distinct().collect()]
    found = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"), (F.col("copies") - 1).alias("links"))
    for dimension in dimensions:
        found = found.unionByName(_range_join(nodes.where(F.size("vector") == dimension), dimension))
    found = stored(found)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select("a", "b"))
    known = nodes.select("vector", "node").join(links, "node").join(components, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_components_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate vectors of the whole ``embeddings`` table in folder ``tables``."""
    return embedding_components(spark.read.parquet(f"{tables}/embeddings.parquet"))
