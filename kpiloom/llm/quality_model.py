"""Text quality by histogram gradient-boosted trees over document statistics.

The statistics are shares and lengths that describe how a text is written, not what it says.
Trees are grown on binned statistics, flattened into arrays and walked level by level for all
texts of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.samples import held_out, training_ids
from kpiloom.llm.textblocks import blocks, byte_table, runs, words
from kpiloom.session import ship_library

#: Labelled documents that the trees learn from, at most.
TRAINING_DOCS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_ROWS, SHRINK = 80, 4, 64, 0.15, 10, 1.0

_SPACES = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
_LINES = byte_table(b"\x0a")


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 7, np.int64)  # other marks
    kinds[128:] = 0  # bytes of other letters
    kinds[97:123], kinds[65:91], kinds[48:58] = 1, 2, 3
    kinds[:32], kinds[32], kinds[10] = 4, 4, 5
    kinds[np.frombuffer(b".,;:'\"-()?", np.uint8)] = 6
    return kinds


_KINDS = _byte_kinds()


def _repeated(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Share of each text's values that repeat one of its earlier values."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    again = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][again], minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)


def text_statistics(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a block; all are 0 for an empty text."""
    n, size = len(starts) - 1, np.diff(starts)
    text = np.repeat(np.arange(n), size)
    shares = np.bincount(text * 8 + _KINDS[data], minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
    hashes, bounds, at = words(data, starts, _SPACES)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(n), count)
    ends = np.append(at[1:], len(data)) if len(at) else at
    length = np.minimum(ends, starts[owner + 1]) - at  # up to the next word
    mean = np.bincount(owner, length, n) / np.maximum(count, 1)
    spread = np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, n) / np.maximum(count, 1) - mean**2, 0))
    last = data[np.maximum(starts[owner + 1] - 1, 0)] if len(at) else at
    before = np.where(np.append(at[1:], 0) > 0, data[np.maximum(np.append(at[1:], 0) - 2, 0)], last) if len(at) else at
    closed = np.bincount(owner, _KINDS[before] == 7, n) / np.maximum(count, 1)
    capitals = np.bincount(owner, _KINDS[data[at]] == 2, n) / np.maximum(count, 1) if len(at) else np.zeros(n)
    single = np.bincount(owner, length <= 2, n) / np.maximum(count, 1)
    triples = runs(hashes, 3)
    inside = np.flatnonzero(owner[: len(triples)] == owner[len(owner) - len(triples) :])
    lines, line_bounds, _ = words(data, starts, _LINES)
    line_count = np.diff(line_bounds)
    columns = [
        np.log1p(size), np.log1p(count), mean, spread, closed, capitals, single,
        _repeated(hashes, owner, n),
        _repeated(triples[inside], owner[inside], n),
        _repeated(lines, np.repeat(np.arange(n), line_count), n),
        size / np.maximum(line_count, 1),
        np.log1p(line_count),
    ]
    return np.column_stack([shares, *columns]).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees: inner nodes hold a statistic and a bound, the last level holds values."""

    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, index = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, bound, value in zip(self.feature, self.bound, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[index, feature[node]] > bound[node])
            total += value[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; splits are chosen from histograms of gradients."""
    n, width = rows.shape
    inner, share = 2**DEPTH - 1, np.clip(labels.mean(), 1e-3, 1 - 1e-3) if n else 0.5
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), float(np.log(share / (1 - share))))
    if not n:
        return model
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.column_stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)]) + np.arange(width) * BINS
    total = np.full(n, model.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve, node = labels - chance, chance * (1 - chance), np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * BINS) + bins).ravel()
            shape = (nodes, width, BINS)
            g, h, c = (np.bincount(at, np.repeat(w, width), nodes * width * BINS).reshape(shape).cumsum(axis=2) for w in (slope, curve, np.ones(n)))
            gain = g**2 / (h + SHRINK) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + SHRINK) - g[..., -1:] ** 2 / (h[..., -1:] + SHRINK)
            gain[(c < LEAST_ROWS) | (c[..., -1:] - c < LEAST_ROWS)] = 0
            gain = gain[..., :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            use = gain[np.arange(nodes), best] > 1e-6
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            model.feature[tree, first : first + nodes] = feature
            model.bound[tree, first : first + nodes] = np.where(use, cuts[feature, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[tree, node]] > model.bound[tree, node])
        leaf = node - inner
        model.value[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + SHRINK)
        total += model.value[tree, leaf]
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, starts in blocks(batch.column("text")):
            rows = text_statistics(data, starts).astype(float)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, last - first), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))],
                names=["label", "statistics"],
            )


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        for batch in batches:
            scores = [trees.score(text_statistics(data, starts)) for _, _, data, starts in blocks(batch.column("text"))]
            score = np.concatenate(scores) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    return run


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs(doc_id, text)`` as ``labels(doc_id, quality)`` marks quality.

    Returns ``doc_id``, ``held_out`` (not used for training), ``score``, the probability of
    quality 1, and ``predicted``, 1 where it is at least 0.5. The trees learn from at most
    ``TRAINING_DOCS`` labelled documents that aren't held out; only their statistics reach the
    driver. A null text is scored as an empty one. Without any label every score is 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = training_ids(marked, TRAINING_DOCS)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "label").mapInArrow(_measured, "label double, statistics array<double>")
    sample = sample.toArrow()
    rows = sample.column("statistics").combine_chunks()
    rows = rows.flatten().to_numpy().reshape(len(sample), -1).astype(np.float32) if len(sample) else np.empty((0, 1), np.float32)
    model = spark.sparkContext.broadcast(fit(rows, sample.column("label").to_numpy()))
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        _scored(model), "doc_id long, held_out boolean, score double, predicted int"
    )


def score_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the whole ``documents`` table in folder ``tables``, learned from its ``labels``."""
    return score_quality(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
