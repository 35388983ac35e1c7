"""Whiten embeddings: decorrelated components of unit variance, fitted on each distinct vector.

Vectors are rounded to whole steps first, so that copies meet whatever noise their source added
below a step. Copies are counted once per table: they enter the covariance with weight one, or with
their number, and each distinct vector is whitened once before the rows get their values back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.rows import stored
from kpiloom.session import ship_library

#: Steps in one unit of an embedding.
STEPS = 256
#: Entries from this size on make a vector unusable; sums of their squares would not be exact.
LARGEST = 65_536
#: A component with a smaller share of the variance is rounding noise.
LEAST_SHARE = 1e-12
COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weighted sum of each dimension over a task's rows of ``(v, weight)``; whole numbers add up exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = np.zeros(width), 0
        for batch in batches:
            weights = batch["weight"].to_numpy()
            total += weights @ _matrix(batch["v"], width)
            weight += int(weights.sum())
        yield pa.RecordBatch.from_pydict({"i": np.arange(width), "weight": np.full(width, weight), "total": total})

    return run


def _products(mean: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Upper half of the weighted products of a task's rows, centred before they are multiplied."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch["v"], len(mean)) - mean
            total += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total[i, j]})

    return run


def covariance(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, sums and covariance of ``vectors(v, weight)``, whose ``v`` have ``width`` entries.

    Each task sends one partial matrix, and Spark adds these up; the driver gets the ``width`` by
    ``width`` result, however many rows there are.
    """
    sums = np.zeros(width)
    for i, n, total in vectors.mapInArrow(_sums(width), "i long, weight long, total double").groupBy("i").agg(F.sum("weight"), F.sum("total")).collect():
        sums[i] = total
    products = vectors.mapInArrow(_products(sums / n), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total"))
    matrix = np.zeros((width, width))
    for i, j, total in products.collect():
        matrix[i, j] = matrix[j, i] = total / n
    return n, sums, matrix


def principal_axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` variances in falling order, and their unit eigenvectors as columns.

    Components without variance are left out. The largest entry of each vector is positive.
    """
    variances, axes = np.linalg.eigh(matrix)
    variances, axes = variances[::-1][:most], axes[:, ::-1][:, :most]
    some = variances > LEAST_SHARE * np.trace(matrix)
    variances, axes = variances[some], axes[:, some]
    return variances, axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])


def _whitened(n: int, sums: np.ndarray, scaled: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Project rows of ``(v, weight)`` on the scaled axes; a deviation beyond the range of a long is null."""
    whole = sums.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["v"], len(sums)).astype(np.int64)
            apart = n * vectors - whole
            too_large = np.square(apart.astype(np.float64)).sum(axis=1) >= 9.2e18
            apart[too_large] = 0
            values = (vectors - sums / n) @ scaled
            yield pa.RecordBatch.from_pydict(
                {
                    "v": batch["v"],
                    "weight": batch["weight"],
                    "white": pa.array(list(values), pa.list_(pa.float64())),
                    "deviation": pa.array(np.square(apart).sum(axis=1), mask=too_large),
                }
            )

    return run


def _fitted(vectors: DataFrame, width: int, most: int) -> DataFrame | None:
    """``(v, n, deviation, parts)`` of distinct vectors of one length; None where nothing varies."""
    n, sums, matrix = covariance(vectors, width)
    variances, axes = principal_axes(matrix, most)
    if not len(variances):
        return None
    white = stored(vectors.mapInArrow(_whitened(n, sums, axes / np.sqrt(variances)), "v array<int>, weight long, white array<double>, deviation long"))
    identity = covariance(white.select(F.col("white").alias("v"), "weight"), len(variances))[2]
    error = float(np.abs(identity - np.eye(len(variances))).max())
    parts = [
        F.struct(
            F.lit(k + 1).alias("component"),
            F.col("white")[k].alias("whitened"),
            F.lit(float(variance / np.trace(matrix))).alias("explained"),
        )
        for k, variance in enumerate(variances)
    ]
    return white.select("v", F.lit(n).cast("long").alias("n"), "deviation", F.array(*parts).alias("parts"), F.lit(error).alias("identity_error"))


def whiten(embeddings: DataFrame, components: int = 4, by_count: bool = False) -> DataFrame:
    """Whiten ``embeddings(vec_id, embedding)``; return one row per vector and component.

    An entry ``c`` counts as the whole number ``floor(256 * c)``. The fit takes each distinct vector
    once, or with ``by_count`` as often as it occurs; ``n`` is the total of these weights. Columns:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n``, ``deviation`` (squared distance from
    the mean times n squared, exact; null beyond the range of a long), ``whitened``, ``explained`` (share
    of the total variance) and ``identity_error`` (how far the covariance of the whitened fit is from
    the identity).

    Vectors that are null, empty, or hold null, non-finite or huge entries (65,536 or more) give no
    rows. Components without variance give none either, so a table of equal vectors has no result.
    Vectors of different lengths are whitened apart. Repeated rows are kept; other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    usable = f"size(c) > 0 and forall(c, e -> e is not null and not isnan(e) and abs(e) < {LARGEST})"
    rows = (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("c"))
        .where(usable)
        .select("vec_id", F.expr(f"transform(c, e -> cast(floor({STEPS} * e) as int))").alias("v"))
    )
    weight = F.count("*") if by_count else F.first(F.lit(1)).cast("long")
    distinct = stored(rows.groupBy("v").agg(weight.alias("weight")))
    result = spark.createDataFrame([], COLUMNS)
    for (width,) in distinct.select(F.size("v")).distinct().collect():
        fitted = _fitted(distinct.where(F.size("v") == width), width, components)
        if fitted is not None:
            joined = rows.join(fitted, "v").select("vec_id", "n", "deviation", "identity_error", F.inline("parts"))
            result = result.unionByName(joined)
    return result


def whiten_job(spark: SparkSession, tables: str) -> DataFrame:
    """The whitened vectors of the whole ``embeddings`` table in folder ``tables``."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
