"""Find periodic runs of words, such as looping generator output, and collapse them to one period.

A run is a longest stretch of words in which words one period apart are equal. A run of at least
four periods repeats every group of words that is no longer than what two neighbouring shifts of it
share. So the search indexes groups of a guaranteed overlap, pairs each group with its next
occurrence in the same document, and follows the pairs along the diagonal of their distance: pairs
next to each other extend one stretch, which is covered once, however many pairs lie on it.

Short groups find short periods. Longer groups, each time three times as long, find longer ones;
only groups whose parts occur elsewhere are indexed again. So the work grows about linearly with
the text, also where one word or phrase fills it, and no two occurrences are paired but neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.session import ship_library

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: What a run of least length shares with itself one period on: six words less one.
SHORTEST_GROUP = 5
#: Documents handed back at once.
BATCH_ROWS = 500
RUNS = "array<struct<start:long,length:long,period:long>>"


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number the different pairs of two columns of numbers below 2**31."""
    return np.unique((first << 31) | second, return_inverse=True)[1]


def _stretches(at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each longest series of places in ``at`` that follow each other on one diagonal."""
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
    return new, np.append(new[1:], len(at)) - 1


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a document of word numbers, by start, then period.

    Groups of ``size`` words find the periods up to ``size`` that shorter groups left: the two
    shifts of such a run share at least ``size`` words, and within the run a group that is as long as
    the period occurs next exactly one period on.
    """
    found = [np.empty((0, 3), np.int64)]
    size, least = SHORTEST_GROUP, 1
    at = np.arange(len(words) - size + 1)
    if len(at) > 1:
        pairs = _names(words[:-1], words[1:])
        name = _names(_names(pairs[at], pairs[at + 2]), words[at + 4])
    while len(at) > 1:
        order = np.argsort(name, kind="stable")
        again = np.flatnonzero(np.diff(name[order]) == 0)
        here, later = order[again], order[again + 1]
        lag = np.zeros(len(at), np.int64)  # to the next occurrence of the same group
        lag[here] = at[later] - at[here]
        near = (lag >= least) & (lag <= size)
        places, lags = at[near], lag[near]
        if len(places):
            first, last = _stretches(places, lags)
            period = lags[first]
            length = places[last] - places[first] + size + period
            whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack((places[first], length, period), axis=1)[whole])
        # a group three times as long occurs again only where its three parts do
        repeated = np.full(len(words) + 2 * size, -1, np.int64)
        repeated[at[here]], repeated[at[later]] = name[here], name[later]
        at = np.flatnonzero(repeated >= 0)
        at = at[(repeated[at + size] >= 0) & (repeated[at + 2 * size] >= 0)]
        name = _names(_names(repeated[at], repeated[at + size]), repeated[at + 2 * size])
        size, least = 3 * size, size + 1
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that repeat a run's first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    return b" ".join([word for word, keep in zip(words, kept, strict=True) if keep])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in (whole.slice(k, BATCH_ROWS) for whole in batches for k in range(0, len(whole), BATCH_ROWS)):
        numbers, runs, texts = [], [], []
        for text in batch["text"]:
            words = (text.as_py() or b"").split()  # at the six white space characters of ASCII
            seen: dict[bytes, int] = {}
            found = find_runs(np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words)))
            numbers.append(len(words))
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()])
            texts.append(collapsed(words, found))
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], "n_words": pa.array(numbers, pa.int64()), "runs": pa.array(runs, run_type), "collapsed": pa.array(texts, pa.binary())}
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs in every whole text of ``docs(doc_id, text)``, and the text without their repeats.

    Words are what white space (space, tab to carriage return) separates. A run has at least six
    words and four periods, the smallest period that fits, and can't be extended. Returns
    ``doc_id``, ``n_words``, ``runs(start, length, period)`` by start, then period, and ``collapsed``: the
    words joined by one space, but those that some run holds after its first period. A null text
    has no words. Rows are searched one by one, so repeated rows and missing ids do no harm; other
    columns are ignored.
    """
    ship_library(docs.sparkSession)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _searched, f"doc_id long, n_words long, runs {RUNS}, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Sum up ``periodic_runs``: the number of runs, the longest one, and digests of runs and text.

    Of equally long runs the one that starts first counts, then the one with the smallest period.
    Documents without a run have nulls for it.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
