"""Find passages of a benchmark in training texts with a positional inverted index.

The index is sharded by document: every task keeps the positions of the benchmark's terms in
the texts at hand. A window of ten consecutive words is searched from its rarest term: each
posting fixes where the window would start, and the positions of the next terms, adjusted by
their offsets, are intersected with it until nothing or a whole phrase is left. Nothing is
shuffled, so neither frequent words nor passages found in very many documents make a hot key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.tasks import releasing
from kpiloom.llm.textblocks import blocks, byte_table, words
from kpiloom.session import ship_library

WINDOW_WORDS = 10
#: In a proximity match, all terms of a window lie this near to its rarest term, in any order.
NEAR_WORDS = 15
#: The benchmark goes to every task, so its size is checked.
BENCHMARK_BYTES = 100_000_000

_MARKS = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Windows:
    """The benchmark's windows: terms from the rarest to the most frequent, with their offsets."""

    def __init__(self, items: pa.Table):
        self.items: list[str] = []
        found = []
        for _, last, data, starts in blocks(items.column("text").combine_chunks()):
            hashes, bounds, _ = words(data, starts, _MARKS)
            first = last - len(starts) + 1
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if b > a:
                    self.items.append(items.column("item_id")[first + i].as_py())
                    found.append(hashes[a:b])
        self.terms, counts = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
        self.item, self.size, terms, offsets = [], [], [], []
        for k, hashes in enumerate(found):
            term = np.searchsorted(self.terms, hashes)
            size = min(WINDOW_WORDS, len(term))
            for start in range(len(term) - size + 1):
                own = term[start : start + size]
                order = np.lexsort((own, counts[own]))
                rest = [order[0]] * (WINDOW_WORDS - size)  # short windows repeat a term
                order = np.append(order, rest).astype(np.int64)
                self.item.append(k), self.size.append(size), terms.append(own[order]), offsets.append(order)
        self.item, self.size = np.array(self.item, np.int64), np.array(self.size, np.int64)
        self.term = np.array(terms, np.int64).reshape(-1, WINDOW_WORDS)
        self.offset = np.array(offsets, np.int64).reshape(-1, WINDOW_WORDS)
        self.by_rarest = np.argsort(self.term[:, 0], kind="stable")
        self.first_window = np.searchsorted(self.term[self.by_rarest, 0], np.arange(len(self.terms) + 1))

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches in the texts whose words are ``hashes``: hit words, and (text, item) pairs.

        Returns a mask of the words inside exact matches, the exact pairs and the near pairs.
        """
        hit, none = np.zeros(len(hashes), bool), np.empty((0, 2), np.int64)
        if not len(self.terms) or not len(hashes):
            return hit, none, none
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        term[self.terms[term] != hashes] = -1
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        places = np.flatnonzero(term >= 0)
        width = len(hashes) + 2 * NEAR_WORDS
        postings = np.sort(term[places] * width + places)
        many = (self.first_window[1:] - self.first_window[:-1])[term[places]]
        place = np.repeat(places, many)
        window = self.by_rarest[np.repeat(self.first_window[term[places]] - np.cumsum(many) + many, many) + np.arange(len(place))]

        start = place - self.offset[window, 0]
        inside = (start >= bounds[text[place]]) & (start + self.size[window] <= bounds[text[place] + 1])
        start, exact = start[inside], window[inside]
        for k in range(1, WINDOW_WORDS):
            keep = term[start + self.offset[exact, k]] == self.term[exact, k]
            start, exact = start[keep], exact[keep]
        edges = np.bincount(start, minlength=len(hashes) + 1) - np.bincount(start + self.size[exact], minlength=len(hashes) + 1)
        hit = np.cumsum(edges)[:-1] > 0

        for k in range(1, WINDOW_WORDS):
            low = np.maximum(place - NEAR_WORDS, bounds[text[place]])
            high = np.minimum(place + NEAR_WORDS, bounds[text[place] + 1] - 1)
            key = self.term[window, k] * width
            keep = np.searchsorted(postings, key + high, "right") > np.searchsorted(postings, key + low)
            place, window = place[keep], window[keep]
        pairs = [np.unique(np.column_stack((text[a], self.item[w])), axis=0) for a, w in ((start, exact), (place, window))]
        return hit, pairs[0], pairs[1]


def _matched(windows):
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items", "near_items"]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Windows = windows.value
        for batch in batches:
            for first, last, data, starts in blocks(batch.column("text")):
                hashes, bounds, _ = words(data, starts, _MARKS)
                hit, exact, near = index.search(hashes, bounds)
                hits = np.diff(np.concatenate(([0], np.cumsum(hit)))[bounds])
                found: list[list[set[str]]] = [[set(), set()] for _ in range(last - first)]
                for kind, pairs in enumerate((exact, near)):
                    for text, item in pairs.tolist():
                        found[text][kind].add(index.items[item])
                items = [sorted(x) for x, _ in found]
                digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(np.diff(bounds)),
                        pa.array(hits.astype(np.int64)),
                        pa.array([len(x) for x in items], pa.int64()),
                        pa.array(digests, pa.string()),
                        pa.array(hits > 0),
                        pa.array(items, pa.list_(pa.string())),
                        pa.array([sorted(y - x) for x, y in found], pa.list_(pa.string())),
                    ],
                    names=names,
                )

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Match every whole text of ``docs(doc_id, text)`` with ``benchmark(item_id, text)``.

    Returns per document ``n_words``, ``n_hit`` (words inside an exact match of ten consecutive
    words of an item, or of a whole shorter item), ``n_items``, ``items_sha256`` (of the sorted,
    comma-joined ids), ``contaminated`` (``n_hit > 0``), ``items``, and ``near_items``, of which
    a window's terms only stand close together. Null texts have no words, and items without
    words or id match nothing. Repeated items count once; repeated documents are kept.
    """
    spark = docs.sparkSession
    ship_library(spark)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of up to {BENCHMARK_BYTES}")
    windows = spark.sparkContext.broadcast(Windows(items.distinct().toArrow()))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _matched(windows),
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,"
        " items array<string>, near_items array<string>",
    )


def find_contamination_job(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table of folder ``tables``."""
    return find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
