"""Language identification by prediction by partial matching (PPM).

For each language, a context tree over UTF-8 bytes says how many bits the next byte costs after
the bytes before it. Where a context hasn't seen a byte, the escape probability leads to the
next shorter context, with the bytes already ruled out excluded. The counts are frozen after
training, so the exact code length of any byte after any context is in a table, and a text's
language is the one that encodes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.samples import held_out, training_rows
from kpiloom.llm.tasks import releasing
from kpiloom.llm.textblocks import blocks
from kpiloom.session import ship_library

#: Documents that the model of each language learns from, about; rarer languages use all they have.
TRAINING_DOCS = 8_000
UNKNOWN = "und"
#: Longest context in bytes, and number of byte classes.
ORDER, CLASSES = 2, 64


def _byte_classes() -> np.ndarray:
    """Letters, digits, blanks and marks; case is folded, also that of two-byte Latin letters."""
    table = np.full(256, 28, np.int64)
    table[:33] = 0
    table[48:58] = 27
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:192] = 31 + np.arange(64) % 32
    table[192:] = 30
    table[0xC2:0xC4] = 29
    return table


_CLASSES = _byte_classes()
_LETTERS = np.isin(_CLASSES, np.arange(1, 27))


def _codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the context before it as one number; a text starts after blanks."""
    symbols = _CLASSES[data]
    codes = symbols.copy()
    for back in range(1, ORDER + 1):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        for k in range(back):
            at = starts[:-1] + k
            before[at[at < starts[1:]]] = 0
        codes += before * CLASSES**back
    return codes


@releasing
def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, last, data, starts in blocks(batch.column("text")):
            codes, owner = _codes(data, starts), np.repeat(langs[first:last], np.diff(starts))
            for lang in set(langs[first:last]):
                counts = totals.setdefault(lang, np.zeros(CLASSES ** (ORDER + 1), np.int64))
                counts += np.bincount(codes[owner == lang], minlength=len(counts))
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["lang", "code", "n"])


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every byte class after every context, from how often each occurred there."""
    shares = np.full(CLASSES, 1 / CLASSES)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, CLASSES**order, CLASSES).sum(axis=0).astype(float)
        shorter = np.tile(shares.reshape(-1, CLASSES), (len(seen) // max(1, shares.size // CLASSES), 1))
        kinds, total = (seen > 0).sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
        unseen = np.where(seen > 0, 0, shorter)
        escape = np.where(kinds < CLASSES, kinds, 0) / np.maximum(total + kinds, 1)
        left = np.maximum(unseen.sum(axis=1, keepdims=True), 1e-12)
        known = seen / np.maximum(total, 1) * (1 - escape)
        shares = np.where(total > 0, np.where(seen > 0, known, escape * unseen / left), shorter)
    return -np.log2(np.maximum(shares, 1e-12)).astype(np.float32).ravel()


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their code lengths, learned from ``labelled(lang, text)``.

    Only counts per language and context reach the driver; the alphabet bounds their number.
    """
    counts = labelled.mapInArrow(_counted, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(set(counts.lang))
    bits = np.zeros((CLASSES ** (ORDER + 1), len(langs)), np.float32)
    for k, lang in enumerate(langs):
        own = counts[counts.lang == lang]
        table = np.zeros(len(bits), np.int64)
        table[own.code.to_numpy()] = own.n.to_numpy()
        bits[:, k] = code_lengths(table)
    return langs, bits


def _predicted(model):
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, bits = model.value
        for batch in batches:
            names, scores = [], []
            for first, last, data, starts in blocks(batch.column("text")):
                letters = np.concatenate(([0], np.cumsum(_LETTERS[data])))[starts]
                costs = np.zeros((last - first, len(langs)))
                filled = np.flatnonzero(np.diff(starts))
                if len(filled) and langs:
                    costs[filled] = np.add.reduceat(bits[_codes(data, starts)], starts[filled], dtype=float)
                for i, some in enumerate((np.diff(letters) > 0).tolist()):
                    if not langs or not (some or any(map(str.isalpha, batch.column("text")[first + i].as_py() or ""))):
                        names.append(UNKNOWN), scores.append(0.0)
                        continue
                    best = int(costs[i].argmin())
                    names.append(langs[best])
                    scores.append(float(1 / np.exp2(np.maximum(costs[i][best] - costs[i], -1000)).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text of ``docs(doc_id, text, lang)``.

    Returns ``doc_id``, ``held_out`` (not used for training), ``lang_pred`` and ``score``, the
    probability of the language given the text. Each language is
    learned from about ``TRAINING_DOCS`` labelled documents that aren't held out, or from all if
    it has fewer. A text that is null or has no
    letter is ``und`` with score 0, as is every text when nothing is labelled. Repeated rows are
    predicted alike; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    model = spark.sparkContext.broadcast(train(training_rows(docs, "lang", TRAINING_DOCS).select("lang", "text")))
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        _predicted(model), "doc_id long, held_out boolean, lang_pred string, score double"
    )


def identify_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the whole ``documents`` table in folder ``tables``."""
    return identify_languages(spark.read.parquet(f"{tables}/documents.parquet"))
