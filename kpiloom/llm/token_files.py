"""Token ids of a corpus in ORC files, ready for training readers.

One row holds one document: its ids, their number and their place. ORC stores the integers
run-length encoded in stripes that tasks read in parallel; row indexes and Bloom filters on
``doc_id`` let a reader skip the stripes that can't hold the documents it looks for.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.tasks import releasing
from kpiloom.session import checkpoint_dir, ship_library

#: Encoded words that a task remembers before it starts anew; this only saves time.
REMEMBERED_WORDS = 300_000
#: What Python takes for letters or blanks, but tokenizers join with the mark after it: ``_``,
#: separators, and letters that end in a mark of their own when normalized or in lower case.
_JOINING = (
    "_\x1c-\x1f\u0130\u0958-\u095f\u09dc\u09dd\u09df\u0a33\u0a36\u0a59-\u0a5b\u0a5e\u0b5c\u0b5d\u0f43\u0f4d\u0f52\u0f57\u0f5c\u0f69"
    "\ufb1d\ufb1f\ufb2a-\ufb36\ufb38-\ufb3c\ufb3e\ufb40\ufb41\ufb43\ufb44\ufb46-\ufb4e"
)
#: Marks after a word; an apostrophe can belong to it.
_MARKS = re.compile(rf"(?<![{_JOINING}])[!-&(-/:-@\[-`{{-~]+$")
_MARKED = re.compile(rf"[.,](?<=[^\w\s].|[{_JOINING}].) ")
#: Byte-level models see each byte as a character; bytes that don't print have those from 256 on, in order.
_HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_HIDDEN_BYTES)}
#: Letters before this one are normalized as they stand.
_LATIN_END = "\u0250"
FILE_SCHEMA = "doc_id long, part int, place long, n_tokens long, tokens array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


class WordEncoder(dict):
    """From texts to their ids, as 32-bit integers.

    Equal to encoding the whole text with the tokenizers library, for tokenizers that fold case,
    drop white space and cut words where letters end: such words are encoded once and
    remembered. Texts that may hold special tokens are encoded whole.

    The dictionary holds the words met twice. Most words of a corpus occur once; these are in
    ``fresh``, which is emptied when it is full.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.fresh: dict[str, bytes] = {}
        # where Latin words reach the model byte by byte, asking it directly is several times faster
        probes = ["a", "the", "zq", "internationalization", "été", "straße", "àñŷ"]
        self.direct = all(self._direct(w) == self._whole(w) for w in probes)

    def _direct(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of a word that isn't known for good: encode it, or on its second time keep it."""
        ids = self.fresh.pop(word, None)
        if ids is not None:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
            return ids
        if word.isalpha():
            latin = self.direct and (word.isascii() or max(word) < _LATIN_END and word == word.lower())
            ids = self._direct(word) if latin else self._whole(word)
        else:
            tail = _MARKS.search(word)
            cut = tail and word[: tail.start()].isalpha()
            ids = self[word[: tail.start()]] + self[tail[0]] if cut else self._whole(word)
        if len(self.fresh) >= REMEMBERED_WORDS:
            self.fresh.clear()
        self.fresh[word] = ids
        return ids

    def _parts(self, text: str) -> list[str] | None:
        """Words of a text, or none if it has to be encoded whole."""
        folded = text.encode().lower().decode()  # A-Z only, like no other letter
        if any(s in folded for s in self.specials):
            return None
        folded = folded.replace("\n", " ") + " "
        if not _MARKED.search(folded):  # a mark after a word or digit is a token of its own
            folded = folded.replace(". ", " . ").replace(", ", " , ")
        return folded.split(" ")

    def __call__(self, texts: list[str]) -> list[bytes]:
        found = []
        for text in texts:
            parts = self._parts(text)
            found.append(b"".join(map(self.__getitem__, parts)) if parts is not None else self._whole(text))
        return found


def _encoded(tokenizer_json: str, end_id: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32()))]
    )
    end = np.array([end_id], "<u4").tobytes()

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, place, part = WordEncoder(tokenizer_json), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                found = [ids + end for ids in encode([text or "" for text in rows.column("text").to_pylist()])]
                sizes = np.array([len(x) // 4 for x in found], np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(np.frombuffer(b"".join(found), "<i4"))
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(place + ends - sizes), pa.array(sizes), tokens],
                    schema=schema,
                )
                place += int(sizes.sum())

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, *order: Column) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to new ORC files in folder ``path``.

    Rows are written in ascending ``doc_id`` order, or in the given ``order``. ``part`` numbers
    the files' tasks in that order, and ``place`` is a document's first id within its part. A
    null text is empty and has only the end id; a null ``doc_id`` comes first.
    """
    ship_library(docs.sparkSession)
    order = order or (F.col("doc_id"),)
    keys = {f"_order_{i}": key for i, key in enumerate(order)}
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(k.alias(name) for name, k in keys.items()))
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    rows.mapInArrow(_encoded(tokenizer_json, end_id), FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


@releasing
def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        values, starts = tokens.values.to_numpy().astype("<i4", copy=False), tokens.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "part", "place", "n_tokens")), pa.array(sums, pa.int64())],
            names=["doc_id", "part", "place", "n_tokens", "ids_crc32"],
        )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document where its ids start, how many there are, and their CRC-32.

    ``start`` counts the ids of all documents before it in the order of the files.
    """
    ship_library(spark)
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # one row for each writing task, whatever the number of documents
    before = F.expr("sum(total) over (order by part rows between unbounded preceding and 1 preceding)")
    begins = totals.select("part", F.coalesce(before, F.lit(0)).alias("begin"))
    rows = files.mapInArrow(_checksums, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(begins), "part").select(
        "doc_id", (F.col("begin") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition in file ``name`` of ``folder``, which defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_files(docs: DataFrame, tokenizer_json: str, *order: Column, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and return their index."""
    path = f"{checkpoint_dir(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_json, end_id, *order)
    return token_file_index(docs.sparkSession, path)


def token_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of the whole ``documents`` table in folder ``tables``."""
    return token_files(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizer("word_bpe_49k.json"))
