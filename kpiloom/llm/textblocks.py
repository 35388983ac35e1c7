"""Vectorized access to the UTF-8 bytes of a column of texts.

A block of texts is one contiguous byte array plus the start of every text in it. Words are
found and hashed for the whole block at once, so no operator loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; it bounds the memory of a task and keeps the arrays in the CPU's cache.
BLOCK_BYTES = 250_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: list[np.ndarray] = []
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64, a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` or more powers of the multiplier, and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (_MULTIPLIER, _INVERSE):
            table = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
            table[0] = 1
            _POWERS.append(np.cumprod(table))
    return _POWERS


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte: its A-Z lower-cased form, or 0 where it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into blocks ``(first, last, bytes, starts)`` of about ``block_bytes``.

    ``starts`` has one entry more than there are texts. A null text is empty; a text longer
    than the block size has a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a block: ``(hashes, first_word, word_starts)``.

    ``first_word[i]:first_word[i + 1]`` are the words of text ``i``; ``word_starts`` are their
    byte positions. Words end at separators (bytes that ``table`` maps to 0) and text ends.
    """
    folded = table[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0]
    ends[edges - 1] = inside[edges - 1]
    at, until = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[folded] * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[until] - sums[at]) * inverse[at] + (until - at).astype(np.uint64))
    return hashes, np.searchsorted(at, starts), at


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word; ends are cut off."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mixed(out + hashes[k : k + n])
    return out
