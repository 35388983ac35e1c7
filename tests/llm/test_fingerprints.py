"""Closed syncmers against a plain version, on texts made up for the test."""

import random

import xxhash

from kpiloom.llm.fingerprints import anchors, likeness, with_fingerprints

WORDS = [f"w{k}" for k in range(400)]


def _groups(text):
    """The five-word groups whose smallest inner pair is at an edge, in order; all words if there is none."""
    words = (text or "").lower().encode().split()  # at ASCII white space only

    def pair(i):
        value = xxhash.xxh64(words[i + 1], seed=xxhash.xxh64(words[i], seed=42).intdigest()).intdigest()
        return value - (1 << 64) if value >> 63 else value  # hashes are compared as signed numbers

    found = []
    for i in range(len(words) - 4):
        inner = [pair(i + k) for k in range(4)]
        if min(inner) in (inner[0], inner[3]):
            found.append(tuple(words[i : i + 5]))
    return found or ([tuple(words)] if words else [])


def test_anchors_are_the_groups_with_the_smallest_pair_at_an_edge(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(WORDS, k=n)) for n in (1, 2, 4, 5, 6, 7, 9, 30, 300, 3000)]
    texts += [None, "", " \n\t", "the same " * 40, "Two  Spaces\tand É x " * 9, "two spaces and é x " * 9, texts[7]]
    rows = [(k, text, "clash", "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, fingerprint string").repartition(3)
    named = {}
    for row in with_fingerprints(docs).collect():
        expected = _groups(row.text)
        assert len(row.anchors) == len(expected)
        assert row.fingerprint == "".join(f"{a & 0xFFFFFFFF:08x}" for a in row.anchors).upper()
        for group, anchor in zip(expected, row.anchors, strict=True):
            assert named.setdefault(group, anchor) == anchor
    assert len(set(named.values())) == len(named)


def test_likeness_counts_shared_anchors(spark):
    pick = random.Random(9)
    base = pick.choices(WORDS, k=400)
    pairs = [(" ".join(base), " ".join(base)), (" ".join(base), " ".join([*base[:200], "new", *base[200:]])),
             (" ".join(base), " ".join(pick.choices(WORDS, k=400))), (None, ""), ("", "one word"), ("a", "a")]
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k long, a string, b string")
    found = rows.select("k", anchors("a").alias("x"), anchors("b").alias("y")).select("k", likeness("x", "y")).orderBy("k").collect()
    same, inserted, other, none, empty, short = (value for _, value in found)
    assert (same, other, none, empty, short) == (1, 0, 1, 0, 1)
    assert inserted > 0.95
