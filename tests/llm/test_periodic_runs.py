"""Periodic runs against a plain version, on texts made up for the test."""

import random

import numpy as np

from kpiloom.llm.periodic_runs import find_runs, periodic_runs, run_digests


def _runs(words):
    """Every longest stretch with each period, if no smaller period fits."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            part = words[i : i + length]
            smaller = any(part[d:] == part[:-d] for d in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _words(pick):
    words = [pick.randrange(pick.choice([1, 2, 3, 40])) for _ in range(pick.randrange(150))]
    for _ in range(pick.randrange(3)):
        if len(words) > 4:
            start = pick.randrange(len(words))
            period = pick.randrange(1, max(2, (len(words) - start) // 3 + 1))
            for i in range(start, pick.randrange(start, len(words) + 1)):
                words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_brute_force():
    pick = random.Random(1)
    for _ in range(1500):
        words = _words(pick)
        assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == _runs(words)


def test_very_long_loops_take_one_run_each():
    assert find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    assert find_runs(np.arange(300_000) % 700).tolist() == [[0, 300_000, 700]]


def test_documents_with_odd_rows(spark):
    pick = random.Random(2)
    texts = [" ".join(f"w{w}" for w in _words(pick)) for _ in range(60)]
    texts += [None, "", " \n ", "a\x0bb\x1cc \x00 é é", "no " * 5, "no\t\n" * 6, texts[3], texts[3]]
    rows = [(None if k % 9 == 0 else k, text, k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(5)
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = _runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " * 6 + "y " * 6), (2, "one two " * 4 + "three"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    assert rows[1][1:6] == (2, 0, 6, 1, 6000) and rows[2][1:6] == (1, 0, 8, 2, 4000) and rows[3][1:6] == (0, None, None, None, None)
