"""Periodic runs against their definition, on made-up word sequences."""

from __future__ import annotations

import numpy as np

from jsonstrata.llm.periodic_runs import find_periodic_runs, periodic_runs
from jsonstrata.llm.words import word_hashes
from tests.conftest import spark


def runs_by_definition(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period; the smallest period of equal stretches counts."""
    n, best = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, 2 * period):
                best.setdefault((start, length), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in best.items())


def test_runs_equal_their_definition():
    rng = np.random.default_rng(11)
    for case in range(600):
        words = list(rng.integers(0, rng.integers(1, 5) + 1, rng.integers(0, 60)))
        if case % 3 == 0:  # a repeated stretch inside other words
            words = words[:20] + list(rng.integers(0, 9, rng.integers(1, 15))) * int(rng.integers(2, 6)) + words[20:]
        got = periodic_runs(np.array(words, np.uint64))
        assert sorted(got) == runs_by_definition(words), words


def test_long_run_of_one_word():
    words = np.zeros(50_000, np.uint64)
    assert periodic_runs(words) == [(0, 50_000, 1)]


# Made up for the test: NULL, empty, blank, repeated rows, odd white space, other scripts.
TEXTS = [
    (1, None), (2, ""), (3, " \n"), (4, "la " * 20), (4, "la " * 20), (5, "one  two\n" * 7 + "end"),
    (6, "犬 と 猫 が " * 4 + "終"), (None, "no id"), (7, "a b c d e f g h i j k l m n"),
]


def test_collapsed_texts(spark):
    rows = find_periodic_runs(spark.createDataFrame([(*t, 5) for t in TEXTS], "doc_id long, text string, runs int")).collect()
    assert len(rows) == len(TEXTS)
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.n_dropped, r.collapsed_text.split()) for r in rows)
    want = []
    for doc_id, text in TEXTS:
        words = (text or "").split()
        runs = runs_by_definition(words)
        gone = {i for s, length, p in runs for i in range(s + p, s + length)}
        want.append((str(doc_id), len(words), runs, len(gone), [w for i, w in enumerate(words) if i not in gone]))
    assert got == sorted(want)
    assert len(word_hashes(np.frombuffer("犬 と".encode(), np.uint8))) == 2


def test_no_documents(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
