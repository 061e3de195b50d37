"""Runs of repeated words against a search over every start and period."""

from __future__ import annotations

import random

import numpy as np

from tablescope.llm.periodic_runs import find_runs, periodic_runs


def every_run(words) -> list[tuple[int, int, int]]:
    """All runs by trying each period on the whole text, smallest first."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = None
        for i in range(n - q + 1):
            same = i < n - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= 4 * q:
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def some_texts():
    rng = random.Random(5)
    yield from ([], ["a"], ["a"] * 4, ["a"] * 6, ["a"] * 301, ["a", "b"] * 50)
    nested = (["a"] * 8 + ["b"]) * 5 + ["c"]
    yield from (nested, nested * 4, (["x"] + nested) * 5 + nested[:7])
    for _ in range(400):
        text: list[str] = []
        while len(text) < rng.choice([20, 60, 200]):
            block = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 17, 31]))]
            text += (block * rng.randint(1, 9))[: rng.randint(1, 150)]
        yield text


def test_runs_equal_those_of_every_start_and_period(spark):
    given = list(some_texts())
    docs = spark.createDataFrame([(i, " \n".join(words), "x") for i, words in enumerate(given)], "doc_id long, text string, runs string")
    for r in periodic_runs(docs.repartition(3)).collect():
        words = given[r.doc_id]
        want = [run for run in every_run(words) if run[1] >= 6]
        assert [(x.start, x.length, x.period) for x in r.runs] == want, words
        again = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in again) and r.n_words == len(words)


def test_a_long_text_of_one_long_round(spark):
    rng = np.random.default_rng(1)
    part = rng.integers(0, 2**60, 30_000).astype(np.uint64)
    codes = np.concatenate([part[:77], np.tile(part, 5)[:130_000], part[:5], np.zeros(100_000, np.uint64)])
    assert (77, 130_000, 30_000) in map(tuple, find_runs(codes, len(codes)).tolist())
    assert (130_082, 100_000, 1) in map(tuple, find_runs(codes, len(codes)).tolist())


def test_null_empty_and_repeated_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (None, "a " * 9), (4, "A a " * 3), (5, "a " * 9), (5, "a " * 9)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, len(r.runs), r.collapsed) for r in found) == [
        ("1", 0, 0, ""), ("2", 0, 0, ""), ("3", 0, 0, ""), ("4", 6, 0, "A a A a A a"), ("5", 9, 1, "a"), ("5", 9, 1, "a"), ("None", 9, 1, "a"),
    ]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
