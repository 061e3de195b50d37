"""Groups of near copies against comparing every pair of texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablescope.llm import near_dedup
from tablescope.llm.graph import components


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent=80):
    """Smallest position that similar texts lead to, by comparing all pairs."""
    sets, group = [shingles(x, width) for x in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), g, i == g) for i, g in enumerate(group)}


def some_texts(seed=5):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = [None, "", " \t\n", "one two", "ONE  two", "one two three", "É é", "é é", "x" * 50_000]
    for edits in (1, 2, 6, 15):  # a base text and copies with more and more changed words
        base = [word() for _ in range(150)]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += rows[10:20] + [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(40)]
    return rows


@pytest.mark.parametrize("width, block", [(4, 2_000_000), (5, 2_000)])
def test_groups_equal_those_of_all_pairs(spark, texts, monkeypatch, width, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rows = some_texts()
    got = near_dedup.near_duplicates(texts(rows), width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, width)
    assert len(got) == len(rows)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "other"), (4, None)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True), (4, 4, True)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for share in (0.2, 0.5, 0.8):
        agree = []
        for _ in range(60):
            codes = rng.integers(0, 2**63, 100, dtype=np.uint64)
            cut = round(100 * share)
            a, b = codes[: 50 + cut // 2], np.concatenate([codes[:cut], codes[50 + cut // 2 :]])
            one, two = near_dedup.signatures([np.sort(a), np.sort(b)])
            agree.append((one == two).mean())
        assert abs(np.mean(agree) - share) < 0.03


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(8, 60)] + [(5, 5), (None, 3)]
    got = components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r.node: r.component for r in got} == {**{x: 100 for x in range(100, 161)}, **{x: 7 for x in range(7, 60)}}
