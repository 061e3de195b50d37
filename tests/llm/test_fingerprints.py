"""Fingerprints of edited texts, and neighbours against a plain loop."""

from __future__ import annotations

import hashlib
import random

from tablescope.llm.fingerprints import LEAST, MOST, compare_neighbours, containment, cuts, fingerprint, written


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklé") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_neighbours_equal_a_plain_loop(spark):
    rng = random.Random(3)
    rows = {i * 7 - 50: prose(rng, rng.choice([0, 1, 3, 40, 700])) for i in range(60)}
    rows |= {5000: None, 5001: "", 5002: "🙂é", 5003: rows[-50], 5004: rows[-50], 9_000_000: "z" * 30_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, part string").repartition(5)
    got = {r.doc_id: r for r in compare_neighbours(docs).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = rows[i] or "", rows[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (written(fingerprint(text)), written(fingerprint(edited)))
        assert r.near_edited == containment(fingerprint(text), fingerprint(edited)) and r.near_next == containment(fingerprint(text), fingerprint(other))
    assert got[5004].near_next == 1.0


def test_chunks_survive_shifts():
    rng = random.Random(4)
    text = prose(rng, 3000)
    ends = cuts(text.encode())
    lengths = [b - a for a, b in zip([0] + ends, ends)]
    assert ends[-1] == len(text.encode()) and max(lengths) <= MOST and min(lengths[:-1]) >= LEAST
    shifted = "some new words " + text[: len(text) // 2] + "!" + text[len(text) // 2 :]
    assert containment(fingerprint(text), fingerprint(shifted)) > 0.95
    half = fingerprint(text[: len(text) // 2])
    assert containment(half, fingerprint(text)) > 0.98 and 0.45 < containment(fingerprint(text), half) < 0.55
    assert containment(fingerprint(text), fingerprint(prose(rng, 3000))) < 0.01


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert compare_neighbours(spark.createDataFrame([], schema)).count() == 0
    one = compare_neighbours(spark.createDataFrame([(3, "abcd")], schema)).first()
    assert (one.doc_id, one.edited_sha256) == (3, hashlib.sha256(b"abab").hexdigest())
    rows = compare_neighbours(spark.createDataFrame([(None, "ab"), (2, "xy"), (2, "xy"), (7, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 2), (2, 2), (2, 2), (7, 0)]
