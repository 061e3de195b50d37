"""Fill-in-middle results against a plain loop over tokens, and texts put back in order."""

from __future__ import annotations

import hashlib
import random
import re

import zstandard

from tablescope.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, frames int"


def plain_loop(doc, text):
    """(form, prefix length, middle length, output) by the definition, on whole strings."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def some_rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aé🙂<>PSM \x1c") for _ in range(rng.randint(1, 5)))
    text = lambda n: "".join(rng.choice([" ", "\n", "\t \r", ""]) + word() for _ in range(n)) + rng.choice(["", " ", "\n\n"])
    texts = [None, "", " ", "\n \t", "one", " one ", "a <P> b c", "a <S", "x" * 50_000, *(text(rng.choice([3, 40, 3_000])) for _ in range(120))]
    return [*enumerate(texts), (None, "no id " * 30), (None, None), (3, "same id twice"), (3, "same id twice")]


def test_results_equal_a_plain_loop(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    moved = fill_middle.fill_in_middle(fill_middle.store_frames(docs))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc, text in rows:
        n, form, prefix, middle, output = plain_loop(doc, text)
        want.append((doc, n, form, prefix, middle, sha(output), sha(text or "")))
    assert {row[2] for row in want} == {"plain", "psm", "spm"}
    assert sorted(map(str, map(tuple, fill_middle.digests(moved).collect()))) == sorted(map(str, want))
    read = fill_middle.texts(moved).collect()
    assert sorted(map(str, map(tuple, read))) == sorted(str((doc, plain_loop(doc, text)[4], text or "")) for doc, text in rows)


def test_frames_are_one_zstandard_stream_and_cuts_open_few_of_them(spark):
    text = " ".join(f"word{i}" for i in range(20_000))
    docs = spark.createDataFrame([(i, text) for i in range(8)], "doc_id long, text string")
    stored = fill_middle.store_frames(docs)
    moved = {r.id: r for r in fill_middle.fill_in_middle(stored, transformed=100).collect()}
    for r in stored.collect():
        assert r.before == list(range(0, 20_000, fill_middle.FRAME_TOKENS))
        assert len(set(r.frames) - set(moved[r.id].frames)) <= 2
        whole = zstandard.ZstdDecompressor().stream_reader(b"".join(moved[r.id].frames), read_across_frames=True).read()
        assert len(whole) == len(text) + 9


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.digests(fill_middle.fill_in_middle(fill_middle.store_frames(docs))).count() == 0
