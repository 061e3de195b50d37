"""Packed pieces put together again, and the limits of a sequence."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablescope.llm.packing import Limits, pack
from tablescope.llm.word_tokens import WordTokens

ODD = [
    None, "", " ", "Hello, world. It's ok", "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ K", "été ́a", "a.b ...,. x!. don'today 's",
    "tab\tand\x0bothers here x\x1cy\x85z", "12 3a4 ½ ٣", "<|endoftext|> a<|startoftext|>b", "日本語 テスト。", "🙂👍🏽 é́", "x" * 300, "word. " * 9000,
    "\u09ac\u09be\u09dc\u09bf \u09a8\u09df", "\u03aa\u0301 a", "a\u1ac2\u0652 B", "CAFE\u0301 x",
]


def library_ids(folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_by_word_ids_equal_the_librarys(tokenizers_folder):
    words = WordTokens(os.path.join(tokenizers_folder, "word_bpe_49k.json"))
    for text, ids in zip(ODD, library_ids(tokenizers_folder, ODD)):
        assert np.frombuffer(words.of(text), "<u4").tolist() == ids, text


def sequences(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.offset):
        found[r.sequence_id].append(r)
    for pieces in found.values():
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces[:-1]]).tolist()
    return found


def test_every_id_lies_in_one_piece(texts, tokenizers_folder):
    given = ODD * 12
    rows = pack(texts(given)).collect()
    docs = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(docs[r.doc_id]) == 4 * r.start and zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        docs[r.doc_id] += r.ids
        assert r.doc_tokens * 4 >= len(docs[r.doc_id])
    assert [np.frombuffer(docs[i], "<u4").tolist() for i in range(len(given))] == [x + [2] for x in library_ids(tokenizers_folder, given)]
    lengths = [sum(p.length for p in pieces) for pieces in sequences(rows).values()]
    assert max(lengths) == 4096 and all(n & (n - 1) == 0 for n in lengths)


def test_segment_and_loss_limits(spark):
    rows = [(i, "one two three", "what is the question here") for i in range(300)]  # invented prompts and answers
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    limits = Limits(tokens=64, segments=5, loss_tokens=20)
    found = sequences(pack(docs, prompt_column="prompt", limits=limits).collect())
    loss = lambda p: max(0, p.start + p.length - max(p.start, 5))
    for pieces in found.values():
        assert sum(p.length for p in pieces) <= 64 and len(pieces) <= 5 and sum(map(loss, pieces)) <= 20
    assert sum(p.length for x in found.values() for p in x) == 300 * 9


def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(3_000).selectExpr("id as doc_id", "'a few words' as text").coalesce(1)
    found = sequences(pack(docs, limits=Limits(segments=4096)).collect())
    lengths = [sum(p.length for p in pieces) for pieces in found.values()]
    assert sum(lengths) == 3_000 * 4 and lengths.count(4096) == 2 and all(n & (n - 1) == 0 for n in lengths)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
