"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import os

import numpy as np
import tiktoken

from tablescope.llm import byte_bpe
from tests.llm.test_packing import ODD

MORE = ["  two  spaces ", "\n\n\n a\r\n", "I'll we've 'S", "a\x00b\x7f", "def f(x):\n        return x  # ok", "aaaaaaaaaaaaaaaaaaaaaaaaa" * 9, "　全角 ", "!!!!???....", "1234567890"]


def test_ids_equal_tiktokens_and_decode_to_the_text(spark, texts, tokenizers_folder):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={x: i for i, x in enumerate(ranks)}, special_tokens={})
    given = ODD + MORE
    rows = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(texts(given))).collect()}
    assert len(rows) == len(given)
    for i, text in enumerate(given):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library.encode_ordinary(text or ""), text
        assert rows[i].decoded.decode() == (text or "")


def test_null_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    assert byte_bpe.encode(spark.createDataFrame([], schema)).count() == 0
    rows = byte_bpe.encode(spark.createDataFrame([(None, "a"), (None, "a")], schema)).collect()
    assert len(rows) == 2 and rows[0].ids == rows[1].ids
