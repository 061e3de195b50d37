"""Token files: exact round trips, and code lengths against plain Huffman coding."""

from __future__ import annotations

import heapq
import tracemalloc
import zlib

import numpy as np
import pytest

from tablescope.llm import token_files
from tablescope.llm.huffman import Codebook, code_lengths
from tablescope.workspace import work_path
from tests.llm.test_packing import ODD, library_ids


def huffman_bits(counts):
    """Total bits of an unrestricted Huffman code, by joining the two lightest again and again."""
    heap, total = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        total += joined
        heapq.heappush(heap, joined)
    return total


@pytest.mark.parametrize("seed", range(4))
def test_code_lengths_are_optimal_and_bounded(seed):
    counts = np.random.default_rng(seed).zipf(1.4, 500) % 100_000 * (np.arange(500) % 5 > 0)
    lengths = code_lengths(counts, 40).astype(int)
    assert (lengths * counts).sum() == huffman_bits(counts.tolist())
    short = code_lengths(counts, 9).astype(int)
    assert short.max() == 9 and sum(2.0 ** -x for x in short if x) <= 1 and ((short > 0) == (counts > 0)).all()


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 5000])
def test_decoding_gives_the_ids_back(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 700
    book = Codebook(code_lengths(np.bincount(ids, minlength=700), 12))
    runs, data = book.encode(ids)
    assert book.decode(size, runs, data).tolist() == ids.tolist()


@pytest.mark.parametrize("block", [1_000_000, 50])
def test_documents_come_back_in_order(spark, texts, tokenizers_folder, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    given = ODD * 3
    files = token_files.write_tokens(texts(given, start=-5), work_path(spark, "test-tokens"))
    rows = sorted(token_files.read_tokens(files).collect(), key=lambda r: r.start)
    want = [x + [1] for x in library_ids(tokenizers_folder, given)]
    assert [r.doc_id for r in rows] == list(range(-5, len(given) - 5))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0] + [len(x) for x in want[:-1]]).tolist()
    assert all(r.n_tokens == len(x) and r.ids_crc32 == zlib.crc32(r.ids) for r, x in zip(rows, want))


def test_null_and_repeated_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a"), (4, "b"), (4, "b"), (2, None)], schema)
    rows = token_files.read_tokens(token_files.write_tokens(docs, work_path(spark, "test-tokens"))).collect()
    assert [(r.doc_id, r.n_tokens) for r in sorted(rows, key=lambda r: r.start)] == [(None, 2), (2, 1), (4, 2), (4, 2)]
    files = token_files.write_tokens(docs.limit(0), work_path(spark, "test-tokens"))
    assert token_files.read_tokens(files).count() == 0


def test_a_block_takes_little_memory():
    ids = np.arange(token_files.BLOCK_IDS) % 700
    book = Codebook(code_lengths(np.bincount(ids), 12))
    tracemalloc.start()
    try:
        book.encode(ids)
        assert tracemalloc.get_traced_memory()[1] < 25_000_000
    finally:
        tracemalloc.stop()
