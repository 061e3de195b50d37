"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with period q (words q apart are equal, for no smaller
q) that goes through at least four rounds and that no neighbouring word extends.

Runs are found with string synchronising sets, one for each power of two. The set of
scale t holds positions picked by hashes of the t words at each place, so that equal
surroundings of 2t words are picked alike. A run with a period from t up to 2t then has
two picked positions, one period apart, with equal surroundings and none of that kind
between them. Such neighbours propose a period, and comparing block hashes gives the
run's ends. Where the text has a period far below t, hashes tie and nothing is picked:
those regions are the runs that smaller scales have found already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.words import mix, word_codes

#: Rounds that a run has at least, and its least number of words.
ROUNDS, LEAST_WORDS = 4, 6
#: Words that are searched together; a longer text is searched alone.
CHUNK_WORDS = 250_000

_NONE = np.iinfo(np.uint64).max
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _block_codes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Codes of all blocks of 1, 2, 4, ... words, up to about ``longest``."""
    blocks = [codes]
    while 2 << (len(blocks) - 1) <= longest:
        half, last = 1 << (len(blocks) - 1), blocks[-1]
        blocks.append(mix(last[:-half] * _FACTOR + last[half:]))
    return blocks


def _agreement(blocks: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words from positions a and b on agree; backwards, the words before them."""
    found = np.zeros(len(a), np.int64)
    for level in range(len(blocks) - 1, -1, -1):
        block, size = blocks[level], 1 << level
        going = np.arange(len(a))
        while len(going):
            shift = -found[going] - size if backwards else found[going]
            x, y = a[going] + shift, b[going] + shift
            inside = (x >= 0) & (y < len(block))
            going, x, y = going[inside], x[inside], y[inside]
            going = going[block[x] == block[y]]
            found[going] += size
    return found


def _least_within(values: np.ndarray, scale: int) -> np.ndarray:
    """The least of each value and the ``scale`` (a power of two) ones after it."""
    least, width = values, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:-1], least[1:])


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs of at least ``ROUNDS`` rounds as rows (start, length, period), sorted.

    codes: one 64-bit number per word. Several texts may be searched at once if each is
    followed by a number that occurs nowhere else; ``longest`` is their largest length.
    """
    runs = np.empty((0, 3), np.int64)
    blocks = _block_codes(codes, max(2, longest))
    for level in range(len(blocks) - 1):
        scale = 1 << level
        if ROUNDS * scale > longest:
            break
        # Windows with a period of a quarter of their length or less lie in known runs.
        ranks = mix(blocks[level])
        small = runs[(ROUNDS * runs[:, 2] <= scale) & (runs[:, 1] >= scale)]
        edges = np.zeros(len(ranks) + 1, np.int64)
        np.add.at(edges, small[:, 0], 1)
        np.add.at(edges, small[:, 0] + small[:, 1] - scale + 1, -1)
        ranks[np.cumsum(edges[:-1]) > 0] = _NONE
        least = _least_within(ranks, scale)
        context = blocks[level + 1]
        size = min(len(least), len(context))
        picked = np.flatnonzero(((ranks[:size] == least[:size]) | (ranks[scale : scale + size] == least[:size])) & (least[:size] != _NONE))
        # Neighbours among the picked positions with equal surroundings, one period apart.
        around = context[picked]
        order = np.argsort(around, kind="stable")
        apart = np.diff(picked[order])
        near = np.flatnonzero((around[order][1:] == around[order][:-1]) & (apart >= scale) & (apart < 2 * scale))
        first, period = picked[order][near], apart[near]
        before = _agreement(blocks, first, first + period, backwards=True)
        after = _agreement(blocks, first, first + period, backwards=False)
        found = np.stack([first - before, before + after + period, period], axis=1)
        runs = np.concatenate([runs, np.unique(found[found[:, 1] >= ROUNDS * period], axis=0)])
    # A stretch that was found with several periods has the smallest.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.append(True, ~again)[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunks(texts: pa.Array) -> Iterator[list[tuple[list[bytes], np.ndarray]]]:
    """Words and their codes for runs of neighbouring texts."""
    chunk, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        chunk.append((data.split(), word_codes(data)))
        size += len(chunk[-1][1])
        if size >= CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        ids, row = batch.column(0).to_pylist(), 0
        for chunk in _chunks(batch.column(1)):
            lengths = np.array([len(codes) for _, codes in chunk])
            marks = mix(np.arange(1, len(chunk) + 1, dtype=np.uint64))
            joined = np.concatenate([part for (_, codes), mark in zip(chunk, marks) for part in (codes, mark[None])])
            starts = np.cumsum(lengths + 1) - lengths - 1
            runs = find_runs(joined, int(lengths.max()))
            runs = runs[runs[:, 1] >= LEAST_WORDS]
            owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
            found: list[list[dict]] = [[] for _ in chunk]
            collapsed = []
            for text, (start, length, period) in zip(owner.tolist(), runs.tolist()):
                found[text].append({"start": start - int(starts[text]), "length": length, "period": period})
            for (words, _), own in zip(chunk, found):
                kept = np.ones(len(words), bool)
                for run in own:
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                collapsed.append(b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]).decode())
            columns = [
                pa.array(ids[row : row + len(chunk)], pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, run_type), pa.array(collapsed, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "runs", "collapsed"])
            row += len(chunk)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find all runs of repeated words in every whole text, and the text without the repeats.

    docs: an integer id and a text per row; other columns are ignored. Words are runs of
    characters other than ASCII white space, numbered from 0; case counts. Returns, one
    row per input row:

    - the id column and n_words
    - runs: start, length and period of each run with at least ``ROUNDS`` rounds and
      ``LEAST_WORDS`` words, by start and then period
    - collapsed: the words, joined by single spaces, without those that lie in a run
      after its first round

    Null and empty texts have no words, no runs and an empty collapsed text. Rows with
    null or repeated ids are searched like others. An empty table gives an empty result.
    The time grows with the number of words times the square of its logarithm, however
    often a text repeats itself.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    columns = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_search, columns).withColumnRenamed("id", id_column)
