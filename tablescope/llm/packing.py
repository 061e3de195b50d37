"""Packing token sequences of many documents into training sequences of one length.

Vector bin packing: a sequence has room for so many tokens, so many segments and
so many loss-bearing tokens (those that count in training: in instruction data
the answer, not the prompt). Pieces go where their needs point the same way as
the room that is left, measured by a dot product.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.word_tokens import WordTokens, vocabulary_file


@dataclass(frozen=True)
class Limits:
    """What one training sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Piece:
    """A run of one document's tokens; those from ``loss_from`` on (in the document) bear loss."""

    row: int
    start: int
    length: int
    loss_from: int

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.loss_from))

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return (
            Piece(self.row, self.start, length, self.loss_from),
            Piece(self.row, self.start + length, self.length - length, self.loss_from),
        )

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit into so much room."""
        free = max(0, self.loss_from - self.start)
        return min(self.length, tokens, free + loss)


def fill(pieces: list[Piece], limits: Limits, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences from ``pieces``; returns them and the pieces left over.

    Each sequence starts with the longest piece, then takes the fitting piece with
    the largest dot product of needs and remaining room, and at last the head of a
    piece that has to be cut. Unless ``last``, filling stops when the pieces no
    longer make up a whole sequence; the rest is to be packed with later pieces. At
    the end of the data, the rest is cut into sequences whose lengths are powers of
    two, which need no padding.
    """
    room_of = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pieces = sorted(pieces, key=lambda p: -p.length)
    needs = np.array([[p.length, 1, p.loss] for p in pieces], float).reshape(-1, 3)
    unused, left = np.ones(len(pieces), bool), sum(p.length for p in pieces)
    sequences: list[list[Piece]] = []
    first = 0
    while left and (last or left >= limits.tokens):
        size = limits.tokens if left >= limits.tokens else 1 << (left.bit_length() - 1)
        room, chosen = np.minimum(room_of, [size, limits.segments, limits.loss_tokens]), []
        while room[0] > 0 and room[1] > 0 and unused.any():
            while not unused[first]:
                first += 1
            fits = unused[first:] & (needs[first:] <= room).all(axis=1)
            if fits.any():
                best = first + int(np.argmax(np.where(fits, needs[first:] @ (room / room_of**2), -1.0)))
                taken = pieces[best]
                unused[best] = False
            else:  # cut the longest piece; its tail stays in its place
                taken, rest = pieces[first].cut(length := pieces[first].fitting(int(room[0]), int(room[2])))
                if not length:
                    break
                pieces[first], needs[first] = rest, (rest.length, 1, rest.loss)
            chosen.append(taken)
            room -= (taken.length, 1, taken.loss)
            left -= taken.length
        sequences.append(chosen)
    return sequences, [p for p, free in zip(pieces, unused) if free]


#: Pieces and tokens that are packed together.
BATCH_PIECES, BATCH_TOKENS = 2_000, 1_500_000

PACKED = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def _pack(path: str, end_id: int, limits: Limits, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokens(path), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        rows: dict[int, tuple[int | None, bytes]] = {}
        pieces: list[Piece] = []
        size = number = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal pieces, rows, sequence, size
            sequences, pieces = fill(pieces, limits, last)
            out = []
            for chosen in sequences:
                offset = 0
                for p in chosen:
                    doc, ids = rows[p.row]
                    part = ids[4 * p.start : 4 * (p.start + p.length)]
                    out.append((doc, p.start, p.length, zlib.crc32(part), len(ids) // 4, sequence, offset, part if with_ids else None))
                    offset += p.length
                sequence += 1
            rows = {p.row: rows[p.row] for p in pieces}
            size = sum(p.length for p in pieces)
            columns = list(zip(*out)) or [()] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 7 else pa.int64()) for i, c in enumerate(columns)],
                names=[x.split()[0] for x in PACKED.split(", ")],
            )

        for batch in batches:
            for doc, text, loss_text in zip(*(c for c in batch.columns)):
                prompt = words.of(loss_text.as_py()) if loss_text.is_valid else b""
                ids = prompt + words.of(text.as_py()) + end
                rows[number] = (doc.as_py(), ids)
                pieces.append(Piece(number, 0, len(ids) // 4, len(prompt) // 4))
                number, size = number + 1, size + len(ids) // 4
                if len(pieces) >= BATCH_PIECES or size >= BATCH_TOKENS:
                    yield packed(False)
        yield packed(True)

    return run


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
    limits: Limits = Limits(),
    with_ids: bool = True,
) -> DataFrame:
    """Pack all texts into training sequences within ``limits``.

    docs: an integer id and a text per row, and for instruction data a prompt that
    goes before the text and bears no loss; other columns are ignored. Each row's
    ids are those of the prompt and the text by the tokenizer file, then ``end_id``.

    Returns one row per piece: the id column, start (the row's ids before the
    piece), length, ids_crc32 (of the little-endian 32-bit ids), doc_tokens (all ids
    of the row), sequence_id, offset (ids before it in the sequence) and ids (unless
    ``with_ids`` is off). Every id lies in exactly one piece. Sequences are full, but
    for a few at the end of each task whose lengths are powers of two, and those
    that reach the segment or loss limit first.

    Null and empty texts have only the end id. Rows with a null id or a repeated id
    are packed like others. An empty table gives an empty result. Each task packs
    the rows it reads, a batch at a time, with no shuffle; rerun tasks read the same
    rows and give the same sequences.
    """
    prompt = F.col(prompt_column).cast("string") if prompt_column else F.lit(None).cast("string")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), prompt.alias("prompt"))
    out = rows.mapInArrow(_pack(tokenizer or vocabulary_file("word_bpe_49k.json"), end_id, limits, with_ids), PACKED)
    out = out.withColumnRenamed("id", id_column)
    return out if with_ids else out.drop("ids")
