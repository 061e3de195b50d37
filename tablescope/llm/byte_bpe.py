"""Byte-level BPE with sentencepiece: a model written straight from a rank file.

A rank file lists byte strings in the order in which they were merged. As a
sentencepiece BPE model, every byte becomes one character, every byte string a
piece, and a piece's score is its negative rank, so that the library merges the
same pairs in the same order. Texts are not normalized. Decoding maps each id back
to its bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.word_tokens import byte_characters, vocabulary_file

#: Where texts are split before merging: the public pattern that belongs to the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    found = {int(rank): base64.b64decode(piece) for piece, rank in pairs}
    return [found[rank] for rank in range(len(found))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """A protocol-buffer field: a message or string, an integer, or a 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(ranks: list[bytes]) -> bytes:
    """A serialized sentencepiece BPE model whose piece ids are the ranks.

    The format wants a piece for unknown input; it comes last and is never used, as
    every byte has a piece.
    """
    characters = byte_characters()
    spelled = ("".join(characters[b] for b in piece).encode() for piece in ranks)
    pieces = b"".join(_field(1, _field(1, piece) + _field(2, -float(rank))) for rank, piece in enumerate(spelled))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(ranks)))  # model type BPE, id of the unknown piece
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return pieces + unknown + trainer + normalizer


class ByteBpe(dict):
    """Encoder and decoder; remembers the ids of parts of texts, up to a bound on memory."""

    LIMIT = 800_000

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.split = regex.compile(SPLIT).findall
        self.characters = dict(enumerate(byte_characters()))
        pieces = [self.processor.id_to_piece(i) for i in range(len(ranks))]
        byte_of = {character: byte for byte, character in self.characters.items()}
        self.bytes_of = [bytes(byte_of[c] for c in piece) for piece in pieces]

    def __missing__(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(self.characters)
        ids = np.array(self.processor.encode(spelled), "<u4").tobytes()
        if len(part) < 100:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self) > self.LIMIT:
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [bpe.decode(ids.as_py() or b"") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["id", "ids", "decoded"])

    return run


def encode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks: str | None = None) -> DataFrame:
    """Encode every text: the id column and ids (little-endian unsigned 32-bit integers).

    Null and empty texts have no ids. Rows are independent: null and repeated ids come
    back as given, other columns are ignored, an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_encode(ranks or vocabulary_file("byte_bpe_50k.tiktoken")), "id long, ids binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, id_column: str = "doc_id", ids_column: str = "ids", ranks: str | None = None) -> DataFrame:
    """Decode every row's ids: the id column, ids and decoded (bytes). Null ids decode to no bytes."""
    rows = encoded.select(F.col(id_column).cast("long").alias("id"), F.col(ids_column).alias("ids"))
    path = ranks or vocabulary_file("byte_bpe_50k.tiktoken")
    return rows.mapInArrow(_decode(path), "id long, ids binary, decoded binary").withColumnRenamed("id", id_column)
