"""Token ids of a corpus in compact binary files, and back.

A file is a sequence of blocks; a block holds whole documents and decodes on its
own:

    documents  uint32
    ids        uint32
    doc ids    int64 each
    lengths    uint32 each, in ids
    runs       uint16 for every 64 ids: the bits that their codes take
    codes      canonical Huffman codes, highest bit first, in whole 32-bit words

All numbers but the codes are little-endian. The code lengths come from the id
counts of the whole corpus and lie beside the files, in ``code_lengths``: one byte
per id. The index table lists each block's file, offset, length and position.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.files import NewFile, read_range, read_whole
from tablescope.llm.huffman import RUN, Codebook, code_lengths
from tablescope.llm.storage import saved
from tablescope.llm.word_tokens import WordTokens, vocabulary_file

#: Ids per block, but for a single longer document; bits of a code at most.
BLOCK_IDS, LONGEST_CODE = 250_000, 18
#: Stands for a null document id in a file.
NO_ID = -(2**63)


@dataclass(frozen=True)
class TokenFiles:
    """Written token files: the table of blocks and the file of code lengths."""

    index: DataFrame
    code_lengths: str


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, press = WordTokens(path), np.array([end_id], "<u4").tobytes(), zstandard.ZstdCompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids = [np.frombuffer(words.of(text.as_py()) + end, "<u4") for text in batch.column(1)[at : at + 500]]
                # Low halves first, then the high ones, which are mostly 0 and take no room.
                halves = [press.compress(x.view("<u2").reshape(-1, 2).T.tobytes()) for x in ids]
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + 500], pa.array(halves, pa.binary())], names=["id", "halves"])

    return run


def _ids(halves: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(halves), "<u2").reshape(2, -1).T).view("<u4").ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for halves in batch.column(0):
            found = np.bincount(_ids(halves.as_py()), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["token", "n"])


def _codebook(path: str) -> Codebook:
    return Codebook(np.frombuffer(read_whole(path), np.uint8))


def _write(folder: str, lengths_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = _codebook(lengths_file)
        file, part, start = None, TaskContext.get().partitionId(), 0
        docs: list[int] = []
        ids: list[np.ndarray] = []
        held = 0
        rows = []

        def block() -> None:
            nonlocal docs, ids, held, start, file
            file = file or NewFile(folder, ".tokens")
            runs, codes = book.encode(np.concatenate(ids))
            data = b"".join(
                [np.array([len(docs), held], "<u4").tobytes(), np.array(docs, "<i8").tobytes(), np.array([len(x) for x in ids], "<u4").tobytes(), runs.astype("<u2").tobytes(), codes]
            )
            rows.append((part, file.path, file.write(data), len(data), held, start))
            start += held
            docs, ids, held = [], [], 0

        for batch in batches:
            for doc, halves in zip(batch.column(0), batch.column(1)):
                docs.append(doc.as_py())
                ids.append(_ids(halves.as_py()))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    block()
        if docs:
            block()
        if file:
            file.close()
        columns = list(zip(*rows)) or [()] * len(_INDEX)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _INDEX)], schema=_INDEX)

    return run


_INDEX = pa.schema([("part", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("ids", pa.int64()), ("start", pa.int64())])


def write_tokens(
    docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, end_id: int = 1
) -> TokenFiles:
    """Tokenize all texts and write their ids to files in ``folder``, by ascending document id.

    docs: an integer id and a text per row; other columns are ignored. A document's
    ids are its text's by the tokenizer file, then ``end_id``; a null or empty text
    has only that. Rows that repeat an id are written one after the other, and rows
    with a null id before all others. An empty table gives no blocks.
    """
    text = F.col(text_column).cast("string").alias("text")
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), text)
    tokenize = _tokenize(tokenizer or vocabulary_file("word_bpe_49k.json"), end_id)
    tokens = saved(rows.mapInArrow(tokenize, "id long, halves binary"), "tokens")

    counted = tokens.select("halves").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counted = counted.toPandas()  # a row per id of the vocabulary at most
    counts = np.zeros(int(counted.token.max()) + 1 if len(counted) else 1, np.int64)
    counts[counted.token.to_numpy(np.int64)] = counted.n.to_numpy(np.int64)
    lengths = NewFile(folder, ".code_lengths")
    lengths.write(code_lengths(counts, LONGEST_CODE).tobytes())
    lengths.close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = tokens.repartitionByRange(parts, "id").sortWithinPartitions("id")
    columns = "part int, file string, offset long, length long, ids long, start long"
    blocks = saved(dealt.mapInArrow(_write(folder, lengths.path), columns), "token-blocks")
    # Each task counts its ids from 0; the totals, one row a task, say where it begins.
    totals = blocks.groupBy("part").agg(F.sum("ids").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    index = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return TokenFiles(index.select("file", "offset", "length", "ids", "start"), lengths.path)


def _read(lengths_file: str, id_column: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = _codebook(lengths_file)
        for batch in batches:
            for row in batch.to_pylist():
                data = read_range(row["file"], row["offset"], row["length"])
                count, size = np.frombuffer(data, "<u4", 2).tolist()
                docs = np.frombuffer(data, "<i8", count, 8)
                sizes = np.frombuffer(data, "<u4", count, 8 + 8 * count).astype(np.int64)
                runs = np.frombuffer(data, "<u2", -(-size // RUN), at := 8 + 12 * count).astype(np.int64)
                ids = book.decode(size, runs, data[at + 2 * len(runs) :]).astype("<u4")
                ends = np.cumsum(sizes)
                parts = [ids[end - n : end].tobytes() for end, n in zip(ends, sizes)]
                columns = [
                    pa.array(docs, mask=docs == NO_ID),
                    pa.array(row["start"] + ends - sizes),
                    pa.array(sizes),
                    pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                    pa.array(parts if with_ids else [None] * count, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[id_column, "start", "n_tokens", "ids_crc32", "ids"])

    return run


def read_tokens(files: TokenFiles, id_column: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Read token files back, one row per document.

    Returns the id column, start (ids of all documents before it), n_tokens, ids_crc32
    and ids (little-endian unsigned 32-bit integers; left out unless ``with_ids``).
    Blocks are dealt out over all tasks, and each is read with one range request.
    """
    parts = int(files.index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = f"`{id_column}` long, start long, n_tokens long, ids_crc32 long, ids binary"
    docs = files.index.repartition(parts, "file", "offset").mapInArrow(_read(files.code_lengths, id_column, with_ids), columns)
    return docs if with_ids else docs.drop("ids")
