"""Document fingerprints: digests of content-defined chunks.

A rolling hash of the last bytes decides where a text is cut, so an insertion or a
deletion changes the chunks around it and no others. Which share of one text lies in
another follows from the chunks they have in common, weighted by length.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.words import mix

#: Bytes of a chunk: at least, usually, and at most.
LEAST, NORMAL, MOST = 16, 64, 512
#: The rolling hash covers 16 bytes. A cut needs so many zero bits before the usual length, and after it.
STRICT_BITS, EASY_BITS = 8, 4
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, the last being its length.

    Gear hash with normalised chunking: cuts are rare below the usual length and
    frequent above it, which keeps lengths close together.
    """
    rolled = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        further = rolled.copy()
        further[step:] += rolled[:-step] << np.uint32(step)
        rolled = further
    easy = np.flatnonzero(rolled >> np.uint32(32 - EASY_BITS) == 0)
    strict = (easy[rolled[easy] >> np.uint32(32 - STRICT_BITS) == 0] + 1).tolist()
    easy = (easy + 1).tolist()
    ends, start, size = [], 0, len(data)
    while start < size:
        end = min(start + MOST, size)
        at = bisect_left(strict, start + LEAST)
        if at < len(strict) and strict[at] < start + NORMAL:
            end = strict[at]
        elif (at := bisect_left(easy, start + NORMAL)) < len(easy):
            end = min(end, easy[at])
        ends.append(end)
        start = end
    return ends


def fingerprint(text: str) -> dict[str, int]:
    """Digest (10 hex digits) and length in bytes of every distinct chunk."""
    data, start, found = text.encode(), 0, {}
    for end in cuts(data):
        found[xxhash.xxh64_hexdigest(data[start:end])[:10]] = end - start
        start = end
    return found


def written(found: dict[str, int]) -> str:
    """A fingerprint as text: sorted digest:length items, separated by spaces."""
    return " ".join(f"{digest}:{length}" for digest, length in sorted(found.items()))


def containment(one: dict[str, int], other: dict[str, int]) -> float:
    """Share of one text, by length, whose chunks the other has too; two empty texts are alike."""
    total = sum(one.values())
    return sum(one[digest] for digest in one.keys() & other.keys()) / total if total else float(not other)


def _deal(bounds: list[int]):
    """Send every row to its range of ids; the largest id of a range also ends the next one."""
    edges = np.array(bounds, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids = batch.column(0)[at : at + 1000]
                texts = [press.compress((text.as_py() or "").encode()) for text in batch.column(1)[at : at + 1000]]
                values = ids.to_numpy()
                own = np.searchsorted(edges, values)
                last = np.flatnonzero(edges[np.minimum(own, len(edges) - 1)] == values)
                pick = np.concatenate([np.arange(len(values)), last])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([own, (own[last] + 1) % len(edges)]), pa.int64()),
                        pa.array(np.arange(len(pick)) >= len(values)),
                        ids.take(pa.array(pick)),
                        pa.array(texts, pa.binary()).take(pa.array(pick)),
                    ],
                    names=["part", "copy", "id", "packed"],
                )

    return run


_COLUMNS = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    part = text = found = number = None
    for batch in batches:
        rows = []
        for next_part, copy, next_number, packed in zip(*batch.columns):
            next_text = unpack.decompress(packed.as_py()).decode()
            next_found = fingerprint(next_text)
            if part == next_part.as_py() and text is not None:
                half = len(text) // 2
                edited = text[: len(text) - half] + next_text[:half]
                changed = fingerprint(edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                rows.append((number, len(text), digest, written(found), written(changed), containment(found, changed), containment(found, next_found)))
            part, number, found = next_part.as_py(), next_number.as_py(), next_found
            text = None if copy.as_py() else next_text  # what follows a range's end is not compared again
        fields = [x.split() for x in _COLUMNS.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        columns = list(zip(*rows)) or [()] * len(fields)
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def compare_neighbours(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, and measure it against an edited form and its neighbour.

    docs: an integer id and a text per row; other columns are ignored. A document's
    neighbour is the next one by descending id; after the last comes the first. In the
    edited form, the text's last half (rounded down, in characters) is replaced by as
    many characters from the neighbour's start, or all it has.

    Returns one row per input row: the id column, n_chars, edited_sha256 (hex, of the
    UTF-8 bytes), fingerprint, edited_fingerprint, near_edited and near_next (the share
    of the text that the edited form and the neighbour contain, 0 to 1). Null texts
    count as empty. Rows that repeat an id follow each other in the order of their
    compressed texts; rows with a null id come after all others. A single row is its
    own neighbour. An empty table gives an empty result.

    Ids are cut into ranges at quantiles that are ids themselves, so the first row of
    the next range is known beforehand and can be sent along: one shuffle of compressed
    texts, read in order, with two texts in memory at a time.
    """
    no_id = -(2**63)
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(no_id)).alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (4 * parts) for i in range(1, 4 * parts)]
    found = rows.agg(F.percentile_approx("id", shares, 10_000).alias("bounds"), F.max("id").alias("last")).first()
    bounds = sorted({*(found.bounds or []), found.last if found.last is not None else 0})
    dealt = rows.mapInArrow(_deal(bounds), "part long, copy boolean, id long, packed binary")
    ordered = dealt.repartition(parts, "part").sortWithinPartitions("part", F.col("copy"), F.col("id").desc(), "packed")
    return ordered.mapInArrow(_compare, _COLUMNS).withColumn("id", F.nullif("id", F.lit(no_id))).withColumnRenamed("id", id_column)
