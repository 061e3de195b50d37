"""Fill-in-middle examples made by moving compressed frames.

A text is stored as independent zstandard frames, with the number of tokens before
each. To move a middle part to the end, only the frames that hold the two cuts are
decompressed; all others move as they are. Frames set side by side are one valid
zstandard stream, so the result can be read by any reader of that format.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens per frame.
FRAME_TOKENS = 1_024
#: What goes before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are transformed, and of those the ones that begin with the suffix.
TRANSFORMED, SUFFIX_FIRST = 50, 80

_SPACES = np.isin(np.arange(256), np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8))
_FRAMES = "id long, n_tokens long, marked boolean, before array<long>, frames array<binary>"
_MOVED = "id long, n_tokens long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def token_ends(data: bytes) -> np.ndarray:
    """Byte offsets at which tokens end.

    A token is a word with the white space before it; white space at the end of the
    text is a token of its own.
    """
    spaces = _SPACES[np.frombuffer(data, np.uint8)]
    if not len(spaces):
        return np.empty(0, np.int64)
    ends = np.flatnonzero(~spaces[:-1] & spaces[1:]) + 1
    return np.append(ends, len(data))


def _length(data: bytes) -> int:
    """Code points of a piece of UTF-8."""
    return len(data.decode())


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        rows = []
        for doc, text in zip(*batch.columns):
            data = (text.as_py() or "").encode()
            ends = token_ends(data)
            starts = np.append(0, ends)[:-1][::FRAME_TOKENS].tolist()
            frames = [pack(data[a:b]) for a, b in zip(starts, starts[1:] + [len(data)])]
            marked = any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE))
            rows.append((doc.as_py(), len(ends), marked, list(range(0, len(ends), FRAME_TOKENS)), frames))
        types = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.binary()))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "n_tokens", "marked", "before", "frames"])


def store_frames(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text as compressed frames of ``FRAME_TOKENS`` tokens.

    docs: an integer id and a text per row; other columns are ignored. Returns one row
    per input row: id, n_tokens, marked (the text has one of the marks), before (tokens
    before each frame) and frames. Null and empty texts have no frames.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_store, _FRAMES)


def choices(doc: int | None, tokens: int, seed: int) -> tuple[int, int, int, int]:
    """A document's two cuts in tokens, in order, and its draws from 0 to 99 for the two percentages."""
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    a, b, transform, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (tokens + 1), b % (tokens + 1)))
    return low, high, transform % 100, order % 100


class _Stored:
    """One text in frames, from which runs of tokens are cut."""

    def __init__(self, tokens: int, before: list[int], frames: list[bytes]):
        self.tokens, self.before, self.frames = tokens, before, frames
        self._open: tuple[int, bytes, np.ndarray] | None = None

    def _opened(self, frame: int) -> tuple[bytes, np.ndarray]:
        if not self._open or self._open[0] != frame:
            data = zstandard.decompress(self.frames[frame])
            self._open = (frame, data, np.append(0, token_ends(data)))
        return self._open[1:]

    def run(self, start: int, end: int) -> list[bytes]:
        """Frames that hold the tokens from ``start`` up to ``end``; whole frames are taken as they are."""
        out = []
        while start < end:
            frame = bisect_right(self.before, start) - 1
            first = self.before[frame]
            last = self.before[frame + 1] if frame + 1 < len(self.before) else self.tokens
            upto = min(end, last)
            if (start, upto) == (first, last):
                out.append(self.frames[frame])
            else:
                data, ends = self._opened(frame)
                out.append(zstandard.compress(data[ends[start - first] : ends[upto - first]]))
            start = upto
        return out


def _move(seed: int, transformed: int, suffix_first: int):
    marks = {mark: zstandard.compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    chars = lambda frames: sum(_length(zstandard.decompress(frame)) for frame in frames)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, tokens, marked, before, frames in zip(*(c.to_pylist() for c in batch.columns)):
                low, high, transform, order = choices(doc, tokens, seed)
                if not tokens or marked or transform >= transformed:
                    rows.append((doc, tokens, "plain", None, None, frames))
                    continue
                text = _Stored(tokens, before, frames)
                prefix, middle, suffix = text.run(0, low), text.run(low, high), text.run(high, tokens)
                first, second = [marks[PREFIX], *prefix], [marks[SUFFIX], *suffix]
                form = "spm" if order < suffix_first else "psm"
                moved = second + first if form == "spm" else first + second
                rows.append((doc, tokens, form, chars(prefix), chars(middle), [*moved, marks[MIDDLE], *middle]))
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            columns = list(zip(*rows)) or [()] * 6
            names = ["id", "n_tokens", "form", "prefix_chars", "middle_chars", "frames"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def fill_in_middle(stored: DataFrame, seed: int = 42, transformed: int = TRANSFORMED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Move a middle part of stored texts to their end.

    stored: the result of ``store_frames``, best written to a table first. Each text is
    cut at two token borders that depend on the seed and the id alone. Returns one row
    per input row: id, n_tokens, form, prefix_chars, middle_chars and frames, the
    result as compressed frames. Forms:

    - plain: the text as it is. So are empty texts, those that already have a mark, and
      all but ``transformed`` percent of the others; their lengths are null
    - psm: prefix, suffix and middle, each after its mark
    - spm: suffix, prefix and middle; ``suffix_first`` percent of the transformed texts

    Rows with a repeated id are cut alike if their texts are equal; rows with a null id
    draw as if it were empty. An empty table gives an empty result.
    """
    return stored.select("id", "n_tokens", "marked", "before", "frames").mapInArrow(_move(seed, transformed, suffix_first), _MOVED)


def restored_order(form: str, frames: list[bytes]) -> list[bytes]:
    """The frames of the original text, in order, from those of a result.

    A mark is a whole frame, and no other frame of a transformed text holds one.
    """
    if form == "plain":
        return frames
    parts: dict[bytes, list[bytes]] = {}
    marks = {zstandard.compress(mark): mark for mark in (PREFIX, SUFFIX, MIDDLE)}
    for frame in frames:
        if frame in marks:
            part = parts.setdefault(marks[frame], [])
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    join = lambda frames: b"".join(map(zstandard.decompress, frames)).decode()
    for batch in batches:
        ids, forms, frames = (c.to_pylist() for c in batch.columns)
        columns = [pa.array(ids, pa.int64()), pa.array(map(join, frames), pa.string()), pa.array(map(join, map(restored_order, forms, frames)), pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "original"])


def texts(moved: DataFrame) -> DataFrame:
    """The results of ``fill_in_middle`` as text: id, text and original, the text put back in order."""
    return moved.select("id", "form", "frames").mapInArrow(_texts, "id long, text string, original string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(frames: list[bytes]) -> str:
        state = hashlib.sha256()
        for frame in frames:
            state.update(zstandard.decompress(frame))
        return state.hexdigest()

    for batch in batches:
        rows = [(*row[:5], digest(row[5]), digest(restored_order(row[2], row[5]))) for row in zip(*(c.to_pylist() for c in batch.columns))]
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
        names = ["id", "n_tokens", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
        columns = list(zip(*rows)) or [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def digests(moved: DataFrame) -> DataFrame:
    """The results of ``fill_in_middle`` with SHA-256 digests in place of frames.

    output_sha256 is that of the result, restored_sha256 that of the text put back in
    order. Frames are streamed one by one, so no text is held whole.
    """
    columns = "id long, n_tokens long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return moved.select("id", "n_tokens", "form", "prefix_chars", "middle_chars", "frames").mapInArrow(_digests, columns)
