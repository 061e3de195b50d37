"""Words of a text as 64-bit codes, and the codes of word sequences.

A word is a run of characters other than ASCII white space; only A-Z are
lower-cased. Codes depend on the words alone, so they agree between tasks.
"""

from __future__ import annotations

import numpy as np

_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


_SPACES = np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8)
_IN_WORD = ~np.isin(np.arange(256), _SPACES)
#: A random number for every byte at each of the first 64 places of a word.
_PLACED = mix(np.arange(1, 64 * 256 + 1, dtype=np.uint64) * np.uint64(_FACTORS[0]))


def word_codes(data: bytes) -> np.ndarray:
    """One code per word of a UTF-8 text, in order.

    A code sums random numbers for the word's bytes and their places; places from 64
    on use the same numbers with another factor.
    """
    values = np.frombuffer(data, np.uint8)
    in_word = _IN_WORD[values]
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(firsts[-1] + lengths[-1]) - np.repeat(firsts, lengths)
    numbers = _PLACED[(place & 63) << 8 | values[in_word]]
    if lengths.max() > 64:
        numbers *= (2 * (place >> 6) + 1).astype(np.uint64)
    return mix(np.add.reduceat(numbers, firsts) + lengths.astype(np.uint64))


def lower(text: str | None) -> bytes:
    """The text in UTF-8 with only A-Z lower-cased; nothing for a null."""
    return (text or "").encode().lower()


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """One code per run of ``width`` consecutive words; a shorter text is one run."""
    if not len(codes):
        return codes
    count = max(1, len(codes) - width + 1)
    width = min(width, len(codes))
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total + codes[i : i + count]) * np.uint64(_FACTORS[i % 4])
    return mix(total)


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, as sorted codes."""
    return np.unique(windows(codes, width))


def byte_grams(data: bytes, width: int, buckets: int) -> np.ndarray:
    """The bucket of every run of ``width`` bytes; buckets is a power of two."""
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    count = len(values) - width + 1
    if count < 1:
        return np.empty(0, np.uint32)
    code = np.full(count, width, np.uint32)
    for i in range(width):
        code = (code + values[i : i + count]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
    return code * np.uint32(0x85EBCA77) >> np.uint32(33 - buckets.bit_length())
