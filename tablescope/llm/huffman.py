"""Canonical Huffman codes of bounded length for token ids, on whole arrays at a time."""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints: each run decodes on its own, side by side with the others.
RUN = 64


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits of each id's code: the shortest total for ``counts`` with codes of at most ``longest`` bits.

    Package-merge: at every level, ids and pairs of the level before are merged by
    weight; an id's code is as long as the number of levels at which it is chosen.
    Ids that never occur get 0 bits.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit into codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    items, levels = weights, []
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        items = merged[rank]
        levels.append(rank < len(weights))
    take = 2 * len(order) - 2
    for is_id in reversed(levels):
        chosen = int(is_id[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    lengths[order[:take]] += 1
    return lengths


class Codebook:
    """Canonical codes for given code lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = int(max(self.lengths.max(initial=0), 1))
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        spans = 1 << (self.longest - self.lengths[ids])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(spans) - spans) >> (self.longest - self.lengths[ids])
        #: The id and its code's length for every value of the next ``longest`` bits.
        self.table = np.zeros(1 << self.longest, np.int64)
        self.table[: spans.sum()] = np.repeat(ids << 6 | self.lengths[ids], spans)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bits per run of ``RUN`` ids, and the code bits in whole 32-bit words."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        word = at >> 5
        bits = self.codes[ids] << (64 - sizes - (at & 31)).astype(np.uint64)
        out = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, np.uint64)
        if len(ids):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[firsts]] += np.add.reduceat(bits >> np.uint64(32), firsts)
            out[word[firsts] + 1] += np.add.reduceat(bits & np.uint64(0xFFFFFFFF), firsts)
        runs = np.add.reduceat(sizes, np.arange(0, len(ids), RUN)) if len(ids) else sizes
        return runs, out.astype(">u4").tobytes()

    def decode(self, count: int, runs: np.ndarray, data: bytes) -> np.ndarray:
        """The ``count`` ids that ``encode`` was given; all runs advance together, one id a step."""
        words = np.concatenate([np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(1, np.uint64)])
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at = (np.cumsum(runs) - runs).astype(np.int64)
        out = np.zeros((len(runs), RUN), np.int64)
        mask = np.uint64((1 << self.longest) - 1)
        for step in range(min(RUN, count)):
            if step == count - (len(runs) - 1) * RUN:
                at = at[:-1]  # the last run is shorter
            found = self.table[pairs[at >> 5] >> (64 - self.longest - (at & 31)).astype(np.uint64) & mask]
            out[: len(at), step] = found >> 6
            at = at + (found & 63)
        return out.ravel()[:count]
