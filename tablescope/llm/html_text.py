"""The main text of web pages, found by a recurrent network over each page's blocks.

A bidirectional LSTM reads a page's text blocks as vectors of their elements, words
and shape, from both ends, and labels every block as main text or not. So a short
paragraph counts by what stands around it. The network is small and is trained in
seconds, on invented pages of many layouts.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.html_blocks import Block, Element, blocks, invented_page

#: Sizes of the hashed element and word vectors, of further figures, and of each direction's state.
ELEMENTS, WORDS, FIGURES, STATE = 160, 16, 6, 16
SIZE = 2 * ELEMENTS + WORDS + FIGURES
TRAINING_PAGES, BATCH_PAGES, EPOCHS = 2500, 30, 6
#: Blocks, counted with padding, that are labelled at a time, and blocks of one page turned into vectors at a time.
LABELLED, VECTORS = 20_000, 5_000


@lru_cache(maxsize=20_000)
def _elements(names: tuple[str, ...]) -> np.ndarray:
    """The sum of the names' fixed vectors: each has four places of half 1 or -1."""
    vector = np.zeros(ELEMENTS, np.float32)
    for name in names:
        rng = random.Random(zlib.crc32(name.encode()))
        for _ in range(4):
            vector[rng.randrange(ELEMENTS)] += rng.choice((-0.5, 0.5))
    return vector


def _around(element: Element | None, known: dict[Element | None, np.ndarray]) -> np.ndarray:
    """The sum of the vectors of an element and all around it; ``known`` remembers the sums."""
    new = []
    while element not in known:
        new.append(element)
        element = element.parent
    total = known[element]
    for element in reversed(new):
        total = known[element] = total + _elements(element.names)
    return total


def vectors(page: list[Block], start: int = 0, end: int | None = None) -> np.ndarray:
    """One row per block, for the blocks from ``start`` to before ``end``."""
    chosen = page[start:end]
    out = np.zeros((len(chosen), SIZE), np.float32)
    known: dict[Element | None, np.ndarray] = {None: np.zeros(ELEMENTS, np.float32)}
    for i, block in enumerate(chosen):
        out[i, :ELEMENTS] = _around(block.inside, known)
        out[i, ELEMENTS : 2 * ELEMENTS] = _elements(block.leaf)
        words = [zlib.crc32(word) % WORDS for word in block.text.lower().encode().split()]
        out[i, 2 * ELEMENTS : 2 * ELEMENTS + WORDS] = np.bincount(words, minlength=WORDS) / len(words)
        size = len(block.text)
        out[i, -FIGURES:] = (np.log1p(size) / 5, block.linked, block.text[-1] in ".!?", size > 80, (start + i) / len(page), 1)
    return out


class Lstm:
    """One direction over a batch of padded sequences, shaped (step, page, value)."""

    def __init__(self, rng: np.random.Generator):
        self.weights = (rng.normal(0, 1, (SIZE + STATE, 4 * STATE)) / np.sqrt(SIZE)).astype(np.float32)
        self.weights[SIZE - 1, STATE : 2 * STATE] += 1  # begins by remembering

    def given(self, x: np.ndarray) -> np.ndarray:
        """What the blocks' vectors alone add to the gates."""
        return x @ self.weights[:SIZE]

    def forward(self, given: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        """States after each step; a padded step leaves the state as it was.

        With ``keep``, all that ``backward`` needs of each step is remembered.
        """
        steps, pages, _ = given.shape
        h = c = np.zeros((pages, STATE), np.float32)
        states, self.kept = np.zeros((steps, pages, STATE), np.float32), []
        for t in range(steps):
            gates = given[t] + h @ self.weights[SIZE:]
            gate = 1 / (1 + np.exp(-gates[:, : 3 * STATE]))
            i, f, o = gate[:, :STATE], gate[:, STATE : 2 * STATE], gate[:, 2 * STATE :]
            g = np.tanh(gates[:, 3 * STATE :])
            new = f * c + i * g
            out = np.tanh(new)
            if keep:
                self.kept.append((h, c, i, f, o, g, out))
            c, h = np.where(mask[t], new, c), np.where(mask[t], o * out, h)
            states[t] = h
        return states

    def backward(self, x: np.ndarray, mask: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Gradient of the weights for the gradient of the states."""
        back = np.zeros((*x.shape[:2], 4 * STATE), np.float32)
        before = np.zeros((*x.shape[:2], STATE), np.float32)
        dh = dc = np.zeros(errors.shape[1:], np.float32)
        for t in reversed(range(len(x))):
            h, c, i, f, o, g, out = self.kept[t]
            dh = dh + errors[t]
            inner = dc + dh * o * (1 - out**2)
            gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * out * o * (1 - o), inner * i * (1 - g**2)], axis=1) * mask[t]
            back[t], before[t] = gates, h
            dh, dc = np.where(mask[t], gates @ self.weights[SIZE:].T, dh), np.where(mask[t], inner * f, dc)
        flat = back.reshape(-1, 4 * STATE)
        return np.concatenate([x.reshape(-1, SIZE).T @ flat, before.reshape(-1, STATE).T @ flat])


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), SIZE), np.float32), np.zeros((steps, len(pages), 1), bool)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, True
    return x, mask


class Labeller:
    """Both directions and the decision for each block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.ahead, self.behind = Lstm(rng), Lstm(rng)
        self.layer = rng.normal(0, 0.3, 2 * STATE + 1).astype(np.float32)

    def _run(self, ahead: np.ndarray, behind: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """States and decisions, from what each direction is given for the blocks in page order."""
        both = [self.ahead.forward(ahead, mask, keep), self.behind.forward(behind[::-1], mask[::-1], keep)[::-1]]
        states = np.concatenate([*both, np.ones((*mask.shape[:2], 1), np.float32)], axis=2)
        return states, 1 / (1 + np.exp(-np.clip(states @ self.layer, -30, 30)))

    def train(self, pages: list[np.ndarray], wanted: list[list[bool]], seed: int = 1) -> None:
        """Adam on the cross-entropy of all blocks."""
        weights = [self.ahead.weights, self.behind.weights, self.layer]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rng, step, steps = np.random.default_rng(seed), 0, EPOCHS * (len(pages) // BATCH_PAGES)
        by_length = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [by_length[i : i + BATCH_PAGES] for i in range(0, len(by_length), BATCH_PAGES)]
        for _ in range(EPOCHS):
            for b in rng.permutation(len(batches)):
                x, mask = _padded([pages[i] for i in batches[b]])
                states, found = self._run(self.ahead.given(x), self.behind.given(x), mask, keep=True)
                target = np.zeros_like(found)
                for k, i in enumerate(batches[b]):
                    target[: len(wanted[i]), k] = wanted[i]
                errors = np.where(mask[:, :, 0], found - target, 0)[:, :, None] / mask.sum()
                spread = (errors * self.layer).astype(np.float32)
                gradients = [
                    self.ahead.backward(x, mask, spread[:, :, :STATE]),
                    self.behind.backward(x[::-1], mask[::-1], spread[::-1, :, STATE : 2 * STATE]),
                    (errors * states).sum(axis=(0, 1)),
                ]
                step += 1
                rate = 0.02 * (1 - step / (steps + len(batches)))
                for w, m, s, g in zip(weights, means, squares, gradients):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g**2 - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each block is main text; each page needs a block at least.

        Blocks become vectors a few thousand at a time, so long pages need little memory.
        """
        shape = max(map(len, pages)), len(pages)
        ahead, behind = (np.zeros((*shape, 4 * STATE), np.float32) for _ in range(2))
        mask = np.zeros((*shape, 1), bool)
        for i, page in enumerate(pages):
            mask[: len(page), i] = True
            for at in range(0, len(page), VECTORS):
                x = vectors(page, at, at + VECTORS)
                ahead[at : at + len(x), i], behind[at : at + len(x), i] = self.ahead.given(x), self.behind.given(x)
        _, found = self._run(ahead, behind, mask)
        return [found[: len(page), i] > 0.5 for i, page in enumerate(pages)]


@lru_cache(maxsize=1)
def trained_labeller() -> Labeller:
    """The labeller, trained on ``TRAINING_PAGES`` invented pages; the same every time."""
    rng, labeller = random.Random(7), Labeller()
    pages = [invented_page(rng) for _ in range(TRAINING_PAGES)]
    labeller.train([vectors(blocks(page)) for page, _ in pages], [wanted for _, wanted in pages])
    labeller.ahead.kept = labeller.behind.kept = []
    return labeller


def main_texts(pages: list[str], labeller: Labeller) -> list[str]:
    """The main text of each page: its blocks, separated by an empty line."""
    split = [blocks(page) for page in pages]
    order = sorted((i for i, page in enumerate(split) if page), key=lambda i: len(split[i]))
    texts, start = [""] * len(pages), 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end + 1 - start) * len(split[order[end]]) <= LABELLED:
            end += 1
        group = order[start:end]
        for i, chosen in zip(group, labeller.label([split[i] for i in group])):
            texts[i] = "\n\n".join(block.text for block, main in zip(split[i], chosen) if main)
        start = end
    return texts


def _extract(labeller: Labeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = main_texts([page.as_py() or "" for page in part.column(2)], labeller)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], names=["id", "url", "text", "n_chars"])

    return run


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    pages: an integer id, a URL and HTML text per row; other columns are ignored.
    Returns the id and URL columns, text and n_chars (its characters), one row per input
    row. White space within a block becomes one space; blocks are separated by an empty
    line. A page without main text, or a null one, has an empty text. Rows with null or
    repeated ids are treated like others. An empty table gives an empty result.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    found = rows.mapInArrow(_extract(trained_labeller()), "id long, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_column, "url": url_column})
