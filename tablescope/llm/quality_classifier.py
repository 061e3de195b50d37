"""A quality classifier on learned word and subword vectors.

Every word and every run of characters is hashed to a row of a table of vectors. A
document is the average of its rows, and a softmax layer turns that into the
probability of good quality. Vectors and layer are trained together by stochastic
gradient descent on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.storage import whole_row
from tablescope.llm.words import byte_grams, word_codes

#: Rows of the table of vectors for words, and for runs of characters of each width.
BUCKETS = 1 << 16
GRAMS = (3, 4)
#: Labelled documents to train on, at most: those with the smallest id hashes.
TRAINING_ROWS = 6_000
#: Bytes of text that one training document's vector is averaged over in a step: long texts give several.
SPAN = 4_000
DIMENSIONS, EPOCHS, RATE = 8, 4, 2.0


def features(data: bytes) -> np.ndarray:
    """Table rows of a text's words and character runs.

    A word that repeats the one before it counts as "a repeated word", whichever it is.
    """
    words = word_codes(data)
    rows = (words >> np.uint64(48)).astype(np.int64)
    rows[1:][words[1:] == words[:-1]] = BUCKETS
    return np.concatenate([rows, *(byte_grams(data, n, BUCKETS) + np.int64(1 + (i + 1) * BUCKETS) for i, n in enumerate(GRAMS))])


@dataclass(frozen=True)
class Model:
    """A trained model. As the layer is linear, each table row needs only its share of the decision."""

    shares: np.ndarray
    bias: float

    def score(self, data: bytes) -> float:
        """Probability of good quality; a text without words has the share of good training documents."""
        rows = features(data)
        value = self.bias + (float(self.shares[rows].mean(dtype=np.float64)) if len(rows) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> Model:
    """Fit the model; labels are 0 or 1. With one label only, every score is that label's share (smoothed)."""
    rng = np.random.default_rng(seed)
    good = (sum(labels) + 1) / (len(labels) + 2)
    bias = np.log([1 - good, good])
    table = rng.normal(0, 0.1, (1 + (1 + len(GRAMS)) * BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    examples = []
    for text, label in zip(texts, labels):
        data = (text or "").encode()
        for start in range(0, len(data), SPAN):
            rows, counts = np.unique(features(data[start : start + SPAN]), return_counts=True)
            if len(rows):
                examples.append((rows.astype(np.int32), (counts / counts.sum()).astype(np.float32), label))
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS if 0 < sum(labels) < len(labels) else 0):
        for i in rng.permutation(len(examples)):
            rows, weights, label = examples[i]
            rate = RATE * (1 - step / steps)
            step += 1
            vectors = table[rows]
            mean = weights @ vectors
            logits = mean @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = layer @ wrong.astype(np.float32)
            layer -= np.float32(0.1 * rate) * np.outer(mean, wrong).astype(np.float32)
            # A row's step goes by its share of the text, relative to an even share.
            table[rows] = vectors - np.float32(rate) * np.outer(weights * min(len(rows), 50), back)
    return Model((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Model:
    """Train on labelled documents, ``TRAINING_ROWS`` at most.

    labels: the id column and a label of 0 or 1; rows with a null in either are ignored.
    An id counts once, however often it is repeated: with its smallest label and first
    text in order.
    """
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = known.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).dropna(subset=["id"])
    rows = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label")).sort("id").toPandas()
    return train(rows.text.tolist(), rows.label.tolist())


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score((text.as_py() or "").encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), *batch.columns[2:]], names=["id", "score", *batch.schema.names[2:]])

    return run


def score_quality(
    docs: DataFrame, model: Model, least: float = 0.3, id_column: str = "doc_id", text_column: str = "text", with_row: bool = False
) -> DataFrame:
    """Score every whole text: the id column, score (0 to 1) and predicted (1 if score is ``least`` or more).

    With ``with_row``, the column row holds the whole input row as a struct, to filter
    the table in place.

    One row per input row, whatever its id; other columns are ignored. Null and empty
    texts get the share of good documents in training. An empty table gives an empty
    result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), *whole_row(docs, with_row))
    scored = rows.mapInArrow(_score(model), T.StructType([T.StructField("id", T.LongType()), T.StructField("score", T.DoubleType()), *rows.schema.fields[2:]]))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int")).withColumnRenamed("id", id_column)
