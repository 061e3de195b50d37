"""Quality rules: plain counts, and likeness to trusted text.

Two multinomial models over hashed character runs, one of trusted texts and one of
the whole corpus, give every document a log-likelihood ratio per run. Text that
reads like the trusted part scores near or above 0, junk far below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.storage import whole_row
from tablescope.llm.words import byte_grams, windows, word_codes

#: Bytes per run, and buckets that runs are hashed into.
GRAM, BUCKETS = 3, 1 << 16
#: A document is kept if its log-likelihood ratio per run is at least this.
LEAST_RATIO = -0.5
#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"


def _grams(text: str | None) -> np.ndarray:
    return byte_grams((text or "").encode(), GRAM, BUCKETS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, trusted in zip(*batch.columns):
            found = np.bincount(_grams(text.as_py()), minlength=BUCKETS)
            totals[0] += found
            if trusted.as_py():
                totals[1] += found
    used = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *(pa.array(x[used]) for x in totals)], names=["bucket", "corpus", "trusted"])


def log_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log of trusted over corpus probability for every bucket.

    One observation is added to what the target model counted and to what it would
    have counted in ordinary text, so rare runs hardly tell and frequent ones do.

    The corpus model counts all of ``docs``. The target model counts all documents
    whose ids are in the first column of ``trusted``. Without any trusted text all
    ratios are 0.
    """
    ids = trusted.select(F.col(trusted.columns[0]).cast("long").alias("trusted_id")).where("trusted_id is not null").distinct()
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # Rows without an id match nothing; their text's hash spreads them over the tasks.
    same = (F.coalesce("id", F.xxhash64("text")) == F.col("trusted_id")) & F.col("id").isNotNull()
    # Merged at every size, so that disk use grows in step with the texts.
    marked = rows.join(ids.hint("merge"), same, "left").select("text", F.col("trusted_id").isNotNull().alias("trusted"))
    sums = marked.mapInArrow(_count, "bucket long, corpus long, trusted long").groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
    found = sums.toPandas()  # a row per bucket at most
    counts = np.zeros((2, BUCKETS))
    counts[:, found.bucket.to_numpy(np.int64)] = found[["corpus", "trusted"]].to_numpy(float).T
    if not counts[1].any():
        return np.zeros(BUCKETS, np.float32)
    ordinary = counts[0] * counts[1].sum() / counts[0].sum()
    return np.log((counts[1] + 1) / (ordinary + 1)).astype(np.float32)


def measures(text: str | None) -> dict[str, int]:
    """The plain counts of one text; see ``quality_rules``."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= 8:
        runs = windows(word_codes(data), 8)
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        if len(times) < len(runs):
            starts = np.flatnonzero(times[which] > 1)
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + 8, -1)
            repeated = int((np.cumsum(covered[:-1]) > 0).sum())
    return {
        "n_words": len(words),
        "word_chars": len(text or "") - len(data) + sum(map(len, words)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
    }


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _judge(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, scores = [], []
            for value in batch.column(1):
                text = value.as_py()
                rows.append(measures(text))
                grams = _grams(text)
                scores.append(float(ratios[grams].mean(dtype=np.float64)) if len(grams) else 0.0)
            columns = [pa.array([row[name] for row in rows], pa.int64()) for name in _COUNTS]
            names = ["id", *_COUNTS, "ratio", *batch.schema.names[2:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(scores, pa.float64()), *batch.columns[2:]], names=names)

    return run


def quality_rules(
    docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_row: bool = False
) -> DataFrame:
    """Measure every text and decide whether it is kept.

    docs: an integer id and a text per row; trusted: ids of trusted documents in the
    first column. Other columns are ignored. Returns, one row per input row:

    - the id column and n_words (runs of characters other than ASCII white space)
    - word_chars: characters in words
    - n_symbols: characters of ``SYMBOLS``
    - n_dup_lines: lines with a word that equal an earlier line
    - n_repeat_words: words in runs of 8 words that occur twice or more in the text
    - ratio: the log-likelihood ratio of trusted text to corpus per run of ``GRAM`` bytes
    - base_failed: fewer than 20 words, or over 30 % of them repeated
    - kept: not base_failed and ratio is at least ``LEAST_RATIO``
    - row: the whole input row as a struct, if ``with_row``, to filter the table in place

    A null text counts as empty: all counts 0, base_failed. Texts of under ``GRAM``
    bytes have ratio 0. Rows with null or repeated ids are judged like others. With no
    trusted documents only the counts decide. An empty table gives an empty result.
    """
    ratios = log_ratios(docs, trusted, id_column, text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), *whole_row(docs, with_row))
    counts = T.StructType([T.StructField("id", T.LongType()), *(T.StructField(name, T.LongType()) for name in _COUNTS), T.StructField("ratio", T.DoubleType())])
    judged = rows.mapInArrow(_judge(ratios), T.StructType(counts.fields + rows.schema.fields[2:]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= LEAST_RATIO)).withColumnRenamed("id", id_column)
