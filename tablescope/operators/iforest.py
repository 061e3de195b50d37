"""Isolation forest on one column at a time (Liu, Ting and Zhou 2008).

Fitting: each tree grows on at most 256 values drawn at random, with uniform
random splits and a depth limit of ceil(log2(sample size)). The values come
from one Bernoulli sample per column taken on the executors, so the driver
sees at most ``pool`` values per column whatever the table size.

Scoring: with a single column every tree cuts the number line at its split
points, so the whole forest is a step function of the value. Between two
consecutive split points of all trees the score is constant. Values are
counted per interval with a binary search (numpy on Arrow batches). A flag rule
is the list of split points at which the flag changes, searched by a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import num, numeric_columns, require, spread

EULER_GAMMA = 0.5772156649
MIN_VALUES = 50
MIN_REPORT_VALUES = 10


def average_path(m: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


@dataclass
class StepForest:
    """A fitted one-column forest: sorted split points and the score of each
    interval. Interval i holds x with (number of split points <= x) == i."""

    splits: np.ndarray
    scores: np.ndarray

    def interval(self, x: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.splits, x, side="right")

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.scores[self.interval(x)]

    def turns(self, keep: np.ndarray) -> np.ndarray:
        """The split points at which ``keep``, one entry per interval, changes."""
        return self.splits[keep[1:] != keep[:-1]]


def _grow(values: np.ndarray, depth: int, limit: int, rng: np.random.Generator):
    lo, hi = values.min(), values.max()
    if depth >= limit or len(values) <= 1 or lo == hi:
        return ("leaf", depth + average_path(len(values)))
    split = rng.uniform(lo, hi)
    if split <= lo:
        split = np.nextafter(lo, hi)
    left = values[values < split]
    right = values[values >= split]
    return ("node", float(split), _grow(left, depth + 1, limit, rng), _grow(right, depth + 1, limit, rng))


def _splits(tree, out: list[float]) -> None:
    if tree[0] == "node":
        out.append(tree[1])
        _splits(tree[2], out)
        _splits(tree[3], out)


def _paths(tree, x: np.ndarray) -> np.ndarray:
    if tree[0] == "leaf":
        return np.full(len(x), tree[1])
    res = np.empty(len(x))
    go_left = x < tree[1]
    res[go_left] = _paths(tree[2], x[go_left])
    res[~go_left] = _paths(tree[3], x[~go_left])
    return res


def fit_forest(pool: np.ndarray, n_trees: int = 100, max_samples: int = 256, seed: int = 42) -> StepForest:
    """Fit the forest on a uniform sample of the column and tabulate it."""
    rng = np.random.default_rng(seed)
    pool = np.asarray(pool, dtype=float)
    m = min(max_samples, len(pool))
    limit = int(math.ceil(math.log2(m))) if m > 1 else 0
    trees = [_grow(rng.choice(pool, size=m, replace=False), 0, limit, rng) for _ in range(n_trees)]
    cuts: list[float] = []
    for t in trees:
        _splits(t, cuts)
    splits = np.unique(np.asarray(cuts, dtype=float))
    if len(splits):
        reps = np.concatenate([[splits[0] - 1.0 - abs(splits[0])], splits])
    else:
        reps = np.asarray([0.0])
    mean_path = np.mean([_paths(t, reps) for t in trees], axis=0)
    scores = np.power(2.0, -mean_path / average_path(m)) if m > 1 else np.full(len(reps), 0.5)
    return StepForest(splits=splits, scores=scores)


def sample_pools(df: DataFrame, cols: Sequence[str], counts: dict[str, int], pool: int, seed: int) -> dict[str, np.ndarray]:
    """Uniform random samples of up to ``pool`` present values per column,
    taken with one Bernoulli pass on the executors and brought back through
    Arrow (at most about ``pool`` values per column)."""
    fractions = {c: min(1.0, (pool + 6.0 * math.sqrt(pool) + 50.0) / max(counts[c], 1)) for c in cols}
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), num(df, c).alias("v")) for c in cols])).alias("cv")
    ).select("cv.c", "cv.v")
    frac = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(fractions[c]))])
    picked = stacked.where(F.col("v").isNotNull() & (F.rand(seed) < frac[F.col("c")])).toArrow()
    names = np.asarray(picked.column("c").to_pylist(), dtype=object)
    values = picked.column("v").to_numpy(zero_copy_only=False).astype(float)
    rng = np.random.default_rng(seed)
    out = {}
    for c in cols:
        vals = values[names == c]
        if len(vals) > pool:
            vals = rng.choice(vals, size=pool, replace=False)
        out[c] = vals
    return out


def interval_counts(df: DataFrame, forests: dict[str, StepForest]) -> DataFrame:
    """(c, i, n): how many present values of each column fall in each interval
    of its forest. The interval is a binary search over the forest's split
    points, done by numpy on Arrow batches; the counts are a Spark aggregation."""
    cols = list(forests)
    splits = {c: forests[c].splits for c in cols}

    @F.pandas_udf(T.IntegerType())
    def interval(name: pd.Series, value: pd.Series) -> pd.Series:
        out = np.zeros(len(value), dtype=np.int32)
        names, vals = name.to_numpy(), value.to_numpy()
        for c, cuts in splits.items():
            mask = names == c
            if mask.any():
                out[mask] = np.searchsorted(cuts, vals[mask], side="right")
        return pd.Series(out)

    values = spread(df.select(*[num(df, c).alias(f"_v{k}") for k, c in enumerate(cols)]))
    cells = F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_v{k}").alias("v")) for k, c in enumerate(cols)])
    long = values.select(F.explode(cells).alias("e")).select("e.c", "e.v").where(F.col("v").isNotNull())
    return long.select("c", interval(F.col("c"), F.col("v")).alias("i")).groupBy("c", "i").agg(
        F.count(F.lit(1)).alias("n")
    )


def _count_upto(x: Column, points: np.ndarray) -> Column:
    """How many of the sorted ``points`` are at most x, by binary search as a column expression."""
    if not len(points):
        return F.lit(0)
    # One text literal, which the optimizer turns into an array once.
    listed = F.split(F.lit(",".join(map(repr, points.tolist()))), ",").cast("array<double>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, len(points).bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= x, at + step).otherwise(at))


def _weighted_percentile(values: np.ndarray, weights: np.ndarray, p: float) -> float:
    """Linear-interpolation percentile of values repeated by their weights."""
    order = np.argsort(values, kind="stable")
    v, w = values[order], weights[order]
    cum = np.cumsum(w)
    total = int(cum[-1])
    pos = p * (total - 1)
    lo, hi = int(math.floor(pos)), int(math.ceil(pos))
    v_lo = v[np.searchsorted(cum, lo + 1)]
    v_hi = v[np.searchsorted(cum, hi + 1)]
    return float(v_lo + (v_hi - v_lo) * (pos - lo))


def outlier_counts_iforest(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    contamination: float = 0.1,
    n_trees: int = 100,
    max_samples: int = 256,
    pool: int = 25600,
    seed: int = 42,
) -> DataFrame:
    """Per numeric column with at least 10 values: values whose forest score
    lies above the (1 - contamination) percentile of all scores. Columns
    with fewer than 50 values get a NULL count."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    require(df, cols, "numeric")
    spark = df.sparkSession
    schema = "column_name string, n_values bigint, n_outliers bigint, pct_outliers double, min double, max double"
    if not cols:
        return spark.createDataFrame([], schema)
    stats_row = df.agg(
        *[F.count(num(df, c)).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.min(num(df, c)).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(num(df, c)).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    counts = {c: int(stats_row[f"n{i}"]) for i, c in enumerate(cols)}
    fit_cols = [c for c in cols if counts[c] >= MIN_VALUES]
    outliers: dict[str, int | None] = {c: None for c in cols}
    if fit_cols:
        pools = sample_pools(df, fit_cols, counts, pool, seed)
        forests = {c: fit_forest(pools[c], n_trees, max_samples, seed) for c in fit_cols}
        per_interval = interval_counts(df, forests).collect()
        for c in fit_cols:
            rows = [(r["i"], r["n"]) for r in per_interval if r["c"] == c]
            idx = np.asarray([i for i, _ in rows], dtype=int)
            w = np.asarray([n for _, n in rows], dtype=float)
            scores = forests[c].scores[idx]
            cut = _weighted_percentile(scores, w, 1.0 - contamination)
            outliers[c] = int(w[scores > cut].sum())
    rows = []
    for i, c in enumerate(cols):
        n = counts[c]
        o = outliers[c]
        rows.append(
            (c, n, o, (o * 100.0 / n) if (o is not None and n) else None, stats_row[f"lo{i}"], stats_row[f"hi{i}"])
        )
    out = spark.createDataFrame(rows, schema)
    return out.where(F.col("n_values") >= MIN_REPORT_VALUES)


def flag_anomalies_iforest(
    df: DataFrame,
    column: str,
    threshold: float = 0.5,
    n_trees: int = 100,
    max_samples: int = 256,
    pool: int = 25600,
    seed: int = 42,
) -> DataFrame:
    """Every row plus ``is_anomaly``: the forest score of the value exceeds
    ``threshold``. Equal values always get the same flag; missing values and
    columns with fewer than 50 values are never flagged."""
    require(df, [column], "numeric")
    x = num(df, column)
    n = df.agg(F.count(x).alias("n")).first()["n"]
    if n < MIN_VALUES:
        return df.withColumn("is_anomaly", F.lit(False))
    forest = fit_forest(sample_pools(df, [column], {column: n}, pool, seed)[column], n_trees, max_samples, seed)
    keep = forest.scores > threshold
    turned = _count_upto(x, forest.turns(keep)) % 2 == 1
    flag = turned != F.lit(bool(keep[0]))
    return df.withColumn("is_anomaly", F.coalesce(F.when(x.isNotNull(), flag), F.lit(False)))


__all__ = ["StepForest", "fit_forest", "outlier_counts_iforest", "flag_anomalies_iforest"]
