"""Many monthly series side by side: changes of level, forecasts, and which series lead others.

A series is the total of a measure per month for one combination of segments, over all
months of the table. Each is a short array, so a row holds a whole series and any number
of them is spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import num, q, require
from tablescope.workspace import cut_lineage

#: Least months of a segment between change points.
LEAST_MONTHS = 3
#: Largest lag of a leading series in months, and least months that are compared.
LAGS, LEAST_COMPARED = 6, 12
#: Costs and correlations that differ by no more are equal.
EQUAL = 1e-9
#: Months of a season, and of a forecast.
YEAR = 12
#: Series that are compared with as many others at a time.
BLOCK = 256


def monthly_series(df: DataFrame, line: str, segments: Sequence[str], date: str, amount: str) -> DataFrame:
    """One row per combination of segments: first (months since year 0) and values, a total for every month.

    All series run from the first to the last month of all counted lines; months without
    lines are 0. A line id counts once; lines with a gap in any column are left out.
    """
    require(df, [line, *segments, date, amount])
    lines = df.select(q(line).alias("_line"), *map(q, segments), (F.year(q(date)) * 12 + F.month(q(date)) - 1).alias("_month"), num(df, amount).alias("_x"))
    totals = lines.dropna(subset=[*segments, "_month", "_x"]).dropDuplicates(["_line"]).groupBy(*segments, "_month").agg(F.sum("_x").alias("_x"))
    totals = cut_lineage(totals)
    first, last = totals.agg(F.min("_month"), F.max("_month")).first()
    by_month = F.map_from_entries(F.collect_list(F.struct("_month", "_x")))
    series = totals.groupBy(*segments).agg(by_month.alias("_totals"))
    months = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    return series.select(*segments, F.lit(first).cast("int").alias("first"), F.transform(months, lambda m: F.coalesce(F.try_element_at("_totals", m), F.lit(0.0))).alias("values"))


def month_start(months: Column) -> Column:
    """The first day of a month, counted since year 0."""
    return F.make_date(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the segments of least cost begin.

    The cost is the summed squared deviations from each segment's mean plus 2 ln(n) v per
    segment, v being half the mean squared difference of neighbours. Of equal costs, fewer
    segments and then earlier starts win. Sums come from running totals. A start that
    could be improved by a cut at some month is dropped once a segment fits in after it.
    """
    n = len(values)
    if n < 2 * LEAST_MONTHS:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    penalty = 2 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    open_starts, dropped = [0], {}
    for end in range(LEAST_MONTHS, n + 1):
        if end - LEAST_MONTHS >= LEAST_MONTHS:
            open_starts.append(end - LEAST_MONTHS)
        open_starts = [s for s in open_starts if dropped.get(s, end) >= end]
        starts = np.array(open_starts)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = np.array([best[s][0] for s in open_starts]) + np.maximum(within, 0.0)
        least = costs.min() + penalty
        equal = np.flatnonzero(costs + penalty <= least + EQUAL * abs(least))
        chosen = min(((len(best[s][1]), best[s][1] + [s], c) for s, c in ((open_starts[i], costs[i]) for i in equal)), key=lambda x: x[:2])
        best[end] = (chosen[2] + penalty, chosen[1])
        for start, cost in zip(open_starts, costs):
            if cost > best[end][0] * (1 + 10 * EQUAL):
                dropped.setdefault(start, end + LEAST_MONTHS - 1)
    return best[n][1]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("mean", pa.float64())]))
    for batch in batches:
        rows = []
        for series in batch.column(batch.num_columns - 1):
            values = np.array(series.as_py(), float)
            starts = segment_starts(values)
            rows.append([{"start": a, "end": b - 1, "mean": float(values[a:b].mean())} for a, b in zip(starts, starts[1:] + [len(values)])])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, found)], names=[*batch.schema.names[:-1], "levels"])


def change_points(series: DataFrame, segments: Sequence[str]) -> DataFrame:
    """The months between which each series keeps its level; see ``segment_starts``.

    series: from ``monthly_series``. One row per segment of months: start_month,
    end_month, mean_total and change, its difference from the segment before.
    """
    rows = series.select(*segments, "first", "values")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    found = rows.mapInArrow(_segments, kinds + ", levels array<struct<start: int, end: int, mean: double>>")
    earlier = lambda i: F.when(i > 0, F.get("levels", i - 1)["mean"])
    levels = F.transform("levels", lambda x, i: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["mean"].alias("mean_total"), (x["mean"] - earlier(i)).alias("change")))
    return found.select(*segments, "first", F.inline(levels)).select(
        *segments, month_start(F.col("first") + F.col("start")).alias("start_month"), month_start(F.col("first") + F.col("end")).alias("end_month"), "mean_total", "change"
    )


def continued(values: np.ndarray, first: int, months: int) -> np.ndarray:
    """The next ``months`` values: a line over time plus a constant per month of the year, by least squares.

    first: the number of the first month, so that months of the year are told apart.
    """
    at = np.arange(len(values) + months)
    # Centred time keeps the line and the constants well apart.
    design = np.column_stack([at - len(values) / 2, ((first + at) % 12)[:, None] == np.arange(12)]).astype(float)
    fit = np.linalg.lstsq(design[: len(values)], values, rcond=None)[0]
    return design[len(values) :] @ fit


def _forecasts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, errors = [], []
        for first, series in zip(*(c.to_pylist() for c in batch.columns[-2:])):
            values = np.array(series, float)
            found.append(continued(values, first, YEAR) if len(values) >= 2 * YEAR else np.empty(0))
            enough = len(values) >= 3 * YEAR
            errors.append(float(np.abs(continued(values[:-YEAR], first, YEAR) - values[-YEAR:]).mean()) if enough else None)
        columns = [*batch.columns[:-2], pa.array([f + len(v) for f, v in zip(*(c.to_pylist() for c in batch.columns[-2:]))], pa.int64())]
        names = [*batch.schema.names[:-2], "next", "forecasts", "backtest_error"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.float64())), pa.array(errors, pa.float64())], names=names)


def forecast_year(series: DataFrame, segments: Sequence[str]) -> DataFrame:
    """The next twelve months of each series from its trend and season; see ``continued``.

    series: from ``monthly_series``. One row per month: forecast, and backtest_error, the
    mean absolute error when the last twelve months are forecast from those before. Series
    of under two years have no forecast, those of under three no error.
    """
    rows = series.select(*segments, "first", "values")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2])
    found = rows.mapInArrow(_forecasts, kinds + ", next long, forecasts array<double>, backtest_error double")
    months = found.select(*segments, "next", "backtest_error", F.posexplode("forecasts").alias("ahead", "forecast"))
    return months.select(*segments, month_start(F.col("next") + F.col("ahead")).alias("month"), "forecast", "backtest_error")


def lagged_correlations(leaders: np.ndarray, followers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lag and correlation of greatest size for each leader (row) and follower (column); lag 0 means none."""
    lags, best = np.zeros((len(leaders), len(followers)), int), np.full((len(leaders), len(followers)), np.nan)
    for lag in range(1, LAGS + 1):
        if leaders.shape[1] - lag < LEAST_COMPARED:
            break
        sides = []
        for side in (leaders[:, :-lag], followers[:, lag:]):
            centred = side - side.mean(axis=1, keepdims=True)
            size = np.sqrt((centred**2).sum(axis=1, keepdims=True))
            size[np.ptp(side, axis=1) == 0] = np.nan
            sides.append(centred / size)
        r = np.clip(sides[0] @ sides[1].T, -1, 1)
        better = ~np.isnan(r) & (np.isnan(best) | (abs(r) > abs(best) + EQUAL))
        lags[better], best[better] = lag, r[better]
    return lags, best


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for leaders, followers in zip(*batch.columns):
            changes = [np.diff(np.array([row["values"] for row in side.as_py()], float), axis=1) for side in (leaders, followers)]
            lags, best = lagged_correlations(*changes)
            ids = [np.array([row["id"] for row in side.as_py()]) for side in (leaders, followers)]
            a, b = np.nonzero((lags > 0) & (ids[0][:, None] != ids[1][None, :]))
            found = lags[a, b]
            columns = [ids[0][a], ids[1][b], found.astype("int32"), best[a, b], (changes[0].shape[1] - found).astype("int32")]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["leader", "follower", "lag", "r", "n"])


def leading_series(series: DataFrame, segments: Sequence[str], names: Sequence[str]) -> DataFrame:
    """For each ordered pair of series, how many months the first one's changes lead the second's.

    series: from ``monthly_series``; names: what the segments of leader and follower are
    called in the result. lag is that of the greatest correlation by size, r, over n months;
    of equal ones the smallest. Pairs without any correlation have no row.

    The result has a row per pair, so series are compared in blocks: each block meets each
    other one in one task, as one product of two matrices per lag.
    """
    numbered = cut_lineage(series.select(F.monotonically_increasing_id().alias("id"), *segments, "values"))
    blocks = int(np.ceil(numbered.count() / BLOCK))
    dealt = numbered.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).cast("long").alias("block")).agg(F.collect_list(F.struct("id", "values")).alias("series"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, blocks) - 1).cast("long")))
    leaders = dealt.select(F.col("block").alias("a"), F.col("series").alias("leaders"), every.alias("b"))
    followers = dealt.select(F.col("block").alias("b"), F.col("series").alias("followers"), every.alias("a"))
    found = leaders.join(followers, ["a", "b"]).select("leaders", "followers").mapInArrow(_compare, "leader long, follower long, lag int, r double, n int")
    half = len(segments)
    named = lambda side, chosen: numbered.select(F.col("id").alias(side), *[q(c).alias(name) for c, name in zip(segments, chosen)])
    return found.join(named("leader", names[:half]), "leader").join(named("follower", names[half:]), "follower").select(*names, "lag", "r", "n")
