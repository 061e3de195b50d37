"""Whole-table profiles: size, column roles, statistics and missing values.

Each profile is one aggregate over the table (a single scan with partial
aggregation on the executors) whose one result row is then unpivoted into one
row per column with ``inline``. The number of jobs does not grow with the
number of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.quantiles import exact_quantiles
from tablescope.functions.columns import (
    NUMERIC,
    STRING,
    TIMESTAMP,
    inline_rows,
    missing,
    missing_cells,
    num,
    numeric_columns,
    q,
    string_columns,
    type_class,
)

# Substrings of the lower-cased column name that mark a role.
KEY_WORDS = ("id", "key", "index")
METRIC_HINT_WORDS = ("revenue", "sales", "amount", "price", "cost", "value")
METRIC_EXTRA_WORDS = ("profit",)
TIME_WORDS = ("date", "time", "month", "year")
DIMENSION_MAX_DISTINCT = 50

# ISO date, optionally followed by a space or T and hh:mm[:ss[.fraction]].
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?\z"


def _has_word(name: str, words: Sequence[str]) -> bool:
    low = name.lower()
    return any(w in low for w in words)


def source_summary(df: DataFrame) -> DataFrame:
    """One row: size, columns per type class, missing cells, whole-row
    duplicates (copies after the first; nulls and NaN equal) and readiness."""
    classes = [type_class(f.dataType) for f in df.schema.fields]
    n_cols = len(df.columns)
    distinct_rows = df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_row_missing = missing_cells(distinct_rows.drop("_copies"))
    totals = distinct_rows.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(per_row_missing * F.col("_copies")), F.lit(0)).cast("long").alias("missing_cells"),
    )
    cells = F.col("n_rows") * F.lit(n_cols)
    return totals.select(
        "n_rows",
        F.lit(n_cols).alias("n_columns"),
        F.lit(classes.count(NUMERIC)).alias("n_numeric"),
        F.lit(classes.count(STRING)).alias("n_string"),
        F.lit(classes.count(TIMESTAMP)).alias("n_timestamp"),
        "missing_cells",
        F.try_divide(F.col("missing_cells") * 100.0, cells).alias("missing_pct"),
        "duplicate_rows",
        F.try_divide(F.col("duplicate_rows") * 100.0, F.col("n_rows")).alias("duplicate_pct"),
        (F.coalesce(F.try_divide(F.col("missing_cells") * 100.0, cells), F.lit(0.0)) < 10).alias("ready"),
    )


def _distinct_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the map ``n`` from a column's place in ``columns`` to its number of distinct texts.

    Texts longer than a digest are told apart by their digests, so no long text is shuffled.
    """
    short = lambda c: F.when(F.length(c) < 64, c).otherwise(F.sha2(c.cast("binary"), 256))
    cells = F.array(*[F.struct(F.lit(i).alias("i"), short(q(c)).alias("v")) for i, c in enumerate(columns)])
    distinct = df.select(F.inline(cells)).where("v is not null").distinct()
    counts = distinct.groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("n"))


def column_roles(df: DataFrame) -> DataFrame:
    """Per column: type class, exact distinct count of strings, and the key,
    metric-hint, metric, dimension and time flags guessed from name and type."""
    strings = string_columns(df)
    counts = _distinct_texts(df, strings) if strings else None
    rows = []
    for pos, f in enumerate(df.schema.fields, start=1):
        cls = type_class(f.dataType)
        if cls == STRING:
            n_distinct = F.coalesce(F.try_element_at("n", F.lit(strings.index(f.name))), F.lit(0).cast("long"))
            is_dim = n_distinct < DIMENSION_MAX_DISTINCT
        else:
            n_distinct = F.lit(None).cast("long")
            is_dim = F.lit(False)
        hint = _has_word(f.name, METRIC_HINT_WORDS)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(pos).alias("position"),
                F.lit(cls).cast("string").alias("type_class"),
                n_distinct.alias("n_distinct"),
                F.lit(_has_word(f.name, KEY_WORDS)).alias("is_key"),
                F.lit(hint).alias("is_metric_hint"),
                F.lit(cls == NUMERIC and (hint or _has_word(f.name, METRIC_EXTRA_WORDS))).alias("is_metric"),
                is_dim.alias("is_dimension"),
                F.lit(_has_word(f.name, TIME_WORDS) or cls == TIMESTAMP).alias("is_time"),
            )
        )
    base = counts if counts is not None else df.sparkSession.range(1)
    return inline_rows(base, rows)


def iso_datetime_ok(c: Column) -> Column:
    """True when the text is a real ISO date, optionally with a valid time."""
    return c.rlike(ISO_DATETIME_PATTERN) & F.substring(c, 1, 10).try_cast("date").isNotNull()


def detect_date_columns(df: DataFrame) -> DataFrame:
    """String columns in which every present value is an ISO date or timestamp
    (a column without present values qualifies). The text cells are unpivoted
    so one compiled check covers every column."""
    strings = string_columns(df)
    positions = {f.name: i for i, f in enumerate(df.schema.fields, start=1)}
    spark = df.sparkSession
    if not strings:
        return spark.createDataFrame([], "column_name string, position int")
    cells = F.array(*[F.struct(F.lit(i).alias("i"), q(c).alias("v")) for i, c in enumerate(strings)])
    long = df.select(F.explode(cells).alias("e")).select("e.i", "e.v").where(F.col("v").isNotNull())
    bad = long.where(~iso_datetime_ok(F.col("v"))).groupBy("i").agg(F.count(F.lit(1)).alias("bad"))
    names = spark.createDataFrame(
        [(i, c, positions[c]) for i, c in enumerate(strings)], "i int, column_name string, position int"
    )
    return (
        names.join(F.broadcast(bad), "i", "left")
        .where(F.coalesce(F.col("bad"), F.lit(0)) == 0)
        .orderBy("i")
        .select("column_name", "position")
    )


def long_values(df: DataFrame, cols: Sequence[str], keep_missing: bool = False) -> DataFrame:
    """(column_name, x): every present value of the numeric columns as double,
    one row per cell (missing cells too with ``keep_missing``). Aggregating
    this long table by column keeps a fixed number of compiled aggregates
    however wide the table is."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), num(df, c).alias("x")) for c in cols])
    long = df.select(F.explode(cells).alias("cv")).select("cv.column_name", "cv.x")
    return long if keep_missing else long.where(F.col("x").isNotNull())


def _column_order(cols: Sequence[str]) -> Column:
    return F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])[F.col("column_name")]


def _numeric_stats(df: DataFrame, cols: Sequence[str], quartiles: str | None) -> DataFrame:
    """One row per numeric column with a value: count, moments, extremes and
    quartiles. ``quartiles`` is ``"exact"`` (linear interpolation between
    order statistics, bounded memory per task), ``"approx"`` or None."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.skewness("x").alias("sk"),
        F.kurtosis("x").alias("ku"),
        F.var_pop("x").alias("vp"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    ]
    if quartiles == "approx":
        aggs.append(F.percentile_approx("x", [0.25, 0.5, 0.75], 10000).alias("qs"))
    long = long_values(df, cols)
    stats = long.groupBy("column_name").agg(*aggs)
    if quartiles == "exact":
        qs = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75]).select(
            "column_name", F.array("q0", "q1", "q2").alias("qs")
        )
        stats = stats.join(qs, "column_name", "left")
    flat = F.col("vp") == 0
    qs = F.col("qs") if quartiles else F.array(*[F.lit(None).cast("double")] * 3)
    return stats.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean",
        "std",
        F.when(flat, None).otherwise(F.col("sk")).alias("skewness"),
        F.when(flat, None).otherwise(F.col("ku")).alias("kurtosis"),
        "min",
        "max",
        qs[0].cast("double").alias("q25"),
        qs[1].cast("double").alias("median"),
        qs[2].cast("double").alias("q75"),
    ).orderBy(_column_order(cols))


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, population skewness and excess kurtosis,
    extremes and exact quartiles of every numeric column with a value."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [],
            "column_name string, n bigint, mean double, std double, skewness double, kurtosis double, "
            "min double, max double, q25 double, median double, q75 double",
        )
    return _numeric_stats(df, cols, "exact").where(F.col("n") > 0)


def approx_column_quartiles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Exact count and extremes with approximate quartiles (rank error about
    1/accuracy of the count), from mergeable sketches with bounded memory."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    stats = long_values(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("qs"),
    )
    return stats.orderBy(_column_order(cols)).select(
        "column_name", "n", "min", "max",
        F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q75"),
    )


def _pair_sums(columns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For all column pairs at once: counts and sums over the rows where both are present."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = np.zeros((4, columns, columns))
        for batch in batches:
            cells = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            there = ~np.isnan(cells)
            cells, there = np.where(there, cells, 0.0), there.astype(float)
            n += there.T @ there
            x += cells.T @ there
            xx += (cells * cells).T @ there
            xy += cells.T @ cells
        i, j = np.triu_indices(columns, 1)
        sums = {"n": n[i, j], "x": x[i, j], "y": x[j, i], "xx": xx[i, j], "yy": xx[j, i], "xy": xy[i, j]}
        yield pa.RecordBatch.from_pydict({"i": i.astype("int32"), "j": j.astype("int32"), **sums})

    return add_up


def pair_correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of every numeric column pair i < j over rows where both are
    present, with the number of such rows; pairs without a defined r are left
    out. Each task reduces its rows to one row of sums per pair by matrix
    products, so wide tables make no row per pair and record."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, r double, n bigint")
    values = df.select(*[num(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    # Sums of distances from the mean lose no digits; a constant column gives exact zeros.
    centres = values.agg(*[F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)).alias(c) for c in values.columns]).first()
    centred = values.select(*[(F.col(c) - F.lit(centres[c] or 0.0)).alias(c) for c in values.columns])
    sums = centred.mapInArrow(_pair_sums(len(cols)), "i int, j int, n double, x double, y double, xx double, yy double, xy double")
    names = ("n", "x", "y", "xx", "yy", "xy")
    stats = sums.groupBy("i", "j").agg(*[F.sum(s).alias(s) for s in names]).where("n >= 2")
    n, x, y, xx, yy, xy = map(F.col, names)
    sxx, syy = xx - x * x / n, yy - y * y / n
    r = (xy - x * y / n) / F.sqrt(sxx * syy)
    # A spread this far below the sum of squares is rounding: the column is constant there.
    varied = (sxx > 1e-14 * xx) & (syy > 1e-14 * yy)
    labels = F.array(*[F.lit(c) for c in cols])
    return (
        stats.where(varied)
        .orderBy("i", "j")
        .select(
            F.get(labels, F.col("i")).alias("column_a"),
            F.get(labels, F.col("j")).alias("column_b"),
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r"),
            n.cast("long").alias("n"),
        )
    )


def strong_correlations(df: DataFrame, threshold: float = 0.7, columns: Sequence[str] | None = None) -> DataFrame:
    """Numeric column pairs whose Pearson r exceeds ``threshold`` in absolute value."""
    return pair_correlations(df, columns).where(F.abs("r") > threshold)


def _with_k2(stats: DataFrame) -> DataFrame:
    """Add the D'Agostino-Pearson omnibus statistic ``k2`` from ``n``,
    population ``skewness`` and excess ``kurtosis`` (D'Agostino 1970;
    Anscombe and Glynn 1983), one intermediate at a time so that no term is
    repeated inside one expression."""
    c = F.col
    n = c("_n")
    step = stats.withColumn("_n", c("n").cast("double"))
    step = step.select(
        "*",
        (c("skewness") * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))).alias("_y"),
        (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))).alias("_beta2"),
        (
            (c("kurtosis") + 3.0 - 3.0 * (n - 1) / (n + 1))
            / F.sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)))
        ).alias("_x"),
        (
            6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
        ).alias("_sb1"),
    )
    step = step.select(
        "*",
        (F.sqrt(2.0 * (c("_beta2") - 1)) - 1).alias("_w2"),
        (6.0 + 8.0 / c("_sb1") * (2.0 / c("_sb1") + F.sqrt(1 + 4.0 / (c("_sb1") * c("_sb1"))))).alias("_a"),
    )
    step = step.select(
        "*",
        (c("_y") / F.sqrt(2.0 / (c("_w2") - 1))).alias("_u"),
        (1 + c("_x") * F.sqrt(2.0 / (c("_a") - 4.0))).alias("_den"),
    )
    step = step.select(
        "*",
        F.when(c("_y") == 0, F.lit(0.0))
        .otherwise(F.log(c("_u") + F.sqrt(c("_u") * c("_u") + 1)) / F.sqrt(0.5 * F.log(c("_w2"))))
        .alias("_z1"),
        (
            ((1 - 2.0 / (9.0 * c("_a"))) - F.signum(c("_den")) * F.cbrt((1 - 2.0 / c("_a")) / F.abs(c("_den"))))
            / F.sqrt(2.0 / (9.0 * c("_a")))
        ).alias("_z2"),
    )
    temp = ["_n", "_y", "_beta2", "_x", "_sb1", "_w2", "_a", "_u", "_den", "_z1", "_z2"]
    return step.withColumn("k2", c("_z1") * c("_z1") + c("_z2") * c("_z2")).drop(*temp)


def normality_test(df: DataFrame, columns: Sequence[str] | None = None, min_values: int = 9) -> DataFrame:
    """D'Agostino-Pearson test per numeric column with at least ``min_values``
    values; computed entirely from count, skewness and kurtosis."""
    stats = _numeric_stats(df, list(columns) if columns is not None else numeric_columns(df), None)
    tested = _with_k2(stats.where(F.col("n") >= min_values))
    p = F.exp(-F.col("k2") / 2.0)
    return tested.select(
        "column_name",
        "n",
        "skewness",
        "kurtosis",
        "k2",
        p.alias("p"),
        (p > 0.05).alias("is_normal"),
    )


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every present value of the string columns.

    The columns are unpivoted and counted in one aggregation; partial
    aggregation on the executors collapses hot values before the shuffle.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).alias("value")) for c in cols])).alias("cv")
    ).select("cv.column_name", "cv.value")
    return stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per string column: exact distinct count, most frequent value (ties to
    the smallest in code-point order) and its count."""
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct bigint, top_value string, top_count bigint")
    counts = _value_counts(df, cols)
    top = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("best"),
    )
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    return top.select(
        "column_name",
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.col("best.value").alias("top_value"),
        (-F.col("best.neg")).cast("long").alias("top_count"),
    ).orderBy(pos[F.col("column_name")])


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """The most frequent value of each string column (ties to the smallest);
    one small row per column reaches the driver."""
    if not columns:
        return {}
    got = {r["column_name"]: r["top_value"] for r in categorical_profile(df, columns).collect()}
    return {c: got.get(c) for c in columns}


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, position, type_class, missing_count, n_rows) for every column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)
    ]
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(type_class(f.dataType)).cast("string").alias("type_class"),
            F.col(f"m{i}").cast("long").alias("missing_count"),
            F.col("n_rows").cast("long").alias("n_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return inline_rows(df.agg(*aggs), rows)


def missing_profile(df: DataFrame) -> DataFrame:
    """Columns with gaps: missing count and percent of rows, most gaps first."""
    counts = missing_counts(df).where(F.col("missing_count") > 0)
    # One row per column: a window over the whole (tiny) table is fine here.
    w = Window.orderBy(F.desc("missing_count"), F.asc("position"))
    return counts.select(
        "column_name",
        "missing_count",
        (F.col("missing_count") * 100.0 / F.col("n_rows")).alias("missing_pct"),
        F.row_number().over(w).alias("rank"),
    )


def imputation_advice(df: DataFrame, drop_above_pct: float = 50.0) -> DataFrame:
    """How to fill each column with gaps: drop, mean_or_median, mode,
    forward_or_backward_fill or investigate; the first matching rule wins."""
    counts = missing_counts(df).where(F.col("missing_count") > 0)
    pct = F.col("missing_count") * 100.0 / F.col("n_rows")
    advice = (
        F.when(pct > drop_above_pct, "drop")
        .when(F.col("type_class") == NUMERIC, "mean_or_median")
        .when(F.col("type_class") == STRING, "mode")
        .when(F.col("type_class") == TIMESTAMP, "forward_or_backward_fill")
        .otherwise("investigate")
    )
    return counts.orderBy("position").select("column_name", "missing_count", pct.alias("missing_pct"), advice.alias("advice"))


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per string column: HyperLogLog++ distinct count (relative standard
    deviation ``rsd``, so a 5% error bound is five deviations away;
    a smaller ``rsd`` tightens it at the cost of a larger sketch per column)
    and the exact number of present values."""
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct_approx bigint, n_values bigint")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.approx_count_distinct(q(c), rsd).alias(f"d{i}"), F.count(q(c)).alias(f"n{i}")]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"d{i}").cast("long").alias("n_distinct_approx"),
            F.col(f"n{i}").cast("long").alias("n_values"),
        )
        for i, c in enumerate(cols)
    ]
    return inline_rows(df.agg(*aggs), rows)


__all__ = [
    "source_summary",
    "column_roles",
    "detect_date_columns",
    "numeric_profile",
    "approx_column_quartiles",
    "pair_correlations",
    "strong_correlations",
    "normality_test",
    "categorical_profile",
    "column_modes",
    "missing_counts",
    "missing_profile",
    "imputation_advice",
    "approx_distinct_profile",
]
