"""Cleaning: fill gaps, drop whole-row repeats, type date text, drop incomplete rows.

Fill values are fitted with one aggregate over the table; only one small row
per column (a median or a mode) reaches the driver, and is applied as a
literal inside the projection so the rows themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    NUMERIC,
    TIMESTAMP,
    field,
    missing,
    num,
    numeric_columns,
    q,
    require,
    string_columns,
    type_class,
)
from tablescope.functions.quantiles import exact_quantiles
from tablescope.operators.profile import column_modes, long_values

DEFAULT_TIMESTAMP_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")


def _fill_numeric(df: DataFrame, cols: Sequence[str], approx: bool, accuracy: int) -> DataFrame:
    if not cols:
        return df
    gaps_row = df.agg(*[F.count_if(missing(df, c)).alias(f"g{i}") for i, c in enumerate(cols)]).first()
    gaps = {c: gaps_row[f"g{i}"] for i, c in enumerate(cols)}
    todo = [c for c in cols if gaps[c] > 0]
    if not todo:
        return df
    long = long_values(df, todo)
    if approx:
        fits = long.groupBy("column_name").agg(F.percentile_approx("x", 0.5, accuracy).cast("double").alias("q0"))
    else:
        fits = exact_quantiles(long, ["column_name"], [0.5])
    medians = {r["column_name"]: r["q0"] for r in fits.collect()}
    out = []
    for name in df.columns:
        if name in todo:
            kind = field(df, name).dataType
            if isinstance(kind, T.DecimalType):
                filled = F.coalesce(q(name), F.lit(medians.get(name)).cast(kind))
            else:
                filled = F.coalesce(num(df, name), F.lit(medians.get(name)).cast("double"))
            out.append(filled.alias(name))
        else:
            out.append(q(name))
    return df.select(*out)


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL and NaN of each numeric column with its exact median
    (linear interpolation). A column with gaps becomes double, but decimals
    keep their type; an all-null column stays null; columns without gaps keep
    their type."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    require(df, cols, "numeric")
    return _fill_numeric(df, cols, approx=False, accuracy=0)


def approx_impute_median(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As ``impute_median`` with medians from a quantile sketch: each fill
    value is a value of its column whose rank is within about n/accuracy of
    the middle. Memory per column is bounded whatever the table size."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    require(df, cols, "numeric")
    return _fill_numeric(df, cols, approx=True, accuracy=accuracy)


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL of each string column with its most frequent value (exact
    comparison, ties to the smallest); an all-null column stays null."""
    cols = list(columns) if columns is not None else string_columns(df)
    require(df, cols, "string")
    modes = column_modes(df, cols)
    out = []
    for name in df.columns:
        if name in modes and modes[name] is not None:
            out.append(F.coalesce(q(name), F.lit(modes[name])).alias(name))
        else:
            out.append(q(name))
    return df.select(*out)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()


def clean(df: DataFrame) -> DataFrame:
    """Median fill of numeric columns and mode fill of string columns, both
    fitted on all rows, then removal of whole-row repeats (including repeats
    that filling created). Cleaning the result again changes nothing."""
    return drop_duplicate_rows(impute_mode(impute_median(df)))


def parse_timestamp(c: Column, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """The first format that parses the whole text, as timestamp_ntz; NULL when
    none does or the text is not a real calendar date or time."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats])


def coerce_timestamp(
    df: DataFrame, column: str, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS, keep_missing: bool = False
) -> DataFrame:
    """Type a date column as timestamp_ntz. Rows where it is missing or does not
    parse are dropped, or kept with a null if ``keep_missing``. Numeric columns are
    refused: a number is not a date."""
    f = field(df, column)
    if type_class(f.dataType) == NUMERIC:
        raise ValueError(f"column {column!r} is numeric and cannot be read as a timestamp")
    if type_class(f.dataType) == TIMESTAMP:
        parsed = q(column).cast("timestamp_ntz")
    else:
        parsed = parse_timestamp(q(column).cast("string"), formats)
    typed = df.withColumn(column, parsed)
    return typed if keep_missing else typed.where(q(column).isNotNull())


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is present (NaN counts as missing)."""
    require(df, columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~missing(df, c)
    return df.where(cond)

