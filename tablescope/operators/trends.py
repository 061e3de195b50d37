"""Monthly time series: totals, growth, seasonality, rolling anomalies, slope.

The rows are reduced to one row per observed calendar month with one
aggregation; everything after that works on the monthly series, whose length
is bounded by the calendar (twelve rows a year), so plain windows are fine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import TIMESTAMP, field, num, numeric_columns, q, require, timestamp_columns, type_class
from tablescope.operators.clean import parse_timestamp
from tablescope.operators.profile import detect_date_columns

INSUFFICIENT = "insufficient_data"
OK = "ok"


def month_of(df: DataFrame, date: str) -> F.Column:
    """First day of the calendar month of a timestamp, date or ISO text column."""
    f = field(df, date)
    cls = type_class(f.dataType)
    if cls == TIMESTAMP:
        ts = q(date)
    elif cls == "string":
        ts = parse_timestamp(q(date))
    else:
        raise ValueError(f"column {date!r} is not a date, timestamp or date text")
    return F.trunc(ts, "month")


def monthly_series(df: DataFrame, date: str, metric: str) -> DataFrame:
    """(period, total): the metric summed per observed calendar month, over
    rows where both date and metric are present."""
    require(df, [date, metric])
    x = num(df, metric)
    period = month_of(df, date)
    return (
        df.select(period.alias("period"), x.alias("x"))
        .where(F.col("period").isNotNull() & F.col("x").isNotNull())
        .groupBy("period")
        .agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
    )


def overall_growth(df: DataFrame, date: str, metric: str) -> DataFrame:
    """First and last month with their totals, percent growth (0 when the
    first total is 0) and growth, decline or stable."""
    series = monthly_series(df, date, metric)
    one = series.agg(
        F.count(F.lit(1)).alias("months"),
        F.min("period").alias("first_period"),
        F.min_by("total", "period").alias("first_total"),
        F.max("period").alias("last_period"),
        F.max_by("total", "period").alias("last_total"),
    )
    enough = F.col("months") >= 2
    growth = F.when(F.col("first_total") == 0, F.lit(0.0)).otherwise(
        F.try_divide((F.col("last_total") - F.col("first_total")) * 100.0, F.col("first_total"))
    )
    return one.select(
        F.when(enough, OK).otherwise(INSUFFICIENT).alias("status"),
        F.when(enough, F.col("first_period")).alias("first_period"),
        F.when(enough, F.col("first_total")).alias("first_total"),
        F.when(enough, F.col("last_period")).alias("last_period"),
        F.when(enough, F.col("last_total")).alias("last_total"),
        F.when(enough, growth).alias("growth_pct"),
    ).withColumn(
        "trend",
        F.when(F.col("growth_pct").isNull(), None)
        .when(F.col("growth_pct") > 10, "growth")
        .when(F.col("growth_pct") < -10, "decline")
        .otherwise("stable"),
    )


def seasonality(df: DataFrame, date: str, metric: str, min_months: int = 24) -> DataFrame:
    """Mean of the monthly totals per month of year, with peak and trough
    (ties to the smaller month); no rows with under ``min_months`` months."""
    series = monthly_series(df, date, metric)
    months = series.agg(F.count(F.lit(1)).alias("months"))
    by_month = (
        series.crossJoin(months)
        .where(F.col("months") >= min_months)
        .groupBy(F.month("period").alias("month"))
        .agg(F.avg("total").alias("avg_total"))
    )
    hi = Window.orderBy(F.desc("avg_total"), F.asc("month"))
    lo = Window.orderBy(F.asc("avg_total"), F.asc("month"))
    return by_month.select(
        F.col("month").cast("int").alias("month"),
        F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM").alias("month_name"),
        "avg_total",
        (F.row_number().over(hi) == 1).alias("is_peak"),
        (F.row_number().over(lo) == 1).alias("is_trough"),
    ).orderBy("month")


def rolling_anomalies(df: DataFrame, date: str, metric: str, min_months: int = 13, window: int = 3, k: float = 2.0) -> DataFrame:
    """Monthly totals against the mean of this and the previous ``window - 1``
    observed months; a month is anomalous when its absolute deviation exceeds
    ``k`` sample standard deviations of all deviations."""
    series = monthly_series(df, date, metric)
    trailing = Window.orderBy("period").rowsBetween(-(window - 1), 0)
    rolled = series.select(
        "period",
        "total",
        F.when(F.count(F.lit(1)).over(trailing) == window, F.avg("total").over(trailing)).alias("rolling_mean"),
    ).withColumn("deviation", F.abs(F.col("total") - F.col("rolling_mean")))
    whole = Window.partitionBy(F.lit(1))
    scored = rolled.select(
        "*",
        (F.lit(k) * F.stddev_samp("deviation").over(whole)).alias("threshold"),
        F.count(F.lit(1)).over(whole).alias("months"),
    )
    return (
        scored.where(F.col("months") >= min_months)
        .select(
            "period",
            "total",
            "rolling_mean",
            "deviation",
            "threshold",
            F.coalesce(F.col("deviation") > F.col("threshold"), F.lit(False)).alias("is_anomaly"),
        )
        .orderBy("period")
    )


def default_date(df: DataFrame) -> str | None:
    """The first timestamp column, else the first text column of ISO dates."""
    stamps = timestamp_columns(df)
    if stamps:
        return stamps[0]
    found = detect_date_columns(df).orderBy("position").first()
    return found["column_name"] if found else None


def trend_slope(df: DataFrame, date: str | None = None, metrics: Sequence[str] | None = None, first: int = 3) -> DataFrame:
    """Least-squares slope of each metric's monthly mean against the month
    number 0..k-1; increasing when positive, else decreasing. Needs 2 months.
    Defaults: the first date column and the first ``first`` numeric columns."""
    date = date or default_date(df)
    if date is None:
        raise ValueError("the table has no date column")
    metrics = list(metrics) if metrics is not None else [c for c in numeric_columns(df)][:first]
    require(df, [date, *metrics])
    period = month_of(df, date)
    stacked = df.select(
        period.alias("period"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), num(df, m).alias("x")) for m in metrics])).alias("mx"),
    ).select("period", "mx.metric", "mx.x")
    monthly = (
        stacked.where(F.col("period").isNotNull() & F.col("x").isNotNull())
        .groupBy("metric", "period")
        .agg(F.avg("x").alias("mean"))
    )
    numbered = monthly.withColumn(
        "i", (F.row_number().over(Window.partitionBy("metric").orderBy("period")) - 1).cast("double")
    )
    order = F.create_map(*[x for i, m in enumerate(metrics) for x in (F.lit(m), F.lit(i))])
    return (
        numbered.groupBy("metric")
        .agg(F.count(F.lit(1)).cast("int").alias("k"), F.regr_slope("mean", "i").alias("slope"))
        .where(F.col("k") >= 2)
        .select(
            "metric",
            "k",
            "slope",
            F.abs("slope").alias("abs_slope"),
            F.when(F.col("slope") > 0, "increasing").otherwise("decreasing").alias("direction"),
        )
        .orderBy(order[F.col("metric")])
    )
