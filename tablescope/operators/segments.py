"""Business and segment aggregations: totals, rankings, concentration, Pareto.

Groups are formed with one shuffle on the group key (after partial
aggregation on the executors, so a dominant key costs no more than any other).
Ranks and running sums over the groups use ``running_totals``, which never
sends all groups to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import (
    NUMERIC,
    field,
    missing_cells,
    num,
    numeric_columns,
    q,
    require,
    string_columns,
    type_class,
)
from tablescope.functions.ranking import running_totals
from tablescope.workspace import cut_lineage
from tablescope.operators.clean import drop_incomplete
from tablescope.operators.profile import METRIC_EXTRA_WORDS, METRIC_HINT_WORDS, _has_word

# Substrings of a numeric column name that make it the headline figure.
HEADLINE_WORDS = ("revenue", "sales", "amount", "value")


def metric_columns(df: DataFrame) -> list[str]:
    """Numeric columns whose lower-cased name holds a metric word."""
    return [
        c
        for c in numeric_columns(df)
        if _has_word(c, METRIC_HINT_WORDS) or _has_word(c, METRIC_EXTRA_WORDS)
    ]


def dimension_columns(df: DataFrame, max_distinct: int = 50) -> list[str]:
    """String columns with fewer than ``max_distinct`` distinct values, in
    schema order. A HyperLogLog pass screens out the many-valued columns, so
    exact distinct counts run only on the few candidates."""
    cols = string_columns(df)
    if not cols:
        return []
    rough = df.agg(*[F.approx_count_distinct(q(c), 0.05).alias(f"a{i}") for i, c in enumerate(cols)]).first()
    candidates = [c for i, c in enumerate(cols) if rough[f"a{i}"] < 2 * max_distinct]
    if not candidates:
        return []
    row = df.agg(*[F.count_distinct(q(c)).alias(f"d{i}") for i, c in enumerate(candidates)]).first()
    return [c for i, c in enumerate(candidates) if row[f"d{i}"] < max_distinct]


def group_totals(df: DataFrame, dimension: str, metric: str) -> DataFrame:
    """(group_value, total, n, mean) per present key: total is the sum of
    present metric values (0 if none), n their count, mean their mean."""
    require(df, [dimension, metric])
    x = num(df, metric)
    return (
        df.where(q(dimension).isNotNull())
        .groupBy(q(dimension).alias("group_value"))
        .agg(
            F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
            F.count(x).alias("n"),
            F.avg(x).alias("mean"),
        )
    )


def rank_groups(totals: DataFrame, partition_by: Sequence[str] = (), extra: dict | None = None) -> DataFrame:
    """Add ``rank`` (1 = largest total, ties by group_value ascending) and
    ``cum_total`` (running total down that order) within each partition."""
    sums = {"rank": F.lit(1), "cum_total": F.col("total")}
    if extra:
        sums.update(extra)
    ranked = running_totals(
        totals,
        order=[F.desc("total"), F.asc("group_value")],
        sums=sums,
        partition_by=partition_by,
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def metric_totals(df: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Sum (0 if none) and mean of every metric column; refuses a table
    without one."""
    cols = list(metrics) if metrics is not None else metric_columns(df)
    if not cols:
        raise ValueError("the table has no metric column (revenue, sales, amount, price, cost, value, profit)")
    require(df, cols, NUMERIC)
    one = df.agg(
        *[F.coalesce(F.sum(num(df, c)), F.lit(0.0)).alias(f"t{i}") for i, c in enumerate(cols)],
        *[F.avg(num(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("total"), F.col(f"m{i}").alias("mean"))
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*rows)))


def performers_by_metric(
    df: DataFrame, metrics: Sequence[str] | None = None, dimensions: Sequence[str] | None = None, k: int = 3, first: int = 2
) -> DataFrame:
    """Per metric, dimension and group: total, count and mean of the metric; rank by
    total (ties by value); top ``k`` and bottom ``k`` flags. Defaults: all metric columns
    and the first ``first`` dimension columns. One pass groups the table for all of them."""
    metrics = list(metrics) if metrics is not None else metric_columns(df)
    dimensions = list(dimensions) if dimensions is not None else dimension_columns(df)[:first]
    if not metrics or not dimensions:
        raise ValueError("performers need a metric column and a dimension column")
    require(df, [*metrics, *dimensions])
    keys = F.array(*[F.struct(F.lit(d).alias("dimension"), q(d).cast("string").alias("group_value")) for d in dimensions])
    stacked = df.select(F.inline(keys), *[num(df, m).alias(f"x{i}") for i, m in enumerate(metrics)])
    sums = [F.struct(F.lit(m).alias("metric"), F.coalesce(F.sum(f"x{i}"), F.lit(0.0)).alias("total"), F.count(f"x{i}").alias("n")) for i, m in enumerate(metrics)]
    groups = stacked.where(F.col("group_value").isNotNull()).groupBy("dimension", "group_value").agg(F.array(*sums).alias("sums"))
    totals = groups.select("dimension", "group_value", F.inline("sums")).withColumn("mean", F.try_divide(F.col("total"), F.col("n")))
    ranked = rank_groups(totals, partition_by=["metric", "dimension"])
    sizes = ranked.groupBy("metric", "dimension").agg(F.count(F.lit(1)).alias("groups"))
    place = lambda names: F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(i))])
    return (
        ranked.join(F.broadcast(sizes), ["metric", "dimension"])
        .orderBy(place(metrics)[F.col("metric")], place(dimensions)[F.col("dimension")], "rank")
        .select(
            "metric",
            "dimension",
            "group_value",
            "total",
            F.col("n").cast("long").alias("n"),
            "mean",
            "rank",
            (F.col("rank") <= k).alias("is_top"),
            (F.col("rank") > F.col("groups") - k).alias("is_bottom"),
        )
    )


def dimension_performers(
    df: DataFrame, metric: str | None = None, dimensions: Sequence[str] | None = None, k: int = 3, first: int = 2
) -> DataFrame:
    """``performers_by_metric`` for one metric, by default the first metric column."""
    metrics = [metric] if metric else metric_columns(df)[:1]
    return performers_by_metric(df, metrics, dimensions, k, first).drop("metric")


def _top_share(ranked: DataFrame, n_top) -> DataFrame:
    """One row from ranked groups: group count, n_top (a function of it), the
    summed totals and the part of them held by the n_top largest groups."""
    stats = ranked.agg(F.count(F.lit(1)).alias("n_groups"), F.sum("total").alias("all_total"))
    stats = stats.withColumn("n_top", n_top(F.col("n_groups")).cast("long"))
    top = ranked.crossJoin(F.broadcast(stats.select("n_top"))).where(F.col("rank") <= F.col("n_top"))
    top_sum = top.agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("top_total"))
    return stats.crossJoin(top_sum)


def concentration(df: DataFrame, dimension: str | None = None, metric: str | None = None, share: float = 0.2) -> DataFrame:
    """Share of the metric held by the top ``floor(share * groups)`` groups
    (0 when that is none); above 80 is high, below 50 balanced. Defaults: the
    first dimension column and the first metric column."""
    dimension = dimension or (dimension_columns(df) or [None])[0]
    metric = metric or (metric_columns(df) or [None])[0]
    if dimension is None or metric is None:
        raise ValueError("concentration needs a dimension column and a metric column")
    ranked = rank_groups(group_totals(df, dimension, metric))
    one = _top_share(ranked, lambda n: F.floor(n * share))
    pct = F.when(F.col("n_top") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("top_total") * 100.0, F.col("all_total"))
    )
    return one.select(
        F.lit(dimension).alias("dimension"),
        F.lit(metric).alias("metric"),
        F.col("n_groups").cast("long").alias("n_groups"),
        F.col("n_top").cast("long").alias("n_top"),
        pct.alias("top_share_pct"),
    ).withColumn(
        "level",
        F.when(F.col("top_share_pct") > 80, "high").when(F.col("top_share_pct") < 50, "balanced").otherwise("moderate"),
    )


def segment_totals(df: DataFrame, segment: str, metric: str) -> DataFrame:
    """(group_value, total, n, mean) over rows where both columns are present."""
    return group_totals(drop_incomplete(df, [segment, metric]), segment, metric)


def segment_performance(df: DataFrame, segment: str, metric: str) -> DataFrame:
    """Per segment: total, mean and count of the metric over complete rows,
    ranked by total; segment count and grand total on every row."""
    ranked = rank_groups(segment_totals(df, segment, metric))
    stats = ranked.agg(F.count(F.lit(1)).alias("n_segments"), F.sum("total").alias("grand_total"))
    return (
        ranked.crossJoin(F.broadcast(stats))
        .select(
            F.col("group_value").alias("segment"),
            "total",
            "mean",
            F.col("n").cast("long").alias("n"),
            "rank",
            F.col("n_segments").cast("long").alias("n_segments"),
            "grand_total",
        )
        .orderBy("rank")
    )


def segment_extremes(df: DataFrame, segment: str, metric: str, k: int = 5) -> DataFrame:
    """The first ``k`` and the last ``k`` segments by total (ties by name),
    with their overall rank; the worst comes last."""
    # Three small reads of the grouped table follow; materialise it once.
    totals = cut_lineage(segment_totals(df, segment, metric))
    n_groups = totals.agg(F.count(F.lit(1)).alias("groups"))
    top = totals.orderBy(F.desc("total"), F.asc("group_value")).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("group_value"))))
    bottom = totals.orderBy(F.asc("total"), F.desc("group_value")).limit(k)
    bottom = bottom.withColumn("pos", F.row_number().over(Window.orderBy(F.asc("total"), F.desc("group_value"))))
    bottom = bottom.crossJoin(F.broadcast(n_groups)).withColumn("rank", F.col("groups") - F.col("pos") + 1)
    cols = [F.col("group_value").alias("segment"), "total", "mean", F.col("n").cast("long").alias("n"), F.col("rank").cast("int").alias("rank")]
    return (
        top.select(F.lit("top").alias("side"), *cols)
        .unionByName(bottom.select(F.lit("bottom").alias("side"), *cols))
        .orderBy(F.desc("side"), "rank")
    )


def segment_pareto(df: DataFrame, segment: str, metric: str, cutoff: float = 80.0, high_below: float = 0.3) -> DataFrame:
    """Running total and percent down the segments ranked by total, when the
    grand total is positive. Segments at or below ``cutoff`` percent are
    within it, so the one that crosses is outside."""
    ranked = rank_groups(segment_totals(df, segment, metric))
    stats = ranked.agg(F.count(F.lit(1)).alias("n_segments"), F.sum("total").alias("grand_total"))
    with_pct = (
        ranked.crossJoin(F.broadcast(stats))
        .where(F.col("grand_total") > 0)
        .withColumn("cum_pct", F.col("cum_total") * 100.0 / F.col("grand_total"))
        .withColumn("within_80", F.col("cum_pct") <= cutoff)
    )
    within = with_pct.agg(F.count_if("within_80").alias("n_within_80"))
    return (
        with_pct.crossJoin(F.broadcast(within))
        .select(
            F.col("group_value").alias("segment"),
            "total",
            "rank",
            "cum_total",
            "cum_pct",
            "within_80",
            F.col("n_within_80").cast("long").alias("n_within_80"),
            (F.col("n_within_80") / F.col("n_segments") < high_below).alias("high_concentration"),
        )
        .orderBy("rank")
    )


def segment_stats(df: DataFrame, segment: str | None = None, metric: str | None = None) -> DataFrame:
    """Per segment: count, mean and sample std of the metric (0 when
    undefined); segment count; best and worst segment by mean. Defaults: the
    first string column by the first numeric column."""
    segment = segment or (string_columns(df) or [None])[0]
    metric = metric or (numeric_columns(df) or [None])[0]
    if segment is None or metric is None:
        raise ValueError("segment statistics need a string column and a numeric column")
    require(df, [segment, metric])
    x = num(df, metric)
    per = (
        df.where(q(segment).isNotNull())
        .groupBy(q(segment).alias("segment"))
        .agg(
            F.count(x).alias("n"),
            F.coalesce(F.avg(x), F.lit(0.0)).alias("mean"),
            F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("std"),
        )
    )
    picks = per.agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.min(F.struct((-F.col("mean")).alias("k"), F.col("segment").alias("s"))).alias("best"),
        F.min(F.struct(F.col("mean").alias("k"), F.col("segment").alias("s"))).alias("worst"),
    )
    return (
        per.crossJoin(F.broadcast(picks))
        .select(
            "segment",
            F.col("n").cast("long").alias("n"),
            "mean",
            "std",
            F.col("n_segments").cast("long").alias("n_segments"),
            (F.col("segment") == F.col("best.s")).alias("is_best"),
            (F.col("segment") == F.col("worst.s")).alias("is_worst"),
        )
        .orderBy("segment")
    )


def executive_summary(df: DataFrame, metric: str | None = None, dimension: str | None = None) -> DataFrame:
    """One row: size, headline total and mean, top group, completeness grade
    and the share of the top ``max(1, groups // 5)`` groups."""
    if metric is None:
        heads = [c for c in numeric_columns(df) if _has_word(c, HEADLINE_WORDS)]
        metric = heads[0] if heads else (numeric_columns(df) or [None])[0]
    if dimension is None:
        dimension = (string_columns(df) or [None])[0]
    if metric is None or dimension is None:
        raise ValueError("executive summary needs a numeric and a string column")
    if type_class(field(df, metric).dataType) != NUMERIC:
        raise ValueError(f"column {metric!r} is not numeric")
    n_cols = len(df.columns)
    x = num(df, metric)
    size = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
        F.avg(x).alias("mean"),
        F.coalesce(F.sum(missing_cells(df)), F.lit(0)).alias("missing"),
    )
    ranked = rank_groups(group_totals(df, dimension, metric))
    shares = _top_share(ranked, lambda n: F.greatest(F.lit(1), F.floor(n / 5)))
    best = ranked.where(F.col("rank") == 1).select(F.struct(F.col("group_value").alias("g")).alias("best"))
    pct = F.try_divide(F.col("missing") * 100.0, F.col("n_rows") * F.lit(n_cols))
    # A table whose dimension is always missing has no top group but still a summary.
    return size.join(shares, F.lit(True), "left").join(best, F.lit(True), "left").select(
        F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(n_cols).alias("n_columns"),
        "total",
        "mean",
        F.col("best.g").alias("top_group"),
        pct.alias("missing_pct"),
        F.when(pct < 1, "excellent").when(pct < 5, "good").otherwise("needs_attention").alias("completeness"),
        F.col("n_top").cast("int").alias("n_top_groups"),
        F.try_divide(F.col("top_total") * 100.0, F.col("all_total")).alias("top_share_pct"),
    )
