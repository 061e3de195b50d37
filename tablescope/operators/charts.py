"""The small tables behind charts and dashboard panels.

A chart of a huge table is drawn from a few hundred numbers; these operators
compute those numbers on the cluster (group sums, bins, quartiles) and hand
back tables of chart size. Only ``scatter_data`` keeps one point per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import (
    inline_rows,
    missing,
    missing_cells,
    num,
    numeric_columns,
    q,
    require,
    string_columns,
    type_class,
)
from tablescope.functions.quantiles import exact_quantiles
from tablescope.functions.ranking import running_totals
from tablescope.operators.trends import month_of


def bar_data(df: DataFrame, x: str, y: str, color: str | None = None) -> DataFrame:
    """Bar heights: the sum of y (0 if none) per x, or per x and colour."""
    require(df, [x, y] + ([color] if color else []))
    keys = [q(x).alias("x")] + ([q(color).alias("color")] if color else [])
    cond = q(x).isNotNull() & (q(color).isNotNull() if color else F.lit(True))
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(num(df, y)), F.lit(0.0)).alias("height"))
        .orderBy(*[k for k in ("x", "color")][: 2 if color else 1])
    )


def line_data(df: DataFrame, x: str, y: str, color: str | None = None, time_unit: str | None = "month", max_points: int | None = None) -> DataFrame:
    """Line points: the sum of y per series and x, with the 1-based position
    of the point in its series. With ``time_unit='month'`` x is the first day
    of its calendar month. Rows missing x, y or the series are left out.
    ``max_points`` keeps that many evenly spaced points of a longer series."""
    require(df, [x, y] + ([color] if color else []))
    xv = month_of(df, x) if time_unit == "month" else q(x)
    pts = df.select(
        (q(color) if color else F.lit(None).cast("string")).alias("series"),
        xv.alias("x"),
        num(df, y).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("series").isNotNull() if color else F.lit(True)))
    sums = pts.groupBy("series", "x").agg(F.sum("y").alias("y"))
    if time_unit == "month":
        # At most twelve points a year per series: a window per series is small.
        seq = F.row_number().over(Window.partitionBy("series").orderBy("x"))
        out = sums.withColumn("seq", seq.cast("int"))
    else:
        out = running_totals(sums.where(F.col("series").isNotNull()) if color else sums.fillna({"series": ""}), [F.asc("x")], {"seq": F.lit(1)}, partition_by=["series"])
        out = out.withColumn("seq", F.col("seq").cast("int"))
    if max_points is not None:
        lengths = out.groupBy("series").agg(F.max("seq").alias("length"))
        part = [F.floor((F.col("seq") - back) * max_points / F.col("length")) for back in (1, 2)]
        same = out["series"].eqNullSafe(lengths["series"])
        out = out.join(lengths, same).drop(lengths["series"]).where((F.col("length") <= max_points) | (part[0] > part[1]))
    return out.select("series", "x", "y", "seq").orderBy("series", "x")


def scatter_data(df: DataFrame, x: str, y: str, color: str | None = None, max_points: int | None = None) -> DataFrame:
    """One point per row where x and y are present; with ``max_points``, a
    deterministic pseudo-random subset of that size (by row hash)."""
    require(df, [x, y] + ([color] if color else []))
    pts = df.select(
        num(df, x).alias("x"),
        num(df, y).alias("y"),
        (q(color).cast("string") if color else F.lit(None).cast("string")).alias("color"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    if max_points is not None:
        pts = pts.orderBy(F.xxhash64("x", "y", "color")).limit(max_points)
    return pts


def pie_data(df: DataFrame, names: str, values: str) -> DataFrame:
    """Sum of values per label and its percent of all labels' sums."""
    require(df, [names, values])
    per = df.where(q(names).isNotNull()).groupBy(q(names).alias("label")).agg(
        F.coalesce(F.sum(num(df, values)), F.lit(0.0)).alias("total")
    )
    whole = per.agg(F.sum("total").alias("all"))
    return (
        per.crossJoin(F.broadcast(whole))
        .select("label", "total", F.try_divide(F.col("total") * 100.0, F.col("all")).alias("share_pct"))
        .orderBy("label")
    )


def histogram_data(df: DataFrame, x: str, color: str | None = None, bins: int = 20) -> DataFrame:
    """Counts per equal-width bin of x (per colour): bins span the min and max
    of all present x, the maximum falls in the last bin, a constant column in
    bin 0. Rows missing x or the colour are not counted. A text column is
    counted per value instead (``bin`` is then the 0-based position of the
    value in code-point order, ``label`` the value)."""
    require(df, [x] + ([color] if color else []))
    colour = q(color).cast("string") if color else F.lit(None).cast("string")
    if type_class(df.schema[x].dataType) != "numeric":
        pts = df.select(q(x).cast("string").alias("label"), colour.alias("color")).where(F.col("label").isNotNull())
        if color:
            pts = pts.where(F.col("color").isNotNull())
        counts = pts.groupBy("color", "label").agg(F.count(F.lit(1)).alias("n"))
        position = F.dense_rank().over(Window.orderBy("label")) - 1
        # One row per (colour, value): a chart's worth of bars, not input-sized.
        return counts.select("color", position.cast("int").alias("bin"), "label", "n").orderBy("color", "bin")
    xv = num(df, x)
    rng = df.agg(F.min(xv).alias("lo"), F.max(xv).alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / bins
    )
    pts = df.select(xv.alias("v"), colour.alias("color"))
    pts = pts.where(F.col("v").isNotNull() & (F.col("color").isNotNull() if color else F.lit(True)))
    binned = pts.crossJoin(F.broadcast(rng)).withColumn(
        "bin",
        F.when(F.col("width") == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")), F.lit(bins - 1))
        ).cast("int"),
    )
    return (
        binned.groupBy("color", "bin", "lo", "width")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "color",
            "bin",
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_end"),
            "n",
        )
        .orderBy("color", "bin")
    )


def box_data(df: DataFrame, x: str, y: str | None = None, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per group of x: count, quartiles, whiskers (the extreme values inside
    the 1.5-IQR fences) and the count of values outside them. Without y, x is
    the value and there is one group. ``approx`` takes quartiles from a
    bounded-memory sketch; whiskers and counts always follow the quartiles."""
    if y is None:
        # One box for the whole column, under an empty group label.
        value, group = num(df, x), F.lit("")
        require(df, [x])
    else:
        require(df, [x, y])
        value, group = num(df, y), q(x).cast("string")
    pts = df.select(group.alias("group_value"), value.alias("v")).where(F.col("v").isNotNull())
    if y is not None:
        pts = pts.where(F.col("group_value").isNotNull())
    if approx:
        stats = pts.groupBy("group_value").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("qs")
        )
    else:
        stats = exact_quantiles(pts, ["group_value"], [0.25, 0.5, 0.75], value="v").select(
            "group_value", "n", F.array("q0", "q1", "q2").alias("qs")
        )
    stats = stats.select(
        "group_value",
        "n",
        F.col("qs")[0].cast("double").alias("q1"),
        F.col("qs")[1].cast("double").alias("median"),
        F.col("qs")[2].cast("double").alias("q3"),
    )
    fences = stats.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"),
    )
    # One row per group on the right: small enough to broadcast when groups
    # are few, and a plain equi-join otherwise.
    joined = pts.join(fences.select("group_value", "lo_f", "hi_f"), on="group_value", how="inner")
    tails = joined.groupBy("group_value").agg(
        F.min(F.when(F.col("v") >= F.col("lo_f"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi_f"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo_f")) | (F.col("v") > F.col("hi_f"))).alias("n_outliers"),
    )
    return (
        stats.join(tails, on="group_value", how="inner")
        .select(
            "group_value",
            F.col("n").cast("long").alias("n"),
            "q1",
            "median",
            "q3",
            "lower_whisker",
            "upper_whisker",
            F.col("n_outliers").cast("long").alias("n_outliers"),
        )
        .orderBy("group_value")
    )


def dashboard_kpi(df: DataFrame, metric: str | None = None) -> DataFrame:
    """Headline figure: count, total and mean of the metric and the total's
    percent change from the mean (which is 100 * (count - 1))."""
    metric = metric or (numeric_columns(df) or [None])[0]
    if metric is None:
        raise ValueError("the table has no numeric column")
    x = num(df, metric)
    return df.agg(F.count(x).alias("n"), F.coalesce(F.sum(x), F.lit(0.0)).alias("total"), F.avg(x).alias("mean")).select(
        F.col("n").cast("long").alias("n"),
        "total",
        "mean",
        F.when(F.col("mean") != 0, F.try_divide((F.col("total") - F.col("mean")) * 100.0, F.col("mean"))).alias(
            "change_pct"
        ),
    )


def top_groups(df: DataFrame, dimension: str, metric: str, n: int = 10, largest: bool = True) -> DataFrame:
    """The n groups with the largest (or smallest) metric sum, ranked from 1;
    ties by group value ascending. A distributed top-k: each task keeps its
    best n groups and only those are merged."""
    require(df, [dimension, metric])
    per = df.where(q(dimension).isNotNull()).groupBy(q(dimension).alias("group_value")).agg(
        F.coalesce(F.sum(num(df, metric)), F.lit(0.0)).alias("total")
    )
    order = [F.desc("total") if largest else F.asc("total"), F.asc("group_value")]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "group_value", "total")


def dashboard_top_categories(df: DataFrame, dimension: str | None = None, metric: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` groups of the dimension with the largest metric sum."""
    dimension = dimension or (string_columns(df) or [None])[0]
    metric = metric or (numeric_columns(df) or [None])[0]
    if dimension is None or metric is None:
        raise ValueError("the panel needs a string and a numeric column")
    return top_groups(df, dimension, metric, n)


def dashboard_share(df: DataFrame, dimension: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values by row count (ties by value) and their
    shares among those k."""
    dimension = dimension or (string_columns(df) or [None])[0]
    if dimension is None:
        raise ValueError("the panel needs a string column")
    per = df.where(q(dimension).isNotNull()).groupBy(q(dimension).alias("group_value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = [F.desc("n"), F.asc("group_value")]
    top = per.orderBy(*order).limit(k)
    whole = Window.partitionBy(F.lit(1))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "group_value",
        F.col("n").cast("long").alias("n"),
        (F.col("n") * 100.0 / F.sum("n").over(whole)).alias("share_pct"),
    ).orderBy("rank")


def completeness_panel(df: DataFrame, k: int = 5) -> DataFrame:
    """Present-value counts of the first ``k`` columns, with table size,
    column counts and missing cells on every row."""
    first = df.columns[:k]
    n_numeric = len(numeric_columns(df))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(missing_cells(df)), F.lit(0)).alias("missing")]
    aggs += [F.count_if(~missing(df, c)).alias(f"c{i}") for i, c in enumerate(first)]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"c{i}").cast("long").alias("non_null"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(n_numeric).alias("n_numeric"),
            F.col("missing").cast("long").alias("missing_cells"),
        )
        for i, c in enumerate(first)
    ]
    return inline_rows(df.agg(*aggs), rows)
