"""Comparisons across groups and periods: subtotals for drilling down, growth against
the year before, and how far measures determine each other."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import num, q, require

ALL = "All"
MISSING = "Missing"

# A measure whose unexplained share of variance is below this is determined by the others.
REDUNDANT_BELOW = 1e-9
# Directions of the correlation matrix with less weight are rounding, not information.
_NO_WEIGHT = 1e-11
# So many combinations of one invoice are taken into memory at once.
LISTED = 1000


def drilldown(df: DataFrame, line: str, dimensions: Sequence[str], date: str, amount: str, invoice: str) -> DataFrame:
    """Sum of ``amount``, lines and distinct invoices for every combination of the
    dimensions and the month of ``date``, with all subtotals.

    A line id counts once. A missing value is the group Missing; a dimension that a
    subtotal leaves open holds All. The subtotals of an invoice are listed at once, in
    order, and the first of each group counts the invoice: so no task keeps a row per line
    and subtotal. An invoice in more than ``LISTED`` combinations is listed in parts.
    """
    require(df, [line, *dimensions, date, amount, invoice])
    names = [*dimensions, "month"]
    values = [q(d) for d in dimensions] + [F.date_format(q(date), "yyyy-MM")]
    lines = df.select(
        q(line).alias("_line"), q(invoice).alias("_invoice"), num(df, amount).alias("_x"), *[F.coalesce(v, F.lit(MISSING)).alias(n) for n, v in zip(names, values)]
    ).dropDuplicates(["_line"])
    combos = lines.repartition("_invoice").groupBy("_invoice", *names).agg(F.sum("_x").alias("_x"), F.count(F.lit(1)).alias("_n"))
    same = Window.partitionBy("_invoice")
    parts = combos.select(
        "*",
        F.floor((F.row_number().over(same.orderBy(*map(q, names))) - 1) / LISTED).alias("_part"),
        F.when(F.count(F.lit(1)).over(same) > LISTED, F.col("_invoice")).alias("_long"),
    )
    listed = parts.groupBy("_invoice", "_part", "_long").agg(F.collect_list(F.struct(*map(q, names), "_x", "_n")).alias("_combos"))

    def subtotal(level: int, keep: Sequence[bool]) -> Column:
        def cell(combo: Column) -> Column:
            group = F.struct(F.lit(level).alias("_level"), *[(combo[n] if kept else F.lit(ALL)).alias(n) for n, kept in zip(names, keep)])
            return F.struct(group.alias("_group"), combo["_x"].alias("_x"), combo["_n"].alias("_n"))

        return F.sort_array(F.transform("_combos", cell))

    def counted(cell: Column, i: Column) -> Column:
        first = ~cell["_group"].eqNullSafe(F.get("_cells", i - 1)["_group"])
        return F.struct(cell["_group"].alias("_group"), cell["_x"].alias("_x"), cell["_n"].alias("_n"), first.alias("_first"))

    subtotals = [subtotal(i, keep) for i, keep in enumerate(product([True, False], repeat=len(names)))]
    cells = listed.select("_invoice", "_long", F.concat(*subtotals).alias("_cells"))
    sums = [F.sum("_x").alias("_x"), F.sum("_n").alias("_n")]
    invoices = F.count_if(F.col("_first") & F.col("_invoice").isNotNull())
    groups = cells.select("_invoice", "_long", F.inline_outer(F.transform("_cells", counted))).groupBy("_long", "_group").agg(*sums, invoices.alias("_invoices"))
    return (
        groups.groupBy("_group")
        .agg(
            F.coalesce(F.sum("_x"), F.lit(0.0)).alias("total"),
            F.sum("_n").alias("n_lines"),
            F.sum(F.when(F.col("_long").isNull(), F.col("_invoices")).otherwise(1)).alias("n_invoices"),
        )
        .select(*[F.col("_group")[n].alias(n) for n in names], "total", "n_lines", "n_invoices")
    )


def yearly_growth(df: DataFrame, line: str, group: str, date: str, amount: str) -> DataFrame:
    """Quarterly sum of ``amount`` per group, its growth on the same quarter a year before,
    and the mean growth of the other groups in that quarter.

    A line id counts once; lines without group, date or amount are left out. Growth is 0
    where the earlier sum is 0 and null where that quarter had no lines.
    """
    require(df, [line, group, date, amount])
    lines = df.select(q(line).alias("_line"), q(group).alias(group), F.to_date(F.date_trunc("quarter", q(date))).alias("quarter"), num(df, amount).alias("_x"))
    totals = lines.dropna().dropDuplicates(["_line"]).groupBy(q(group), "quarter").agg(F.sum("_x").alias("total"))
    number = F.year("quarter") * 4 + F.quarter("quarter")
    year_before = Window.partitionBy(q(group)).orderBy(number).rangeBetween(-4, -4)
    before = F.col("previous_total")
    growth = totals.withColumn("previous_total", F.sum("total").over(year_before)).withColumn(
        "growth_pct", F.when(before == 0, 0.0).otherwise(100 * F.try_divide(F.col("total") - before, before))
    )
    # The others are summed from both sides: taking a group off the sum of all would round.
    sides = [Window.partitionBy("quarter").orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (q(group).asc(), q(group).desc())]
    total = sum(F.coalesce(F.sum("growth_pct").over(w), F.lit(0.0)) for w in sides)
    count = sum(F.count("growth_pct").over(w) for w in sides)
    return growth.withColumn("others_growth_pct", F.try_divide(total, count)).withColumn("outperforms", F.col("growth_pct") > F.col("others_growth_pct"))


def _explained(corr: np.ndarray, i: int) -> float:
    """Share of measure i's variance that a linear fit on the others explains."""
    others = [j for j in range(len(corr)) if j != i]
    if not others:
        return 0.0
    weights, directions = np.linalg.eigh(corr[np.ix_(others, others)])
    used = weights > _NO_WEIGHT
    return float(np.sum((directions[:, used].T @ corr[others, i]) ** 2 / weights[used]))


def multicollinearity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Variance inflation factor of each measure: how far the others determine it.

    Only rows with all measures count. ``redundant`` measures are determined by the
    others: r_squared is 1 and vif null. A constant measure has null figures and no
    influence. Spark computes the correlation matrix; only that reaches the driver.
    """
    require(df, columns)
    spark = df.sparkSession
    rows = df.select(*[num(df, c).alias(f"c{i}") for i, c in enumerate(columns)]).dropna()
    spreads = rows.agg(F.count(F.lit(1)), *[F.min(c) < F.max(c) for c in rows.columns]).first()
    n, varied = spreads[0], [i for i, v in enumerate(spreads[1:]) if v]
    figures = {}
    if varied:
        vectors = rows.select(array_to_vector(F.array(*[F.col(f"c{i}") for i in varied])).alias("v"))
        corr = Correlation.corr(vectors, "v").first()[0].toArray()
        for at, i in enumerate(varied):
            left = 1 - _explained(corr, at)
            figures[i] = (1.0, None, True) if left < REDUNDANT_BELOW else (1 - left, 1 / left, False)
    out = [(c, n, *figures.get(i, (None, None, None))) for i, c in enumerate(columns)]
    return spark.createDataFrame(out, "column_name string, n long, r_squared double, vif double, redundant boolean")
