"""Comparing two groups of customers, with intervals that respect who bought.

A customer's lines belong together, so the uncertainty comes from which customers were
there. In each replica of the data every customer counts a random number of times. All
replicas are summed in one pass over the customers; sums of tasks are simply added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import num, q, require
from tablescope.operators.customers import customer_key

REPLICAS = 4_000
#: Measures as a sum divided by another one.
MEASURES = {"mean_amount": ("amount", "n_amount"), "margin": ("profit", "sold"), "return_rate": ("returned", "n_returned")}
_SUMS = [name for pair in MEASURES.values() for name in pair]


def _replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((REPLICAS + 1, 2 * len(_SUMS)))
    for batch in batches:
        sums = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
        for seed, own in zip(batch.column(0).to_numpy(), sums):
            # The first row holds the data as they are.
            times = np.append(1, np.random.default_rng(int(seed) & (2**63 - 1)).poisson(1.0, REPLICAS))
            totals += times[:, None] * own
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(REPLICAS + 1)), pa.array(list(totals), pa.list_(pa.float64()))], names=["replica", "sums"])


def compare_groups_by_customer(
    df: DataFrame, line: str, customer: str, group: str, groups: tuple[str, str], amount: str, profit: str, returned: str
) -> DataFrame:
    """Difference of two groups of lines in mean amount, margin and return rate, with 95% intervals.

    A line id counts once; lines without customer or of other groups are left out. margin is
    profit / amount over lines that have both. One row per measure: its value in both groups,
    their difference, and lower and upper, between which the difference lies in 95% of the
    replicas. significant means that 0 lies outside. Replicas without a denominator do not
    count. Draws depend on the customers' names alone, so a rerun gives the same figures.
    """
    require(df, [line, customer, group, amount, profit, returned])
    lines = (
        df.select(
            q(line).alias("line"), customer_key(q(customer)).alias("customer"), q(group).alias("group"), num(df, amount).alias("amount"), num(df, profit).alias("profit"), q(returned).cast("int").alias("returned")
        )
        .where(F.col("customer").isNotNull() & F.col("group").isin(*groups))
        .dropDuplicates(["line"])
    )
    both = F.col("amount").isNotNull() & F.col("profit").isNotNull()
    one = F.lit(1)
    parts = {
        "amount": F.col("amount"), "n_amount": F.when(F.col("amount").isNotNull(), one), "profit": F.when(both, F.col("profit")),
        "sold": F.when(both, F.col("amount")), "returned": F.col("returned"), "n_returned": F.when(F.col("returned").isNotNull(), one),
    }
    sums = [F.coalesce(F.sum(F.when(F.col("group") == g, parts[name])), F.lit(0)).cast("double").alias(f"{name}{i}") for i, g in enumerate(groups) for name in _SUMS]
    customers = lines.groupBy("customer").agg(*sums).select(F.xxhash64("customer").alias("seed"), *[f"{name}{i}" for i in (0, 1) for name in _SUMS])
    drawn = customers.mapInArrow(_replicas, "replica long, sums array<double>")
    summed = drawn.groupBy("replica").agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(2 * len(_SUMS))])

    def measure(i: int, side: int):
        at = 2 * i + side * len(_SUMS)
        return F.try_divide(F.col(f"s{at}"), F.col(f"s{at + 1}"))

    each = F.array(*[F.struct(F.lit(name).alias("measure"), measure(i, 0).alias("a"), measure(i, 1).alias("b")) for i, name in enumerate(MEASURES)])
    values = summed.select("replica", F.inline(each))
    given = lambda c: F.max(F.when(F.col("replica") == 0, c))
    difference = F.col("a") - F.col("b")
    limits = F.percentile(F.when(F.col("replica") > 0, difference), F.array(F.lit(0.025), F.lit(0.975)))
    found = values.groupBy("measure").agg(given(F.col("a")).alias(groups[0].lower()), given(F.col("b")).alias(groups[1].lower()), given(difference).alias("difference"), limits.alias("limits"))
    found = found.withColumns({"lower": F.get("limits", F.lit(0)), "upper": F.get("limits", F.lit(1))}).drop("limits")
    return found.withColumn("significant", (F.col("lower") > 0) | (F.col("upper") < 0))
