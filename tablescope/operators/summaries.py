"""Small stored summaries that answer for any period without the rows behind them.

One row per segment and month holds exact sums, a quantile sketch and a distinct-count
sketch. All of them can be merged, so quarters, years and rows that came in later are
answered from the stored table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import num, q, require
from tablescope.operators.customers import customer_key

#: Size of a quantile sketch: the rank of an answer is off by well under 1% of the rows.
QUANTILE_SIZE = 1_600
#: Binary logarithm of a distinct-count sketch's size: a standard error of 0.8%.
DISTINCT_SIZE = 14
#: Periods that are answered, by the unit their months are cut to.
PERIODS = ("month", "quarter", "year")


def monthly_summaries(df: DataFrame, line: str, segment: str, customer: str, date: str, amount: str) -> DataFrame:
    """One summary per segment and month: n, total, and sketches of amounts and customers.

    A line id counts once; lines without segment, date or amount are left out.
    """
    require(df, [line, segment, customer, date, amount])
    lines = (
        df.select(q(line).alias("line"), q(segment).alias(segment), F.trunc(q(date), "month").alias("month"), num(df, amount).alias("x"), customer_key(q(customer)).alias("customer"))
        .dropna(subset=[segment, "month", "x"])
        .dropDuplicates(["line"])
    )
    return lines.groupBy(segment, "month").agg(
        F.count("*").alias("n"),
        F.sum("x").alias("total"),
        F.kll_sketch_agg_double("x", F.lit(QUANTILE_SIZE)).alias("amounts"),
        F.hll_sketch_agg("customer", DISTINCT_SIZE).alias("customers"),
    )


def add_summaries(summaries: DataFrame, path: str) -> None:
    """Add summaries to the stored ones, which stay as they are.

    Lines that arrive later for a month already stored are summarised by themselves and
    added; answers merge both.
    """
    summaries.write.mode("append").parquet(path)


def answer_periods(spark: SparkSession, path: str, segment: str) -> DataFrame:
    """Answers for each segment and every month, quarter and year, and for all months, from stored summaries.

    n and total are exact. median and p95 are amounts that occur in the group, with a rank
    within 1% of the rows of the wanted one. n_customers is off by less than 5%; a customer
    of several months counts once.
    """
    stored = spark.read.parquet(path)
    first = stored.agg(F.min("month")).first()[0]
    periods = [F.struct(F.lit(unit).alias("period"), F.trunc("month", unit).alias("period_start")) for unit in PERIODS]
    everything = F.struct(F.lit("all").alias("period"), F.lit(first).cast("date").alias("period_start"))
    merged = stored.select("*", F.inline(F.array(*periods, everything))).groupBy(segment, "period", "period_start").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.kll_merge_agg_double("amounts").alias("amounts"), F.hll_union_agg("customers").alias("customers")
    )
    quantile = lambda p: F.kll_sketch_get_quantile_double("amounts", F.lit(p))
    return merged.select(
        segment, "period", "period_start", "n", "total", quantile(0.5).alias("median"), quantile(0.95).alias("p95"), F.hll_sketch_estimate("customers").alias("n_customers")
    )
