"""Customer analysis: value scores, repeat purchases and purchase history.

A customer is the name without outer spaces in lower case, so spelling variants
count together. One customer may hold a large share of all lines; no step here
gathers a customer's lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import num, q, require
from tablescope.functions.ranking import running_totals
from tablescope.workspace import cut_lineage

SCORES = 5
AVERAGE_DAYS = 90


def customer_key(name: Column) -> Column:
    """The name by which spelling variants of a customer are counted together."""
    return F.lower(F.trim(name))


def _standing(customers: DataFrame, value: str, worst_first: Column) -> DataFrame:
    """Per distinct value: the customers that do strictly worse, and those that do no better."""
    counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, [worst_first], {"_upto": F.col("_n")})
    return ranked.select(value, (F.col("_upto") - F.col("_n")).alias(f"_worse_{value}"), F.col("_upto").alias(f"_upto_{value}"))


def customer_values(df: DataFrame, line: str, customer: str, date: str, amount: str, invoice: str) -> DataFrame:
    """One row per customer: first month, days since the last purchase, invoices, money
    spent, scores from 1 (worst) to 5 for the last three, and the rank by money spent.

    A line id counts once; lines without customer, date or amount are left out. The
    score is 1 + floor(5 * share of customers that do strictly worse), so equal values
    get equal scores.
    """
    require(df, [line, customer, date, amount, invoice])
    lines = (
        df.select(q(line).alias("line"), customer_key(q(customer)).alias("customer"), q(date).alias("at"), num(df, amount).alias("x"), q(invoice).alias("invoice"))
        .dropna(subset=["customer", "at", "x"])
        .dropDuplicates(["line"])
    )
    per = lines.groupBy("customer").agg(
        F.min("at").alias("first"),
        F.to_date(F.max("at")).alias("last"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.round(F.sum("x"), 2).alias("total"),
    )
    per = cut_lineage(per)
    size, latest = per.agg(F.count(F.lit(1)), F.max("last")).first()
    per = per.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "last"))
    for value, order in (("recency_days", F.desc("recency_days")), ("n_invoices", F.asc("n_invoices")), ("total", F.asc("total"))):
        per = per.join(_standing(per.select(value), value, order), value)

    def score(value: str) -> Column:
        return (1 + F.floor(F.col(f"_worse_{value}") * SCORES / F.lit(size))).cast("int")

    scored = per.withColumns({"r_score": score("recency_days"), "f_score": score("n_invoices"), "m_score": score("total")})
    return scored.select(
        "customer",
        F.trunc("first", "month").alias("first_month"),
        "recency_days",
        "n_invoices",
        "total",
        "r_score",
        "f_score",
        "m_score",
        (100 * F.col("r_score") + 10 * F.col("f_score") + F.col("m_score")).alias("rfm"),
        (1 + F.lit(size) - F.col("_upto_total")).cast("long").alias("value_rank"),
    )


def cohort_retention(df: DataFrame, customer: str, product: str, date: str) -> DataFrame:
    """Of the customers who first bought a product in a month, how many bought it again in
    each later month, up to the latest month in the table; months without purchases have 0.

    Lines without customer, product or date are left out; repeated lines change nothing.
    """
    require(df, [customer, product, date])
    bought = df.select(
        customer_key(q(customer)).alias("customer"),
        q(product).alias("product_line"),
        (F.year(q(date)) * 12 + F.month(q(date)) - 1).alias("month"),
    ).dropna()
    latest = bought.agg(F.max("month")).first()[0]
    # A customer's months with a product are few, however many lines they have.
    months = bought.groupBy("customer", "product_line").agg(F.collect_set("month").alias("months"))
    cells = (
        months.withColumn("first", F.array_min("months"))
        .select("product_line", "first", F.explode("months").alias("month"))
        .groupBy("product_line", "first", (F.col("month") - F.col("first")).alias("since"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cohorts = cells.groupBy("product_line", "first").agg(F.map_from_entries(F.collect_list(F.struct("since", "n"))).alias("active"))
    active = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0))
    size = F.try_element_at("active", F.lit(0))
    return cohorts.select(
        "product_line",
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("first"))).alias("months_since"),
        "active",
    ).select(
        "product_line", "cohort", "months_since", size.alias("n_customers"), active.alias("n_active"), (100.0 * active / size).alias("retention_pct")
    )


def purchase_history(df: DataFrame, line: str, customer: str, date: str, amount: str, cost: str) -> DataFrame:
    """One row per line id with what was known of its customer by then: days since the last
    purchase, money spent to date, mean amount of the last 90 days, and the line's margin.

    Lines of the same moment see each other's amounts. The three customer figures are null
    without customer or date. A customer's lines are dealt out by day: a line adds up its own
    day up to its time, the whole days before, and the day 90 days earlier from its time on.
    """
    require(df, [line, customer, date, amount, cost])
    lines = df.select(q(line).alias("_line"), q(customer).alias("_name"), q(date).alias("_at"), num(df, amount).alias("_x"), num(df, cost).alias("_cost")).dropDuplicates(["_line"])
    at = F.col("_at")
    dated = lines.where(F.col("_name").isNotNull() & at.isNotNull()).select(
        customer_key(F.col("_name")).alias("customer"),
        "_line",
        F.unix_date(F.to_date(at)).alias("day"),
        (F.hour(at) * 3600 + F.minute(at) * 60 + F.date_part(F.lit("SECOND"), at)).cast("decimal(11,6)").alias("time"),
        F.col("_x").alias("x"),
    )

    by_day = Window.partitionBy("customer").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    recent = by_day.rangeBetween(1 - AVERAGE_DAYS, -1)
    days = (
        dated.groupBy("customer", "day")
        .agg(F.sum("x").alias("x"), F.count("x").alias("n"))
        .select(
            "customer",
            "day",
            F.lag("day").over(by_day).alias("last_day"),
            F.sum("x").over(earlier).alias("earlier"),
            F.sum("x").over(recent).alias("recent"),
            F.sum("n").over(recent).alias("recent_n"),
        )
    )

    # Each line takes part in its own day, and looks at the day 90 days earlier.
    own = F.struct("day", "time", "x", F.lit(True).alias("own"))
    look = F.struct((F.col("day") - AVERAGE_DAYS).alias("day"), "time", F.lit(None).cast("double").alias("x"), F.lit(False).alias("own"))
    events = dated.select("customer", "_line", F.inline(F.array(own, look)))
    same_day = Window.partitionBy("customer", "day")
    upto = same_day.orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = same_day.orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.when(F.col("own"), F.sum("x").over(upto)).otherwise(F.sum("x").over(since))
    part_n = F.when(F.col("own"), F.count("x").over(upto)).otherwise(F.count("x").over(since))
    first_time = F.min(F.when(F.col("own"), F.col("time"))).over(upto)
    seen = events.select("customer", "day", "_line", "own", part.alias("part"), part_n.alias("part_n"), (first_time < F.col("time")).alias("again"))
    seen = seen.join(days, ["customer", "day"], "left")

    def of_line(value: Column) -> Column:
        return F.max(F.when(F.col("own"), value))

    def zero(c: Column | str) -> Column:
        return F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(0))

    window_n = F.sum("part_n") + zero(of_line(F.col("recent_n")))
    window_sum = zero(F.sum("part")) + zero(of_line(F.col("recent")))
    known = seen.groupBy("_line").agg(
        of_line(F.when(F.col("again"), 0).otherwise(F.col("day") - F.col("last_day"))).cast("int").alias("days_since_last"),
        of_line(zero("part") + zero("earlier")).alias("spent_to_date"),
        F.when(window_n > 0, window_sum / window_n).alias("average_90d"),
    )
    return lines.join(known, "_line", "left").select(
        F.col("_line").alias(line),
        F.col("_name").alias(customer),
        at.alias(date),
        F.col("_x").alias(amount),
        "days_since_last",
        "spent_to_date",
        "average_90d",
        F.when(F.col("_x") != 0, (F.col("_x") - F.col("_cost")) / F.col("_x")).alias("margin"),
    )
