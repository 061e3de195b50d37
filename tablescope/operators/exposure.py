"""What is open at a moment: sums over all intervals that cover it.

Every interval opens and closes once. Running totals of what has opened and of what has
closed, down one common order of moments, give the open sum at any of them. The work
grows with the number of intervals, not with the number of pairs that overlap, and long
intervals cost no more than short ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import num, q, require
from tablescope.functions.ranking import running_totals
from tablescope.operators.customers import customer_key


def open_at(intervals: DataFrame, by: str, start: str, end: str, amount: str) -> DataFrame:
    """Add to each interval the number and total of the others that are open when it starts.

    intervals: one row per interval from ``start`` up to, but without, ``end`` (timestamps
    without nulls), and a decimal amount, so that sums are exact. Only intervals with the
    same ``by`` count. Those that start at the same moment count for each other; one that
    ends at or before its own start is never open, not even to itself.
    """
    require(intervals, [by, start, end, amount])
    # Equal moments are one step, so a moment with a great many intervals is one row.
    opened = intervals.select(q(by).alias("_by"), q(start).alias("_at"), F.lit(1).alias("_n"), q(amount).alias("_x"))
    closed = intervals.select(q(by).alias("_by"), F.greatest(start, end).alias("_at"), F.lit(-1).alias("_n"), (-q(amount)).alias("_x"))
    steps = opened.union(closed).groupBy("_by", "_at").agg(F.sum("_n").alias("_n"), F.sum("_x").alias("_x"))
    running = running_totals(steps, [F.asc("_at")], {"n_open": F.col("_n"), "open_total": F.col("_x")}, ["_by"]).select("_by", "_at", "n_open", "open_total")
    own = q(start) < q(end)
    return intervals.join(running, (q(by) == F.col("_by")) & (q(start) == F.col("_at"))).select(
        *map(q, intervals.columns),
        (F.col("n_open") - F.when(own, 1).otherwise(0)).alias("n_open"),
        (F.col("open_total") - F.when(own, q(amount)).otherwise(0)).alias("open_total"),
    )


def invoice_exposure(df: DataFrame, line: str, customer: str, invoice: str, date: str, due: str, amount: str) -> DataFrame:
    """What a customer owed on other open invoices when each invoice was placed.

    A line id counts once; lines without customer, date or amount are left out, and so are
    invoices without a due date. An invoice is the lines that share customer and number. It
    is open from its earliest date to the end of its latest due day.
    """
    require(df, [line, customer, invoice, date, due, amount])
    lines = (
        df.select(
            q(line).alias("line"), customer_key(q(customer)).alias("customer"), q(invoice).alias("invoice_no"), q(date).alias("at"), q(due).cast("date").alias("due"), num(df, amount).alias("x")
        )
        .dropna(subset=["customer", "at", "x"])
        .dropDuplicates(["line"])
    )
    invoices = lines.groupBy("customer", "invoice_no").agg(F.min("at").alias("placed_at"), F.max("due").alias("due_date"), F.sum("x").alias("own_total"))
    invoices = invoices.where("due_date is not null").withColumns({"until": F.date_add("due_date", 1).cast(df.schema[date].dataType), "exact": F.col("own_total").cast("decimal(30,6)")})
    found = open_at(invoices, "customer", "placed_at", "until", "exact")
    total = F.col("open_total").cast("double")
    return found.select("customer", "invoice_no", "placed_at", "due_date", "own_total", "n_open", total.alias("open_total"), (total + F.col("own_total")).alias("exposure"))
