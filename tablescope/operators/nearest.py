"""Rows matched or filled from the nearest earlier or later ones.

Keys may be very uneven: a customer with a third of all rows is spread over tasks like
the rest of the table (see ``functions.carry``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.carry import in_ranges, nearest_both_ways, nearest_values
from tablescope.functions.columns import num, present, q, require
from tablescope.operators.customers import customer_key


def as_of_join(left: DataFrame, right: DataFrame, by: Sequence[str], on: str, tie: str, strict: bool = False) -> DataFrame:
    """Each left row with the latest right row of the same ``by`` values up to its own ``on``.

    Both tables have the columns ``by`` and ``on``; ``tie`` is a column of the right one,
    whose largest value wins among equal times. With ``strict`` the right row must be
    earlier, not merely no later. Returns the left columns and ``match``, a struct of the
    right columns, null without a match. Left rows with a null in ``by`` or ``on``
    match nothing, and right rows with one are never matched. No left row is lost or
    repeated.
    """
    require(left, [*by, on])
    require(right, [*by, on, tie])
    whole = lambda df: F.struct(*map(q, df.columns))
    keys = [f"_by{i}" for i in range(len(by))]
    named = lambda df: [q(c).alias(k) for c, k in zip(by, keys)]
    matched = [*by, on]

    asks = left.select(*named(left), q(on).alias("_on"), F.lit(0 if strict else 1).alias("_side"), F.lit(None).cast(right.schema[tie].dataType).alias("_tie"), whole(left).alias("_left"))
    offers = right.select(*named(right), q(on).alias("_on"), F.lit(1 if strict else 0).alias("_side"), q(tie).alias("_tie"), whole(right).alias("_right"))
    complete = lambda df: df.dropna(subset=[*keys, "_on"])
    both = complete(asks).unionByName(complete(offers), allowMissingColumns=True)
    order = ["_on", "_side", "_tie"]
    found = nearest_values(in_ranges(both, keys, order), keys, order, {"match": F.col("_right")})
    found = found.where(F.col("_left").isNotNull()).select("_left.*", "match")

    lacking = left.where(" or ".join(f"`{c}` is null" for c in matched))
    return found.unionByName(lacking.withColumn("match", F.lit(None).cast(found.schema["match"].dataType)))


def match_returns(df: DataFrame, line: str, customer: str, product: str, date: str, amount: str, returned: str) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the same product.

    A line id counts once. Of purchases at the same moment, the one with the largest
    line id is taken. days_kept counts calendar days from purchase to return. The purchase
    is null when there is none, or when the return lacks customer, product or date.
    """
    require(df, [line, customer, product, date, amount, returned])
    lines = df.select(
        q(line).alias("line_id"), customer_key(q(customer)).alias("customer"), q(product).alias("product"), q(date).alias("order_date"), num(df, amount).alias("amount"), q(returned).alias("returned")
    ).dropDuplicates(["line_id"])
    returns = lines.where("returned").select("line_id", "customer", "product", "order_date")
    purchases = lines.where("not returned").drop("returned")
    found = as_of_join(returns, purchases, ["customer", "product"], "order_date", tie="line_id", strict=True)
    return found.select(
        F.col("line_id").alias(line),
        F.col("order_date").alias(date),
        F.col("match.line_id").alias("purchase_id"),
        F.col("match.order_date").alias("purchased_at"),
        F.col("match.amount").alias("purchase_amount"),
        F.datediff(F.to_date("order_date"), F.to_date("match.order_date")).alias("days_kept"),
    )


def fill_from_neighbours(df: DataFrame, line: str, order: str, anywhere: Sequence[str], customer: str, same_customer: Sequence[str]) -> DataFrame:
    """Fill gaps with the nearest earlier valid value, or else the nearest later one.

    One row per line id, ordered by ``order`` and then line id. Columns in ``anywhere``
    take values from any line, those in ``same_customer`` only from lines of the same
    customer; without a customer their gaps stay. Each column is filled on its own, over
    gaps of any length, and only with values that the table has: present values never change.
    """
    require(df, [line, order, customer, *anywhere, *same_customer])
    columns = [line, order, customer, *anywhere, *same_customer]
    lines = df.select(*[present(df, c).alias(c) for c in columns]).dropDuplicates([line])
    lines = _filled(lines, [], [order, line], anywhere)
    lines = lines.withColumn("_customer", customer_key(q(customer)))
    return _filled(lines, ["_customer"], [order, line], same_customer).select(*map(q, columns))


def _filled(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``df`` with the gaps of ``columns`` filled forward, then backward, within ``keys``.

    Rows with a null key keep their gaps."""
    if not columns:
        return df
    before = {f"_before{i}": c for i, c in enumerate(columns)}
    after = {f"_after{i}": c for i, c in enumerate(columns)}
    found = nearest_both_ways(in_ranges(df, keys, order), keys, order, before, after)
    keyed = F.expr(" and ".join(["true", *[f"{key} is not null" for key in keys]]))
    filled = {c: F.when(keyed, F.coalesce(q(c), b, a)).otherwise(q(c)) for c, b, a in zip(columns, before, after)}
    return found.withColumns(filled).select(*map(q, df.columns))
