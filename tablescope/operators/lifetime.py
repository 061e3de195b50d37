"""Customer lifetime value from the BG/NBD model of repeat purchases.

The model (Fader, Hardie and Lee 2005): while active, a customer buys at a steady
rate, and after each repeat purchase leaves for good with some chance. Rates vary over
customers by a gamma distribution (r, alpha), chances of leaving by a beta one (a, b).

The four parameters are fitted to all customers by maximum likelihood. Each Newton step
is one pass over the table of equal purchase records and their counts, which adds up the
likelihood with its first and second derivatives; only those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import num, q, require
from tablescope.operators.customers import customer_key
from tablescope.workspace import cut_lineage

DAYS_AHEAD = 365
#: Lengths of a Newton step that one pass tries, and the most passes.
SCALES, PASSES = (1.0, 0.25, 0.03), 200
#: A fit ends when a step would gain less log-likelihood than this.
GAIN = 1e-10
#: A mean chance of leaving below this counts as nobody ever leaving.
NOBODY = 1e-7
UPPER = [(i, j) for i in range(4) for j in range(i, 4)]


class BuyingModel(NamedTuple):
    """Parameters of the model, in days; with a = 0 nobody ever leaves."""

    r: float
    alpha: float
    a: float
    b: float


def likelihood_sums(model: BuyingModel, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Log-likelihood, its 4 first and 10 second derivatives by the logarithms of the parameters.

    One entry per distinct record in each array: repeat purchases, days from the first
    purchase to the last one and to today, and how many customers have that record.
    """
    r, alpha, a, b = model
    k = np.arange(max(repeats.max(initial=0), 1))
    upto = lambda terms: np.concatenate([[0.0], np.cumsum(terms)])[repeats]
    again, n = repeats > 0, r + repeats
    before = np.where(again, b + repeats - 1, 1.0)
    stays = -n * np.log(alpha + age)
    leaves = np.where(again, np.log(a) - np.log(before) - n * np.log(alpha + last), -np.inf)
    either = np.logaddexp(stays, leaves)
    left = np.exp(leaves - either)
    total = r * np.log(alpha) + upto(np.log(r + k)) - upto(np.log1p(a / (b + k))) + either

    zero = np.zeros(len(repeats))
    if_stays = np.stack([-np.log(alpha + age), -n / (alpha + age), zero, zero])
    if_leaves = np.stack([-np.log(alpha + last), -n / (alpha + last), zero + 1 / a, -1 / before])
    slope = (1 - left) * if_stays + left * if_leaves
    some, squares = upto(1 / (a + b + k)), upto(1 / (a + b + k) ** 2)
    slope += np.stack([np.log(alpha) + upto(1 / (r + k)), zero + r / alpha, -some, upto(1 / (b + k)) - some])

    apart = if_leaves - if_stays
    bend = left * (1 - left) * apart[:, None] * apart[None, :]
    bend[0, 0] -= upto(1 / (r + k) ** 2)
    bend[0, 1] += 1 / alpha - (1 - left) / (alpha + age) - left / (alpha + last)
    bend[1, 1] += n * ((1 - left) / (alpha + age) ** 2 + left / (alpha + last) ** 2) - r / alpha**2
    bend[2, 2] += squares - left / a**2
    bend[2, 3] += squares
    bend[3, 3] += squares - upto(1 / (b + k) ** 2) + left / before**2

    scale = np.array(model)
    slope = (slope @ count) * scale
    bend = (bend @ count) * np.outer(scale, scale) + np.diag(slope)
    return np.array([total @ count, *slope, *(bend[i, j] for i, j in UPPER)])


def _pass_over(records: DataFrame, models: list[BuyingModel]) -> list[np.ndarray]:
    """The sums of ``likelihood_sums`` over all records, for each model."""
    names = [f"s{i}" for i in range(1 + 4 + len(UPPER))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            sums = np.stack([likelihood_sums(model, *columns) for model in models])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(models)), pa.int32()), *map(pa.array, sums.T)], names=["model", *names])

    parts = records.mapInArrow(run, "model int, " + ", ".join(f"{name} double" for name in names))
    rows = parts.groupBy("model").agg(*[F.sum(name).alias(name) for name in names]).orderBy("model").collect()
    return [np.array(row[1:]) for row in rows]


def _step(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """A Newton step uphill, also where the likelihood is not concave, and the gain it promises."""
    slope, bend = sums[1:5], np.zeros((4, 4))
    for (i, j), value in zip(UPPER, sums[5:]):
        bend[i, j] = bend[j, i] = value
    values, axes = np.linalg.eigh(bend)
    along = axes.T @ slope
    step = axes @ (along / np.maximum(np.abs(values), 1e-9 * np.abs(values).max() + 1e-300))
    return step * min(1.0, 3 / (np.abs(step).max() + 1e-300)), float(slope @ step) / 2


def fit_buying_model(records: DataFrame) -> BuyingModel:
    """Fit the model to customers' purchase records by maximum likelihood.

    records: repeats, last_days, age_days and n (customers with that record), one row per
    distinct record, at least one. Where the likelihood keeps rising towards nobody ever
    leaving, that limit is returned, with a = 0.
    """
    records = records.select(*[F.col(c).cast("long") for c in ("repeats", "last_days", "age_days", "n")])
    repeats, days = records.agg(F.sum(F.col("repeats") * F.col("n")), F.sum(F.col("age_days") * F.col("n"))).first()
    model = BuyingModel(1.0, (days + 1) / (repeats + 1), 1.0, 10.0)
    sums = _pass_over(records, [model])[0]
    for _ in range(PASSES):
        step, gain = _step(sums)
        if gain < GAIN or model.a / (model.a + model.b) < NOBODY:
            break
        tried = [BuyingModel(*(np.array(model) * np.exp(scale * step)).tolist()) for scale in SCALES]
        best, found = max(zip(tried, _pass_over(records, tried)), key=lambda pair: np.nan_to_num(pair[1][0], nan=-np.inf))
        if not found[0] > sums[0]:  # as good as the figures can tell
            break
        model, sums = best, found
    return model._replace(a=0.0) if model.a / (model.a + model.b) < NOBODY else model


def still_active(model: BuyingModel, repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
    """The chance that each customer has not left; 1 without repeat purchases."""
    r, alpha, a, b = model
    if not a:
        return np.ones(len(repeats))
    before = np.where(repeats > 0, b + repeats - 1, 1.0)
    odds = np.log(a / before) + (r + repeats) * np.log((alpha + age) / (alpha + last))
    return np.where(repeats > 0, np.exp(-np.logaddexp(0, odds)), 1.0)


def purchases_if_active(model: BuyingModel, repeats: np.ndarray, age: np.ndarray, days: int = DAYS_AHEAD) -> np.ndarray:
    """Expected purchases in the next ``days`` of customers who are active today.

    The k-th purchase happens if there is time for it and the customer stayed after each
    of the k - 1 before; the expectation is the sum of these chances.
    """
    r, alpha, a, b = model
    n = r + repeats
    if not a:
        return n * days / (alpha + age)
    share = days / (alpha + age + days)
    exactly = np.exp(n * np.log1p(-share))  # chance of as many purchases as counted so far, had nobody left
    more, stayed, expected, k = 1 - exactly, np.ones(len(n)), np.zeros(len(n)), 0
    mean = n * days / (alpha + age)
    while True:
        expected += stayed * np.maximum(more, 0)
        stayed = stayed * (b + repeats + k) / (a + b + repeats + k)
        exactly = exactly * share * (n + k) / (k + 1)
        more, k = more - exactly, k + 1
        if np.all((k > mean) & (exactly < 1e-13 * (1 - share) ** 2 * np.minimum(mean, 1))):
            return expected


def lifetime_values(df: DataFrame, line: str, customer: str, date: str, amount: str) -> DataFrame:
    """One row per customer: how likely they still buy, how often they will in the next 365
    days, and what that is worth.

    A line id counts once; only lines with a customer, a date and an amount above 0 count. A
    purchase is a day with lines. Returns customer, repeats (purchases after the first),
    last_days and age_days (from the first purchase to the last one, and to the latest date
    in the table), mean_value (money per purchase), alive (1 without repeats),
    expected_purchases and next_year_value (their product with mean_value). Without such
    lines the result is empty.
    """
    require(df, [line, customer, date, amount])
    lines = (
        df.select(q(line).alias("line"), customer_key(q(customer)).alias("customer"), F.to_date(q(date)).alias("day"), num(df, amount).alias("x"))
        .where("customer is not null and day is not null and x > 0")
        .dropDuplicates(["line"])
    )
    days = lines.groupBy("customer", "day").agg(F.sum("x").alias("x"))
    found = cut_lineage(days.groupBy("customer").agg(F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"), F.sum("x").alias("total")))
    latest = found.agg(F.max("last")).first()[0]
    buyers = found.select(
        "customer",
        (F.col("n") - 1).alias("repeats"),
        F.datediff("last", "first").alias("last_days"),
        F.datediff(F.lit(latest).cast("date"), "first").alias("age_days"),
        (F.col("total") / F.col("n")).alias("mean_value"),
    )
    schema = "customer string, repeats long, last_days int, age_days int, mean_value double, alive double, expected_purchases double, next_year_value double"
    if latest is None:
        return df.sparkSession.createDataFrame([], schema)
    model = fit_buying_model(cut_lineage(buyers.groupBy("repeats", "last_days", "age_days").agg(F.count("*").alias("n"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, last, age, value = (batch.column(i).to_numpy() for i in range(1, 5))
            pairs, each = np.unique(np.stack([repeats, age]), axis=1, return_inverse=True)
            alive = still_active(model, repeats, last, age)
            expected = alive * purchases_if_active(model, *pairs)[each.ravel()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (alive, expected, expected * value))], names=schema.replace(",", "").split()[::2])

    return buyers.mapInArrow(run, schema)
