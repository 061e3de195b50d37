"""The purchase model against made-up customers with known parameters, and plain sums."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from tablescope.operators import lifetime
from tablescope.operators.lifetime import BuyingModel


def made_up_customers(model, size, seed, ages=(200, 1500)):
    """Simulated records: repeats, last_days, age_days, whether still active, and the rate and chance of leaving."""
    rng, rows = np.random.default_rng(seed), []
    for _ in range(size):
        rate, chance, age = rng.gamma(model.r, 1 / model.alpha), rng.beta(model.a, model.b) if model.a else 0.0, int(rng.integers(*ages))
        at, n, last, active = 0.0, 0, 0.0, True
        while active and (at := at + rng.exponential(1 / rate)) < age:
            n, last, active = n + 1, at, rng.random() >= chance
        rows.append((n, last, age, active, rate, chance))
    return rows


def plain_likelihood(model, n, last, age):
    """The published likelihood of one customer, written with gamma functions."""
    r, alpha, a, b = model
    g = math.lgamma
    start = g(r + n) - g(r) + r * math.log(alpha) + g(a + b) + g(b + n) - g(b) - g(a + b + n)
    left = a / (b + n - 1) * (alpha + last) ** -(r + n) if n else 0.0
    return start + math.log((alpha + age) ** -(r + n) + left)


def test_sums_are_the_likelihood_and_its_derivatives():
    model = BuyingModel(0.7, 40.0, 0.8, 2.5)
    records = np.array([(0, 0, 100), (1, 30, 400), (4, 300, 310), (12, 500, 900)])
    count = np.array([3, 2, 1, 5])
    sums = lambda m: lifetime.likelihood_sums(m, *records.T, count)
    assert np.isclose(sums(model)[0], sum(c * plain_likelihood(model, *row) for c, row in zip(count, records.tolist())))
    for i in range(4):
        up, down = (sums(model._replace(**{model._fields[i]: model[i] * math.exp(h)})) for h in (1e-5, -1e-5))
        change = (up - down) / 2e-5
        assert np.isclose(change[0], sums(model)[1 + i], rtol=1e-5, atol=1e-6)
        second = {pair: value for pair, value in zip(lifetime.UPPER, sums(model)[5:])}
        assert np.allclose(change[1:5], [second[min(i, j), max(i, j)] for j in range(4)], rtol=1e-4, atol=1e-5)


def test_fit_finds_the_parameters_of_made_up_customers(spark):
    truth = BuyingModel(1.2, 60.0, 1.5, 6.0)
    rows = [(n, round(last), age, 1) for n, last, age, *_ in made_up_customers(truth, 20_000, 1)]
    records = spark.createDataFrame(rows, "repeats long, last_days int, age_days int, n long").groupBy("repeats", "last_days", "age_days").sum("n")
    found = lifetime.fit_buying_model(records.withColumnRenamed("sum(n)", "n"))
    assert np.allclose(found[:2], truth[:2], rtol=0.08) and abs(found.a / (found.a + found.b) - 0.2) < 0.02
    columns = np.array(rows).T
    best = lifetime.likelihood_sums(found, *columns)
    assert best[0] >= lifetime.likelihood_sums(truth, *columns)[0] and np.abs(best[1:5]).max() < 1e-2


def test_nobody_leaves(spark):
    rows = [(n, round(last), age, 1) for n, last, age, *_ in made_up_customers(BuyingModel(4.0, 100.0, 0.0, 1.0), 3_000, 2)]
    found = lifetime.fit_buying_model(spark.createDataFrame(rows, "repeats long, last_days int, age_days int, n long"))
    assert found.a == 0 and abs(found.r / found.alpha - 0.04) < 0.003
    assert lifetime.still_active(found, np.array([3]), np.array([5]), np.array([900])).tolist() == [1.0]


@pytest.mark.parametrize("model", [BuyingModel(0.5, 20.0, 0.6, 2.0), BuyingModel(2.0, 90.0, 1.0, 5.0), BuyingModel(0.3, 2.0, 3.0, 0.5)])
def test_expectation_is_the_mean_over_rates_and_chances(model):
    """The same expectation as an average over a sample of chances of leaving."""
    repeats, age = np.array([0, 2, 9]), np.array([0, 100, 700])
    got = lifetime.purchases_if_active(model, repeats, age)
    rng = np.random.default_rng(4)
    for n, days, value in zip(repeats, age, got):
        chance = np.maximum(rng.beta(model.a, model.b + n, 1_000_000), 1e-12)
        each = -np.expm1(-(model.r + n) * np.log1p(chance * 365 / (model.alpha + days))) / chance
        assert abs(each.mean() - value) < 5 * each.std() / 1000


def test_customers_of_a_small_ledger(spark):
    day = lambda n: datetime.datetime(2024, 1, 1, 12) + datetime.timedelta(days=n)
    rows = [(1, " Ann", day(0), 10.0), (1, " Ann", day(0), 10.0), (2, "ann ", day(0), 20.0), (3, "ANN", day(40), 30.0), (4, "Bob", day(100), 5.0)]
    rows += [(5, "Bob", day(300), -5.0), (6, None, day(300), 5.0), (7, "Cy", None, 5.0), (8, "Cy", day(1), float("nan")), (9, "Cy", day(1), None)]
    ledger = spark.createDataFrame(rows, "id long, who string, at timestamp, paid double")
    got = {r.customer: r for r in lifetime.lifetime_values(ledger, "id", "who", "at", "paid").collect()}
    assert {name: tuple(r)[1:5] for name, r in got.items()} == {"ann": (1, 40, 100, 30.0), "bob": (0, 0, 0, 5.0)}
    assert got["bob"].alive == 1 and 0 < got["ann"].alive <= 1
    assert all(r.next_year_value == r.expected_purchases * r.mean_value > 0 for r in got.values())
    assert lifetime.lifetime_values(ledger.limit(0), "id", "who", "at", "paid").count() == 0
