"""Series, stored summaries and experiments against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tablescope.operators import series
from tablescope.operators.experiments import compare_groups_by_customer
from tablescope.operators.summaries import add_summaries, answer_periods, monthly_summaries


def every_segmentation(values) -> list[int]:
    """The cheapest split by trying all of them."""
    n = len(values)
    if n < 6:
        return [0]
    penalty = 2 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    best = None
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            ends = [0, *cuts, n]
            if min(np.diff(ends)) < 3:
                continue
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(ends, ends[1:]))
            if best is None or cost < best[0] * (1 - 1e-9) - 1e-12:
                best = (cost, ends[:-1])
    return best[1]


def test_change_points_are_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for i in range(300):
        levels = np.repeat(rng.integers(0, 4, 5) * 3.0, rng.integers(1, 6, 5))[: 5 + i % 11]
        values = levels + rng.integers(0, 3, len(levels)) * (i % 3)
        assert series.segment_starts(values) == every_segmentation(values), values
    assert series.segment_starts(np.repeat([1.0, 5.0, 2.0], [50, 70, 30])) == [0, 50, 120]


def test_forecasts_continue_trend_and_season(spark):
    season = [0, 5, 9, 2, 1, 0, 3, 8, 7, 4, 2, 6]
    true = lambda m: 100 + 2.5 * m + season[m % 12]
    rng = random.Random(6)
    rows = [("exact", 3, [float(true(m)) for m in range(3, 43)]), ("short", 0, [1.0] * 23), ("two years", 0, [float(true(m)) for m in range(24)])]
    rows.append(("noisy", 3, [rng.random() * 50 for _ in range(40)]))
    df = spark.createDataFrame([(a, 24_000 + first, values) for a, first, values in rows], "name string, first int, values array<double>")
    found = defaultdict(dict)
    for r in series.forecast_year(df, ["name"]).collect():
        found[r["name"]][r.month.year * 12 + r.month.month - 1 - 24_000] = (r.forecast, r.backtest_error)
    assert found.keys() == {"exact", "two years", "noisy"} and all(len(x) == 12 for x in found.values())
    assert all(value == pytest.approx(true(m)) and error == pytest.approx(0, abs=1e-6) for m, (value, error) in found["exact"].items())
    assert all(value == pytest.approx(true(m)) and error is None for m, (value, error) in found["two years"].items())

    # With one constant per month, the slope is that of the values less the mean of their month of the year.
    def by_hand(values, first, month):
        months = np.arange(first, first + len(values))
        less_mean = lambda x: x - np.array([x[months % 12 == m % 12].mean() for m in months])
        t, v = less_mean(months.astype(float)), less_mean(values)
        slope, same = (t * v).sum() / (t * t).sum(), months % 12 == month % 12
        return values[same].mean() + slope * (month - months[same].mean())

    values = np.array(rows[3][2])
    error = np.mean([abs(by_hand(values[:-12], 3, m) - values[m - 3]) for m in range(31, 43)])
    assert found["noisy"] == {m: (pytest.approx(by_hand(values, 3, m)), pytest.approx(error)) for m in range(43, 55)}


def test_leading_series_and_their_lags(spark, monkeypatch):
    monkeypatch.setattr(series, "BLOCK", 3)
    rng = random.Random(2)
    months = [(2020 + m // 12, m % 12 + 1) for m in range(20)]
    lines = [(i, rng.choice("abc"), rng.choice("xy"), datetime(*rng.choice(months), 5), rng.choice([None, float("nan"), *range(9)])) for i in range(500)]
    lines += [(1_000, "flat", "x", datetime(2020, 1, 1), 0.0), (1_001, "a", "x", datetime(2021, 8, 30), 1.0)] * 2
    df = spark.createDataFrame([(*r[:4], None if r[4] is None else float(r[4])) for r in lines], "line int, a string, b string, day timestamp_ntz, x double")
    monthly = series.monthly_series(df, "line", ["a", "b"], "day", "x")
    totals = defaultdict(lambda: np.zeros(20))
    for _, a, b, day, x in {r[0]: r for r in lines}.values():
        if x is not None and x == x:
            totals[a, b][(day.year - 2020) * 12 + day.month - 1] += x
    assert {(r.a, r.b): r["values"] for r in monthly.collect()} == {key: list(v) for key, v in totals.items()}

    want = {}
    for one, other in itertools.permutations(totals, 2):
        x, y, best = np.diff(totals[one]), np.diff(totals[other]), None
        for lag in range(1, 7):
            if np.ptp(x[:-lag]) and np.ptp(y[lag:]) and 19 - lag >= 12:
                r = np.corrcoef(x[:-lag], y[lag:])[0, 1]
                if best is None or abs(r) > abs(best[1]) + 1e-9:
                    best = (lag, r, 19 - lag)
        if best:
            want[one + other] = best
    found = {tuple(r)[:4]: tuple(r)[4:] for r in series.leading_series(monthly, ["a", "b"], ["la", "lb", "fa", "fb"]).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_periods_are_answered_from_stored_months(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, "north", f"c{int(rng.expovariate(0.002))}", datetime(2022, rng.randint(1, 12), 3), rng.choice([5.0, rng.gauss(100, 40)])) for i in range(20_000)]
    rows += [(30_000, None, "c", datetime(2022, 1, 1), 1.0), (30_001, "south", None, datetime(2022, 2, 1), 7.0)]
    df = spark.createDataFrame(rows, "line int, region string, who string, day timestamp_ntz, x double")
    path = str(tmp_path / "months")
    args = ("line", "region", "who", "day", "x")
    for part in ("month(day) < 12", "month(day) = 12 and line % 2 = 0", "month(day) = 12 and line % 2 = 1"):
        add_summaries(monthly_summaries(df.where(part), *args), path)
    found = {(r.region, r.period, r.period_start.month): r for r in answer_periods(spark, path, "region").collect()}
    assert len(found) == 12 + 4 + 1 + 1 + 4
    last = found["south", "year", 1]
    assert (last.n, last.total, last.median, last.p95, last.n_customers) == (1, 7.0, 7.0, 7.0, 0)
    for (region, period, month), r in found.items():
        months = {"month": 1, "quarter": 3}.get(period, 12)
        own = [row for row in rows if row[1] == region and month <= row[3].month < month + months]
        values = np.sort([row[4] for row in own])
        assert r.n == len(values) and r.total == pytest.approx(values.sum())
        for p, value in ((0.5, r.median), (0.95, r.p95)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert low <= high and low - 0.01 * r.n - 1 <= p * r.n <= high + 0.01 * r.n + 1
        customers = len({row[2] for row in own} - {None})
        assert abs(r.n_customers - customers) <= max(1, 0.05 * customers)


def test_intervals_equal_those_of_drawn_customers(spark):
    rng = random.Random(4)
    rows = []
    for who in range(150):
        for _ in range(rng.randint(1, 12)):
            amount = rng.choice([None, rng.lognormvariate(3 + who % 3, 0.5)])
            rows.append((len(rows), f"c{who}", rng.choice(["A", "B", "B", None]), amount, rng.choice([None, 0.2, 0.3]), rng.choice([True, False, False, None])))
    rows = [(*r[:4], r[3] and r[4] and r[3] * r[4], r[5]) for r in rows]
    df = spark.createDataFrame(rows + rows[:50], "line int, who string, side string, x double, profit double, back boolean")
    found = {r.measure: r for r in compare_groups_by_customer(df, "line", "who", "side", ("A", "B"), "x", "profit", "back").collect()}

    sums = np.zeros((150, 2, 6))
    for _, who, side, x, profit, back in rows:
        if side:
            own = sums[int(who[1:]), "AB".index(side)]
            own[:2] += (x or 0, x is not None)
            own[2:4] += (profit, x) if profit is not None else (0, 0)
            own[4:] += (bool(back), back is not None)
    ratio = lambda totals: (lambda r: r[..., 0, :] - r[..., 1, :])(totals[..., ::2] / totals[..., 1::2])
    picks = np.random.default_rng(5).integers(0, 150, (20_000, 150))
    drawn = ratio(np.stack([sums[p].sum(axis=0) for p in picks]))
    for i, name in enumerate(("mean_amount", "margin", "return_rate")):
        lower, upper = np.quantile(drawn[:, i], [0.025, 0.975])
        r = found[name]
        assert r.difference == pytest.approx(ratio(sums.sum(axis=0))[i]) == pytest.approx(r.a - r.b)
        assert abs(r.lower - lower) < 0.1 * (upper - lower) and abs(r.upper - upper) < 0.1 * (upper - lower)
        assert r.significant == (r.lower > 0 or r.upper < 0)
