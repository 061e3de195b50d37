"""Variance inflation and the answers to a log of questions, against plain Python."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tablescope.operators import clean, comparisons, profile


def test_multicollinearity_names_determined_measures_only(spark):
    rng = np.random.default_rng(3)
    a, b, c = rng.normal(size=(3, 200))
    d = a + 0.5 * c  # follows from a and c
    e = b + rng.normal(size=200)
    rows = [(*map(float, r), 7.0) for r in zip(a, b, c, d, e)] + [(1.0, None, 1.0, 1.0, 1.0, 7.0), (float("nan"), 1.0, 1.0, 1.0, 1.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, same double")
    got = {r.column_name: r for r in comparisons.multicollinearity(df, df.columns).collect()}
    assert {k for k, r in got.items() if r.redundant} == {"a", "c", "d"}
    assert got["a"].vif is None and got["a"].r_squared == 1 and got["same"][1:] == (200, None, None, None)
    fit = np.column_stack([np.ones(200), a, c, e])
    left = b - fit @ np.linalg.lstsq(fit, b, rcond=None)[0]
    assert np.isclose(got["b"].vif, np.var(b) / np.var(left))
    assert comparisons.multicollinearity(df.limit(0), ["a", "b"]).collect() == [("a", 0, None, None, None), ("b", 0, None, None, None)]


def test_correlations_of_a_wide_table(spark):
    rng = np.random.default_rng(5)
    cells = rng.normal(size=(300, 60)) + 1e6
    cells[:, 1] = cells[:, 0] * 2
    cells[:, 2] = 0.1  # constant
    cells[rng.random(cells.shape) < 0.1] = np.nan
    df = spark.createDataFrame(cells.tolist(), [f"c{i}" for i in range(60)]).repartition(3)
    got = {(r.column_a, r.column_b): (r.r, r.n) for r in profile.pair_correlations(df).collect()}
    assert len(got) == 59 * 58 // 2
    for i, j in ((0, 1), (3, 9), (58, 59)):
        both = ~np.isnan(cells[:, i]) & ~np.isnan(cells[:, j])
        r, n = got[f"c{i}", f"c{j}"]
        assert n == both.sum() and np.isclose(r, np.corrcoef(cells[both, i], cells[both, j])[0, 1], atol=1e-9)


def test_median_fill_keeps_decimals(spark):
    df = spark.sql("SELECT * FROM VALUES (1.10BD), (2.30BD), (NULL) AS t(d)")
    filled = clean.impute_median(df)
    assert filled.dtypes == df.dtypes and sorted(str(r.d) for r in filled.collect()) == ["1.10", "1.70", "2.30"]


def test_drilldown_counts_an_invoice_once_per_group(spark, monkeypatch):
    rng = np.random.default_rng(5)
    pick = [[None, "a", "b"], ["x", "y", "All"], ["2020-01-05", "2020-02-05", None]]
    rows = [(i // 2, f"n{i // 2 % 7}" if i // 2 % 9 else None, 1.0) for i in range(240)]
    kinds = [tuple(values[rng.integers(3)] for values in pick) for _ in range(120)]
    df = spark.createDataFrame([(*r, *kinds[r[0]]) for r in rows], "line long, invoice string, x double, d string, e string, at string").withColumn("at", F.to_timestamp_ntz("at"))
    want: dict[tuple, list] = {}
    for line, invoice, x in rows[::2]:
        d, e, at = kinds[line]
        for keep in product([True, False], repeat=3):
            key = (keep, *[v if kept else "All" for v, kept in zip((d or "Missing", e, at[:7] if at else "Missing"), keep)])
            group = want.setdefault(key, [0.0, 0, set()])
            group[0], group[1] = group[0] + x, group[1] + 1
            group[2] |= {invoice} - {None}
    want_rows = sorted((*key[1:], total, n, len(invoices)) for key, (total, n, invoices) in want.items())
    for listed in (1000, 2):  # with 2, most invoices are listed in parts
        monkeypatch.setattr(comparisons, "LISTED", listed)
        got = comparisons.drilldown(df, "line", ["d", "e"], "at", "x", "invoice")
        assert sorted(map(tuple, got.collect())) == want_rows
        # A row per invoice and subtotal would be held in memory or on disk.
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Aggregate\(keys=\[_invoice[^]]*_level", plan)
