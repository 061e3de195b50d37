"""Small tables with answers worked out by hand or by closed forms."""

from __future__ import annotations

import datetime
import math

import pytest
from tablescope.operators import charts, clean, profile, segments, trends


def one_col(spark, values, name="x", dtype="double"):
    if dtype == "double":
        values = [None if v is None else float(v) for v in values]
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_mode_ties_go_to_the_smallest_value(spark):
    df = one_col(spark, ["b", "b", "a", "a", None], "s", "string")
    assert [r.s for r in clean.impute_mode(df).collect()].count("a") == 3


def test_clean_fills_before_dropping_repeats(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (1.0, None)], "x double, s string")
    assert clean.clean(df).collect() == [(1.0, "a")]


def test_clean_fills_integer_gaps_with_median_as_double(spark):
    df = spark.createDataFrame([(1, 2020), (2, None), (3, 2022)], "id int, year int")
    out = clean.impute_median(df)
    assert dict(out.dtypes) == {"id": "int", "year": "double"}
    assert sorted(r.year for r in out.collect()) == [2020.0, 2021.0, 2022.0]


def test_clean_is_idempotent(spark, sf001):
    once = clean.clean(spark.read.parquet(f"{sf001}/company_figures.parquet"))
    twice = clean.clean(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_skewness_and_kurtosis_are_population_moments(spark):
    row = profile.numeric_profile(one_col(spark, [1, 2, 3, 4, 10])).first()
    assert math.isclose(row.skewness, 1.138420, rel_tol=1e-5)
    assert math.isclose(row.kurtosis, -0.212, abs_tol=1e-3)


def test_normality_k2(spark):
    values = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    row = profile.normality_test(one_col(spark, values)).first()
    assert math.isclose(row.k2, 13.034263, rel_tol=1e-6)


def test_concentration_and_executive_share(spark):
    df = spark.createDataFrame([("a", 97.0), ("b", 1.0), ("c", 1.0), ("d", 1.0)], "g string, v double")
    row = segments.concentration(df, "g", "v").first()
    assert (row.n_top, row.top_share_pct, row.level) == (0, 0.0, "balanced")
    summary = segments.executive_summary(df, "v", "g").first()
    assert math.isclose(summary.top_share_pct, 97.0)


def test_pareto_excludes_the_crossing_segment(spark):
    df = spark.createDataFrame([("a", 50.0), ("b", 30.0), ("c", 15.0), ("d", 5.0)], "g string, v double")
    rows = segments.segment_pareto(df, "g", "v").collect()
    assert rows[0].n_within_80 == 2
    assert [r.within_80 for r in rows] == [True, True, False, False]


def test_histogram_maximum_in_last_bin(spark):
    rows = charts.histogram_data(one_col(spark, [0.0, 1.0, 10.0]), "x", bins=5).collect()
    assert [(r.bin, r.n) for r in rows] == [(0, 2), (4, 1)]


def test_seasonality_needs_24_months(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2020, 1, 1) + datetime.timedelta(days=31 * i), 1.0) for i in range(20)], "d timestamp_ntz, v double"
    )
    assert trends.seasonality(df, "d", "v").count() == 0


def test_dashboard_kpi_change_is_count_minus_one(spark):
    row = charts.dashboard_kpi(one_col(spark, [1.0, 2.0, 3.0, None]), "x").first()
    assert row.change_pct == 200.0 and row.n == 3


def test_nan_is_missing(spark):
    df = one_col(spark, [1.0, float("nan"), None, 3.0])
    missing = profile.missing_profile(df).first()
    assert missing.missing_count == 2


def test_chart_data_for_text_and_single_box(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("b", 3.0), (None, 4.0)], "s string, x double")
    assert [(r.bin, r.label, r.n) for r in charts.histogram_data(df, "s").collect()] == [(0, "a", 1), (1, "b", 2)]
    box = charts.box_data(df, "x").first()
    assert (box.n, box.median, box.n_outliers) == (4, 2.5, 0)


def test_defaults_come_from_the_roles(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    assert [r.metric for r in trends.trend_slope(ledger).collect()] == ["line_id", "quantity", "unit_price"]
    performers = segments.dimension_performers(ledger)
    assert {r.dimension for r in performers.collect()} == {"region_name", "product_line"}
    assert segments.concentration(ledger).first().dimension == "region_name"


def test_approximate_profiles_meet_their_bounds(spark, sf001):
    import numpy as np

    ledger = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    exact = {r.column_name: r.n_distinct for r in profile.categorical_profile(ledger).collect()}
    for r in profile.approx_distinct_profile(ledger).collect():
        assert abs(r.n_distinct_approx - exact.get(r.column_name, 0)) <= 0.05 * max(exact.get(r.column_name, 0), 1)
    amounts = np.sort(np.array([r.amount for r in ledger.select("amount").dropna().collect()]))
    n = len(amounts)
    row = {r.column_name: r for r in profile.approx_column_quartiles(ledger).collect()}["amount"]
    for p, v in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
        lo, hi = np.searchsorted(amounts, v, "left") + 1, np.searchsorted(amounts, v, "right")
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_saved_clean_tables_are_not_shared_between_plans(spark, sf001):
    from tablescope.plans.analysis import cleaned_table

    ledger = spark.read.parquet(f"{sf001}/ledger_lines.parquet")
    north = ledger.where("region_name = 'North'")
    assert cleaned_table(north).count() < cleaned_table(ledger).count()
    assert cleaned_table(north).count() == cleaned_table(north).count()


def test_every_metric_ranks_the_groups_of_every_dimension(spark):
    rows = [("a", "x", 5.0, 1), ("a", "y", 1.0, None), ("b", "y", 4.0, 9), (None, "y", 2.0, 3), ("c", None, float("nan"), 7)]
    sales = spark.createDataFrame(rows, "place string, kind string, sales double, cost int")
    found = segments.performers_by_metric(sales, dimensions=["place", "kind"], k=1).collect()
    assert [tuple(r) for r in found] == [
        ("sales", "place", "a", 6.0, 2, 3.0, 1, True, False),
        ("sales", "place", "b", 4.0, 1, 4.0, 2, False, False),
        ("sales", "place", "c", 0.0, 0, None, 3, False, True),
        ("sales", "kind", "y", 7.0, 3, 7 / 3, 1, True, False),
        ("sales", "kind", "x", 5.0, 1, 5.0, 2, False, True),
        ("cost", "place", "b", 9.0, 1, 9.0, 1, True, False),
        ("cost", "place", "c", 7.0, 1, 7.0, 2, False, False),
        ("cost", "place", "a", 1.0, 1, 1.0, 3, False, True),
        ("cost", "kind", "y", 12.0, 2, 6.0, 1, True, False),
        ("cost", "kind", "x", 1.0, 1, 1.0, 2, False, True),
    ]
    assert segments.performers_by_metric(sales.limit(0), dimensions=["place"]).count() == 0
