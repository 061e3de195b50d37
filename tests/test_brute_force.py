"""Distributed ranks, rank tests and the forest against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F

from tablescope.functions.ranking import running_totals
from tablescope.operators import iforest, profile


def test_running_totals_match_a_sorted_cumulative_sum(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.randint(-50, 50), i, rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "part string, key long, tie long, w double").repartition(5)
    got = running_totals(
        df, [F.asc("key"), F.asc("tie")], {"cum": F.col("w"), "pos": F.lit(1)}, partition_by=["part"]
    ).toPandas()
    want = pd.DataFrame(rows, columns=["part", "key", "tie", "w"]).sort_values(["part", "key", "tie"])
    want["cum"] = want.groupby("part")["w"].cumsum()
    want["pos"] = want.groupby("part").cumcount() + 1
    merged = want.merge(got, on=["part", "key", "tie"], suffixes=("", "_got"))
    assert len(merged) == len(rows)
    assert np.allclose(merged["cum"], merged["cum_got"])
    assert (merged["pos"] == merged["pos_got"]).all()


def test_running_totals_order_texts_by_code_point(spark):
    words = ["", "a", "a b", "ab", "abcdefgh", "abcdefgi", "b", "Z", "é", "日本", "ÿ", " x"]
    ranked = running_totals(spark.createDataFrame([(w,) for w in words], "w string"), [F.asc("w")], {"n": F.lit(1)})
    assert [r.w for r in sorted(ranked.collect(), key=lambda r: r.n)] == sorted(words)


def _mid_ranks(values):
    return pd.Series(values).rank(method="average").to_numpy()


def test_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(100, 5, 2000).tolist() + [400.0, -250.0, 900.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    flagged = iforest.flag_anomalies_iforest(df, "x").where("is_anomaly").select("x").collect()
    got = {r.x for r in flagged}
    assert {400.0, -250.0, 900.0} <= got
    assert len(got) < 0.3 * len(values)
    # Flags sit in the tails: no flagged value is closer to the centre than
    # the middle half of the sample.
    q1, q3 = np.percentile(values, [25, 75])
    assert not any(q1 <= v <= q3 for v in got)


def test_forest_counts_about_the_contamination(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(0, 1, 3000)], "x double")
    row = iforest.outlier_counts_iforest(df, ["x"]).first()
    assert 0.08 * 3000 <= row.n_outliers <= 0.12 * 3000


def test_forest_is_a_step_function_of_the_value(spark):
    forest = iforest.fit_forest(np.random.default_rng(4).normal(0, 1, 1000), n_trees=20)
    xs = np.linspace(-4, 4, 2001)
    scores = forest.score(xs)
    assert len(forest.scores) == len(forest.splits) + 1
    assert np.all((scores > 0) & (scores < 1))
    assert forest.score(np.array([3.5]))[0] > forest.score(np.array([0.0]))[0]


@pytest.mark.parametrize("share", [0.5, 0.9, 0.999])
def test_flags_follow_the_scores_of_all_values(spark, share):
    """Also where the flag changes at hundreds of split points, and on the split points themselves."""
    rng = np.random.default_rng(6)
    values = np.concatenate([rng.normal(0, 1, 3000), rng.normal(9, 3, 500)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    pool = iforest.sample_pools(df, ["x"], {"x": len(values)}, 25600, 42)["x"]
    forest = iforest.fit_forest(pool)
    cut = float(np.quantile(forest.scores, share))
    got = iforest.flag_anomalies_iforest(df, "x", threshold=cut).where("x is not null and not isnan(x)").toPandas()
    assert (got.is_anomaly.to_numpy() == (forest.score(got.x.to_numpy()) > cut)).all() and got.is_anomaly.any()
    points = forest.turns(forest.scores > cut)
    asked = spark.createDataFrame([(float(v),) for v in [*points, *np.nextafter(points, -np.inf)]], "x double")
    counted = asked.select("x", iforest._count_upto(asked.x, points).alias("n")).toPandas()
    assert (counted.n.to_numpy() == np.searchsorted(points, counted.x.to_numpy(), side="right")).all()


def test_a_constant_column_has_one_flag(spark):
    df = spark.createDataFrame([(7.0,)] * 60, "x double")
    assert iforest.flag_anomalies_iforest(df, "x").select("is_anomaly").distinct().count() == 1


def test_distinct_texts_of_any_length_are_counted(spark):
    rows = [("a", "x" * 63 + e, None) for e in ("", "1", "2", "1", "12", "é")] + [("A", "x" * 64, None), ("a ", None, None)]
    roles = profile.column_roles(spark.createDataFrame(rows, "`a.b` string, n string, empty string"))
    assert [(r.column_name, r.n_distinct) for r in roles.orderBy("position").collect()] == [("a.b", 3), ("n", 6), ("empty", 0)]


def test_few_values_are_never_flagged(spark):
    df = spark.createDataFrame([(float(v),) for v in range(20)] + [(None,)], "x double")
    assert iforest.flag_anomalies_iforest(df, "x").where("is_anomaly").count() == 0
    assert iforest.outlier_counts_iforest(df, ["x"]).first().n_outliers is None


def test_exact_quantiles_of_continuous_and_tied_values(spark, tmp_path):
    from tablescope.functions.quantiles import exact_quantiles

    rng = np.random.default_rng(0)
    # Made-up groups: continuous values, heavy ties, and a single value.
    rows = [("a", float(v)) for v in rng.normal(0, 1, 20000).round(3)]
    rows += [("b", float(v)) for v in rng.integers(0, 5, 3000)] + [("c", 7.0)]
    path = str(tmp_path / "values")
    spark.createDataFrame(rows, "g string, x double").write.parquet(path)
    df = spark.read.parquet(path)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, ["g"], probs).collect()}
    for g in "abc":
        want = np.quantile(np.array([v for k, v in rows if k == g]), probs)
        assert np.allclose(got[g], want, rtol=0, atol=1e-12), g


def test_exact_quantiles_of_a_million_rows_with_four_values(spark):
    from tablescope.functions.quantiles import exact_quantiles

    x = F.when(F.col("id") % 10 < 6, 1.0).otherwise(F.col("id") % 10)
    got = exact_quantiles(spark.range(1_000_000).select(x.alias("x")), [], [0.25, 0.5, 0.65, 0.95]).first()
    assert tuple(got) == (1_000_000, 1.0, 1.0, 6.0, 9.0)


def test_running_totals_of_texts_with_a_common_start(spark):
    df = spark.range(3000).select(F.format_string("INV-2015-%07d", "id").alias("t"), "id")
    ranked = running_totals(df, [F.asc("t")], {"n": F.lit(1)})
    assert ranked.where("n <> id + 1").count() == 0 and ranked.count() == 3000
    assert df.repartitionByRange(8, "t").select(F.spark_partition_id()).distinct().count() > 4
