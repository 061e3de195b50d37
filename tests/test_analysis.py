"""The staged analysis end to end on a small made-up table."""

from __future__ import annotations

import datetime
import random

from tablescope.operators.segments import dimension_columns
from tablescope.plans.analysis import analyze, choose_roles, dashboard_stage, insight_stage, stage_findings


def sales_table(spark):
    # Made-up sales rows for the test: two channels, five regions, three years.
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        day = datetime.datetime(2021, 1, 1) + datetime.timedelta(days=rng.randint(0, 1000))
        amount = None if i % 37 == 0 else round(rng.lognormvariate(3, 1), 2)
        rows.append((i, day, rng.choice(["North", "South", "East", "West", "Isles"]), rng.choice(["Online", "Store"]), amount, rng.randint(1, 9)))
    rows += rows[:20]
    return spark.createDataFrame(rows, "order_id long, order_date timestamp_ntz, region string, channel string, amount double, units int")


def test_roles_are_picked_from_names_types_and_counts(spark):
    roles = choose_roles(sales_table(spark))
    assert (roles.metric, roles.dimension, roles.date) == ("amount", "region", "order_date")
    assert roles.dimensions == ("region", "channel")


def test_dimension_screen_keeps_columns_just_under_the_cut(spark):
    df = spark.createDataFrame([(f"a{i % 49}", f"b{i % 50}", f"c{i}") for i in range(500)], "a string, b string, c string")
    assert dimension_columns(df) == ["a"]


def test_analyze_runs_every_stage(spark):
    tables = analyze(sales_table(spark))
    stages = {r.stage for r in tables["findings"].select("stage").distinct().collect()}
    assert stages == {"quality", "profile", "features", "insight", "testing", "dashboard"}
    assert tables["cleaned"].count() == 1500
    summary = tables["source_summary"].first()
    assert (summary.n_rows, summary.duplicate_rows) == (1520, 20)
    assert "amount_log" in tables["features"].columns
    assert tables["anova"].first().status == "ok"


def test_absent_steps_are_listed_as_skipped(spark):
    # Made-up rows without a date; then without a number too.
    undated = spark.createDataFrame([(f"g{i % 3}", float(i)) for i in range(40)], "region string, amount double")
    skipped = lambda stage, tables: {r.step: r.label for r in stage_findings(spark, stage, tables).where("measure = 'skipped'").collect()}
    assert set(skipped("insight", insight_stage(undated, choose_roles(undated)))) == {"monthly_series", "overall_growth", "seasonality", "rolling_anomalies"}
    text = undated.select("region")
    assert set(skipped("dashboard", dashboard_stage(text, choose_roles(text)))) == {"kpi", "top_categories", "share", "executive_summary"}
    assert skipped("testing", {"anova": undated}) == {"pearson": "no two numeric columns that vary together"}
    assert set(skipped("features", {})) == {"feature_profile"}
