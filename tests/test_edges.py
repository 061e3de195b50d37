"""Results at the edges: unusual texts, missing groups, very large samples, rows without a date."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F
from tablescope.operators.profile import iso_datetime_ok
from tablescope.operators.segments import executive_summary
from tablescope.plans.analysis import cleaned_table
from tablescope.streaming import ledger_streams


def test_dates_end_with_the_text_and_fractions_have_any_length(spark):
    texts = ["2020-01-01", "2020-01-01\n", "2020-01-01 10:00:00." + "1" * 50, "2020-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(iso_datetime_ok(F.col("t"))).collect()] == [True, False, True, False]


def test_summary_of_a_table_without_groups_is_one_row(spark):
    row = executive_summary(spark.createDataFrame([(1.0, None), (2.0, None)], "amount double, region string"), "amount", "region").first()
    assert (row.n_rows, row.total, row.top_group) == (2, 3.0, None)


def test_cleaning_reads_the_table_as_it_is_now(spark, tmp_path):
    path = str(tmp_path / "t")
    for n in (3, 5):
        spark.range(n).write.mode("overwrite").parquet(path)
        assert cleaned_table(spark.read.parquet(path)).count() == n


def test_an_unreadable_result_is_not_taken_for_a_missing_one(spark, tmp_path):
    table = tmp_path / "totals"
    assert ledger_streams._versions(spark, str(table)) == []
    (table / "v=1").mkdir(parents=True)
    (table / "v=1" / "part-0.parquet").write_text("not a table")  # deliberately broken for the test
    with pytest.raises(Exception):
        ledger_streams._versions(spark, str(table))


def test_a_date_check_matches_its_text_once(spark):
    check = iso_datetime_ok(F.col("t"))
    assert str(check).lower().count("rlike") == 1 and "regexp_extract" not in str(check)
    # Made-up texts for the test, the last four of which are no times.
    texts = ["2024-02-29", "0000-01-01T23:59", "2024-01-01 12:30:59.5", "2023-02-29", "2024-01-01 24:00", "2024-01-01 12:60", "2024-01-01 12:30:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(check).collect()] == [True] * 3 + [False] * 4
