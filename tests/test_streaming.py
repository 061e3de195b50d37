"""Stream jobs: late rows, re-sent rows, and restarts from saved progress."""

from __future__ import annotations

import datetime
import tempfile

from tablescope.streaming import ledger_streams as streams

SCHEMA = "line_id long, order_date timestamp_ntz, region_name string, amount double, loaded_at timestamp_ntz"


def batch_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def day(y, m, d):
    return datetime.datetime(y, m, d, 12)


# Made-up ledger lines for the test; the third batch holds a row for an old
# month that arrives a year late, a re-sent copy of line 2 and a NaN amount.
BATCHES = [
    [(1, day(2020, 1, 5), "North", 10.0, day(2020, 1, 6)), (2, day(2020, 1, 20), "South", 5.0, day(2020, 1, 21))],
    [(3, day(2020, 2, 2), "North", 7.5, day(2020, 2, 3)), (4, None, "North", 1.0, day(2020, 2, 4))],
    [
        (5, day(2020, 1, 9), None, 2.0, day(2021, 1, 10)),
        (2, day(2020, 1, 20), "South", 5.0, day(2020, 1, 21)),
        (6, day(2020, 2, 9), "South", float("nan"), day(2020, 2, 10)),
    ],
]


def test_monthly_totals_survive_a_restart_and_count_late_rows(spark):
    source = tempfile.mkdtemp(prefix="arrivals-")
    table = tempfile.mkdtemp(prefix="monthly-") + "/t"
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    schema = batch_of(spark, BATCHES[0]).schema
    for rows in BATCHES[:2]:
        batch_of(spark, rows).coalesce(1).write.mode("append").parquet(source)
    stream = streams.arrivals(spark, source, schema, files_per_batch=1)
    streams.run_upsert(streams.monthly_revenue_updates(stream), ["period"], table, checkpoint)
    first = {r.period: (r.total, r.n) for r in streams.read_result(spark, table).collect()}
    assert first == {datetime.date(2020, 1, 1): (15.0, 2), datetime.date(2020, 2, 1): (7.5, 1)}

    batch_of(spark, BATCHES[2]).coalesce(1).write.mode("append").parquet(source)
    stream = streams.arrivals(spark, source, schema, files_per_batch=1)
    streams.run_upsert(streams.monthly_revenue_updates(stream), ["period"], table, checkpoint)
    final = {r.period: (r.total, r.n) for r in streams.read_result(spark, table).collect()}
    assert final == {datetime.date(2020, 1, 1): (22.0, 4), datetime.date(2020, 2, 1): (7.5, 1)}


def test_resent_lines_land_once(spark):
    source = tempfile.mkdtemp(prefix="arrivals-")
    table = tempfile.mkdtemp(prefix="landed-") + "/t"
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    schema = batch_of(spark, BATCHES[0]).schema
    for rows in BATCHES:
        batch_of(spark, rows).coalesce(1).write.mode("append").parquet(source)
        stream = streams.arrivals(spark, source, schema, files_per_batch=1)
        streams.run_append(streams.first_arrivals(stream, "line_id"), table, checkpoint)
    landed = spark.read.parquet(table)
    assert sorted(r.line_id for r in landed.collect()) == [1, 2, 3, 4, 5, 6]


def test_missing_monitor_counts_nan_as_missing(spark):
    source = tempfile.mkdtemp(prefix="arrivals-")
    table = tempfile.mkdtemp(prefix="missing-") + "/t"
    schema = batch_of(spark, BATCHES[0]).schema
    for rows in BATCHES:
        batch_of(spark, rows).coalesce(1).write.mode("append").parquet(source)
    stream = streams.arrivals(spark, source, schema, files_per_batch=1)
    streams.run_upsert(streams.missing_count_updates(stream), ["_key"], table, tempfile.mkdtemp(prefix="ckpt-"))
    got = {r.column_name: (r.n_rows, r.missing_count) for r in streams.missing_profile_rows(streams.read_result(spark, table), stream.columns).collect()}
    assert got["amount"] == (7, 1) and got["order_date"] == (7, 1) and got["region_name"] == (7, 1)
