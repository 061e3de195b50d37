"""Event streams that are stopped and restarted, with late events and a heartbeat at the end."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablescope.streaming import event_streams
from tablescope.streaming.ledger_streams import arrivals

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"
START = datetime(2024, 3, 1)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


#: Files in the order of their arrival; the job is stopped after the first two.
FILES = [
    [(1, at(0), 7, "click", None), (2, at(1), 7, "click", None), (3, at(1), 7, "click", None), (4, at(1), 7, "purchase", 5.0), (5, at(1.4), 8, "purchase", 2.0)],
    [(6, at(25), 7, "purchase", 1.0), (6, at(25), 7, "purchase", 1.0), (7, at(25.1), 7, "purchase", float("nan")), (8, at(24.95), 7, None, None), (9, at(25), None, "purchase", 3.0)],
    [(10, at(3), 7, "click", None), (11, at(25.5), 7, "purchase", 4.0), (12, None, 7, "purchase", 4.0), (13, at(25.05), 8, "click", None)],
    [(None, at(90), None, None, None)],
]


@pytest.fixture
def run_in_two_parts(spark, tmp_path):
    def run(job):
        folder, table, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
        for part in (FILES[:2], FILES[2:]):
            for rows in part:
                spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            rows = job(arrivals(spark, folder, spark.createDataFrame([], SCHEMA).schema, files_per_batch=1))
            event_streams.run(rows, table, progress)
        return event_streams.results(rows, table).collect(), event_streams.late_events(rows, table).collect()

    return run


def test_purchases_and_their_clicks(run_in_two_parts):
    found, late = run_in_two_parts(event_streams.click_purchases)
    want = [(4, 3, at(1)), (5, None, None), (6, 3, at(1)), (6, 3, at(1)), (7, None, None), (9, None, None), (11, None, None), (12, None, None)]
    assert sorted(((r.event_id, r.click_id, r.clicked_at) for r in found), key=str) == sorted(want, key=str)
    assert [(r.event_id, r.ts, r.event_type) for r in late] == [(10, at(3), "click")]


def test_sessions(run_in_two_parts):
    found, late = run_in_two_parts(event_streams.user_sessions)
    want = [(7, at(0), at(0), 1, 0, 0.0), (7, at(1), at(1), 3, 1, 5.0), (7, at(24.95), at(25.5), 5, 4, 6.0), (8, at(1.4), at(1.4), 1, 1, 2.0), (8, at(25.05), at(25.05), 1, 0, 0.0)]
    assert sorted(tuple(r)[:6] for r in found) == want
    assert [(r.event_id, r.user_id, r.started_at) for r in late] == [(10, 7, at(3))]


def plan_of(spark, job) -> str:
    """The plan of one batch of a job, with nothing open before."""
    no_time = F.lit(None).cast("timestamp_ntz")
    rows = job.step(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], job.columns), no_time, no_time)
    return rows._jdf.queryExecution().toString()


def test_purchases_of_all_users_are_matched_together(spark, tmp_path):
    job = event_streams.click_purchases(arrivals(spark, str(tmp_path), spark.createDataFrame([], SCHEMA).schema))
    assert "Window" in plan_of(spark, job) and "Pandas" not in plan_of(spark, job)


def test_sessions_of_all_users_are_cut_together(spark, tmp_path):
    job = event_streams.user_sessions(arrivals(spark, str(tmp_path), spark.createDataFrame([], SCHEMA).schema))
    assert "Window" in plan_of(spark, job) and "Pandas" not in plan_of(spark, job)


def test_a_replayed_batch_counts_once(spark, tmp_path):
    folder, table, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    for rows in FILES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    job = event_streams.click_purchases(arrivals(spark, folder, spark.createDataFrame([], SCHEMA).schema, files_per_batch=1))
    event_streams.run(job, table, progress)
    before = sorted(map(str, event_streams.results(job, table).collect()))
    for name in ("3", ".3.crc"):  # as if the job had stopped before it noted the last batch as done
        (tmp_path / "progress" / "commits" / name).unlink()
    event_streams.run(job, table, progress)
    assert len(before) == 8 and sorted(map(str, event_streams.results(job, table).collect())) == before
