"""Event streams with bounded state: clicks that led to purchases, and user sessions.

Events may arrive out of order by up to ``DELAY``. Time goes by the latest event seen,
less that delay. Results leave the state once time has passed them; what no later event
can need is forgotten. Events that arrive after their time has passed go to the result
table too, marked as late, so nothing is lost silently: ``results`` reads the one part
and ``late_events`` the other.

When a source falls silent, time stands still and the last results stay open. A row that
has only a time (a heartbeat) moves it on.

Each batch of arrivals is one version ``<table>/v=<batch id>`` of the result table. It
holds the batch's results, its late events, and what is still open, which the next batch
goes on from. A batch that is replayed after a stop writes its own version again.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.streaming.ledger_streams import VERSION

DELAY = datetime.timedelta(minutes=10)
#: A click leads to purchases for so long.
CLICK_LIFE = datetime.timedelta(hours=24)
#: A session ends after so long without an event.
SESSION_GAP = datetime.timedelta(minutes=30)

PART = "part"
RESULT, LATE, OPEN, CLOCK = "result", "late", "open", "clock"


@dataclass(frozen=True)
class EventJob:
    """A stream of events and what becomes of each batch of it.

    ``step`` takes the new events, the open rows of the batch before, and the times that
    had passed before and have passed after this batch (null if no event had a time). It
    gives rows of ``columns``, each with the part of the result table that it belongs to.
    """

    events: DataFrame
    step: Callable[[DataFrame, DataFrame, Column, Column], DataFrame]
    columns: str


def _part(late: Column, done: Column) -> Column:
    return F.when(late, LATE).when(done, RESULT).otherwise(OPEN).alias(PART)


def _purchases(new: DataFrame, still_open: DataFrame, before: Column, now: Column) -> DataFrame:
    nothing = [F.lit(None).cast("long").alias("click_id"), F.lit(None).cast("timestamp_ntz").alias("clicked_at")]
    new = new.where("event_type in ('click', 'purchase')").select("event_id", "user_id", "ts", "value", *nothing, "event_type")
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    late = F.coalesce(F.col("ts") < before, F.lit(False))
    apart = new.where(~known & (F.col("event_type") == "purchase")).withColumn(PART, F.lit(RESULT))
    apart = apart.union(new.where(known & late).withColumn(PART, F.lit(LATE)))

    # Clicks come before the purchases of their moment, the largest id last.
    is_click = F.col("event_type") == "click"
    so_far = Window.partitionBy("user_id").orderBy("ts", (~is_click).cast("int"), "event_id").rowsBetween(Window.unboundedPreceding, 0)
    click = F.last(F.when(is_click, F.struct("event_id", "ts")), ignorenulls=True).over(so_far)
    rows = still_open.union(new.where(known & ~late)).withColumn("_click", click)
    passed = F.coalesce(F.col("ts") < now, F.lit(False))  # until then earlier clicks may still arrive
    led = passed & ~is_click & (F.col("_click.ts") >= F.col("ts") - F.lit(CLICK_LIFE))
    wanted = ~is_click | F.coalesce(F.col("ts") >= now - F.lit(CLICK_LIFE), F.lit(True))
    found = rows.where(wanted).select(
        "event_id", "user_id", "ts", "value",
        F.when(led, F.col("_click.event_id")).alias("click_id"),
        F.when(led, F.col("_click.ts")).alias("clicked_at"),
        "event_type",
        _part(F.lit(False), passed & ~is_click),
    )
    return found.union(apart)


def click_purchases(events: DataFrame) -> EventJob:
    """Each purchase with the click that led to it, as a job for ``run``.

    events: a stream with event_id, user_id, ts, event_type and value. The click is the
    user's latest one within ``CLICK_LIFE`` before the purchase or at its time; of clicks
    at one moment, that with the largest id. Purchases without user or time have none.
    Repeated rows are purchases of their own.
    """
    columns = "event_id long, user_id long, ts timestamp_ntz, value double, click_id long, clicked_at timestamp_ntz, event_type string"
    return EventJob(events.where("event_type is null or event_type in ('click', 'purchase')"), _purchases, columns)


def _sessions(new: DataFrame, still_open: DataFrame, before: Column, now: Column) -> DataFrame:
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    value = F.when(bought, F.coalesce(F.nanvl("value", F.lit(0.0)), F.lit(0.0))).otherwise(0.0)
    late = F.coalesce(F.col("ts") < before, F.lit(False))
    new = new.where("user_id is not null and ts is not null").select(
        "user_id", F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"), F.lit(1).cast("long").alias("n_events"),
        bought.cast("long").alias("n_purchases"), value.alias("purchase_value"), "event_id", late.alias("_late"),
    )
    apart = new.where("_late").drop("_late").withColumn(PART, F.lit(LATE))

    in_time = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") - F.col("_last_end") >= F.lit(SESSION_GAP), F.lit(False))
    rows = still_open.union(new.where("not _late").drop("_late")).withColumn("_last_end", last_end)
    numbered = rows.withColumn("_session", F.sum(starts.cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [F.sum(c).alias(c) for c in ("n_events", "n_purchases", "purchase_value")]
    sessions = numbered.groupBy("user_id", "_session").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *sums)
    over = F.coalesce(F.col("ended_at") + F.lit(SESSION_GAP) <= now, F.lit(False))
    found = sessions.select("user_id", "started_at", "ended_at", "n_events", "n_purchases", "purchase_value", F.lit(None).cast("long").alias("event_id"), _part(F.lit(False), over))
    return found.union(apart)


def user_sessions(events: DataFrame) -> EventJob:
    """Closed sessions of each user, as a job for ``run``.

    events: a stream as for ``click_purchases``. A session is a run of one user's events,
    each less than ``SESSION_GAP`` after the one before. Events without user or time are
    left out. purchase_value sums what was bought. A late event is a row of its own, with
    its event_id.
    """
    columns = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, n_events long, n_purchases long, purchase_value double, event_id long"
    return EventJob(events, _sessions, columns)


def _time(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def run(job: EventJob, table: str, checkpoint: str) -> None:
    """Process what has arrived into ``table`` and stop; a rerun goes on from the saved progress.

    Rows are written once each, also if a run is stopped at any point.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        still_open, clock = spark.createDataFrame([], job.columns), None
        if batch_id:
            earlier = f"{table}/{VERSION}={batch_id - 1}/{PART}="
            clock = spark.read.schema("clock string").parquet(earlier + CLOCK).first()["clock"]
            still_open = spark.read.schema(f"{job.columns}, {PART} string").parquet(f"{table}/{VERSION}={batch_id - 1}").where(F.col(PART) == OPEN).drop(PART)
        latest = batch.agg(F.greatest(F.max("ts").cast("timestamp_ntz"), _time(clock)).cast("string").alias("latest")).first()["latest"]
        new = batch.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
        rows = job.step(new, still_open, _time(clock) - F.lit(DELAY), _time(latest) - F.lit(DELAY))
        time = spark.range(1).select(F.lit(latest).cast("string").alias("clock"), F.lit(CLOCK).alias(PART))
        rows.unionByName(time, allowMissingColumns=True).write.mode("overwrite").partitionBy(PART).parquet(f"{table}/{VERSION}={batch_id}")

    writer = job.events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer.trigger(availableNow=True).start().awaitTermination()


def _read(job: EventJob, table: str, part: str) -> DataFrame:
    rows = job.events.sparkSession.read.schema(f"{job.columns}, {VERSION} long, {PART} string").parquet(table)
    return rows.where(F.col(PART) == part).drop(VERSION, PART)


def results(job: EventJob, table: str) -> DataFrame:
    """What ``run`` has written of ``job``, without late events."""
    return _read(job, table, RESULT)


def late_events(job: EventJob, table: str) -> DataFrame:
    """The events that arrived too late to count."""
    return _read(job, table, LATE)
