"""Structured Streaming jobs over arriving ledger files and question logs.

Sources are folders that receive Parquet files over time. Aggregations keep
their running state in Spark's state store (checkpointed with the query), emit
changed keys in update mode, and upsert them into a result table; row streams
are deduplicated against state and appended with the exactly-once file sink.

Result tables are written as versions ``<table>/v=<batch id>``: a batch that
is replayed after a failure rewrites its own version from the version before
it, so restarts neither lose nor double count rows. ``read_result`` returns
the newest version.

State for re-sent line ids grows with the number of distinct ids; on a large
cluster set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider so that state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import missing, num, q
from tablescope.operators.questions import question_route
from tablescope.workspace import cut_lineage

VERSION = "v"


def arrivals(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def read_result(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of an upserted result table."""
    versions = _versions(spark, table)
    if not versions:
        raise ValueError(f"no result has been written to {table} yet")
    return spark.read.parquet(f"{table}/{VERSION}={versions[-1]}")


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers present in a result table, from its file listing."""
    try:
        files = spark.read.parquet(table).inputFiles()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
            return []
        raise
    found = {re.search(rf"/{VERSION}=(\d+)/", f) for f in files}
    return sorted({int(m.group(1)) for m in found if m})


def _upsert(table: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in _versions(spark, table) if v < batch_id]
        changed = cut_lineage(batch)  # used twice, but the stateful part runs once
        if earlier:
            prev = spark.read.parquet(f"{table}/{VERSION}={earlier[-1]}")
            kept = prev.join(changed.select(*keys), on=list(keys), how="left_anti")
            merged = kept.unionByName(changed)
        else:
            merged = changed
        merged.write.mode("overwrite").parquet(f"{table}/{VERSION}={batch_id}")

    return apply


def run_upsert(
    updates: DataFrame, keys: Sequence[str], table: str, checkpoint: str, trigger_once: bool = True
):
    """Run an aggregating stream in update mode, upserting changed keys into
    ``table``. With ``trigger_once`` it processes what has arrived and stops."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(table, keys))
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def run_append(rows: DataFrame, table: str, checkpoint: str, trigger_once: bool = True):
    """Append a row stream to a Parquet table with the exactly-once file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def monthly_revenue_updates(stream: DataFrame, date: str = "order_date", metric: str = "amount") -> DataFrame:
    """Running (period, total, n) per calendar month of the date; late rows
    update old months, however late they come."""
    x = num(stream, metric)
    return (
        stream.select(F.trunc(q(date), "month").alias("period"), x.alias("x"))
        .where(F.col("period").isNotNull() & F.col("x").isNotNull())
        .groupBy("period")
        .agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
    )


def segment_total_updates(stream: DataFrame, segment: str = "region_name", metric: str = "amount") -> DataFrame:
    """Running (segment, total, mean, n) per segment value."""
    x = num(stream, metric)
    return (
        stream.select(q(segment).alias("segment"), x.alias("x"))
        .where(F.col("segment").isNotNull() & F.col("x").isNotNull())
        .groupBy("segment")
        .agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.col("total") / F.col("n"))
        .select("segment", "total", "mean", "n")
    )


def missing_count_updates(stream: DataFrame) -> DataFrame:
    """Running rows seen and missing cells per column, as one wide row."""
    return stream.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(missing(stream, c)).alias(f"m{i}") for i, c in enumerate(stream.columns)],
    ).withColumn("_key", F.lit(0))


def missing_profile_rows(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column from the wide running counts."""
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.col(f"m{i}").cast("long").alias("missing_count"),
            F.try_divide(F.col(f"m{i}") * 100.0, F.col("n_rows")).alias("missing_pct"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Rows whose key has not been seen before; re-sent copies are dropped
    however late they come."""
    return stream.dropDuplicates([key])


def routed_questions(stream: DataFrame, id_column: str = "question_id", text_column: str = "question") -> DataFrame:
    """Each new question id with its route and requested count."""
    route, n = question_route(q(text_column))
    return first_arrivals(stream, id_column).select(
        q(id_column).alias("question_id"), route.alias("route"), n.cast("long").alias("n")
    )

