"""Upload jobs: clean an upload and hand it back as a downloadable CSV, and check uploaded rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans.analysis import cleaned_table, save_table
from tablescope.plans.tables import load
from tablescope.sources.csv import read_csv
from tablescope.sources.sinks import write_csv
from tablescope.sources.validation import validate_lines
from tablescope.workspace import work_path

log = logging.getLogger(__name__)


@dataclass
class CleanExport:
    """The cleaned table (as saved) and what cleaning did."""

    table: DataFrame
    rows_read: int
    repeated_rows_removed: int


def clean_to_csv(df: DataFrame, target: str) -> CleanExport:
    """Fill gaps (medians, modes), drop whole-row repeats, save the result as
    Parquet in the work folder and write it as CSV to ``target``
    (overwriting; header, no index, spaces in text kept).

    The input is saved first, as finding the fill values takes many passes and
    a source may be slow to parse."""
    df = save_table(df, "uncleaned")
    table = cleaned_table(df)
    write_csv(table, target)
    rows_read = df.count()
    removed = rows_read - table.count()
    log.info("cleaned %d rows; removed %d repeated rows", rows_read, removed)
    return CleanExport(table, rows_read, removed)


def clean_uploads_to_csv(spark: SparkSession, uploads: str, target: str, multi_line: bool = True) -> CleanExport:
    """Read a folder of uploaded CSV files as one table, clean it and write
    the downloadable CSV to ``target``. Without ``multi_line`` (no quoted line
    breaks) large files are read in parallel splits."""
    return clean_to_csv(read_csv(spark, uploads, multi_line=multi_line), target)


# What the columns of an uploaded order file should hold.
ORDER_TYPES = {
    "order_ref": "string",
    "order_date": "timestamp",
    "customer": "string",
    "region": "string",
    "product": "string",
    "quantity": "long",
    "unit_price": "double",
    "revenue": "double",
    "cost": "double",
    "profit": "double",
    "rating": "long",
}


def validated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Check the uploaded order lines before analysis. The accepted rows are saved as a
    typed table, the rejected ones apart with their original line; returns all rows."""
    saved = work_path(spark, "validated-uploads")
    checked = validate_lines(load(spark, folder, "upload_lines"), "file_id", "line_no", "line", ORDER_TYPES)
    checked.write.mode("overwrite").parquet(saved)
    checked = spark.read.parquet(saved)
    accepted = checked.where("accepted").drop("line", "bad_columns", "accepted")
    accepted.write.mode("overwrite").parquet(work_path(spark, "accepted-uploads"))
    checked.where("not accepted").write.mode("overwrite").parquet(work_path(spark, "rejected-uploads"))
    return checked.drop("line")
