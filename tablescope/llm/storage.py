"""Intermediate tables, written once to the shared checkpoint folder and read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.workspace import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no more than the
    tasks it was running.
    """
    path = work_path(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame, wanted: bool = True) -> list[Column]:
    """All columns of ``df`` as one struct named row, whatever their names; nothing unless wanted."""
    return [F.struct(*map(q, df.columns)).alias("row")] if wanted else []
