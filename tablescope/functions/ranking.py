"""Global ranks and running sums without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
Here Spark's range partitioning on the order itself cuts the rows into one range
per shuffle partition; each range runs its own window, and the totals of the
ranges before it, one row per range and group, are added back. The result is
exact; only the balance of the ranges is approximate.

Use it on tables that are already reduced: one row per group or per distinct
value. A value that dominates the raw rows is then a single row and cannot
make a range hot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.workspace import cut_lineage

RANGE = "_range"


def running_totals(df: DataFrame, order: Sequence[Column], sums: Mapping[str, Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """Add, for each name in ``sums``, the running sum of its expression down
    ``order`` (this row included), restarting in each ``partition_by`` group.

    ``order`` should be a strict order of the rows, or ties are summed in an
    arbitrary order.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(p) for p in partition_by]
    weighed = df.withColumns({"_w_" + name: expr for name, expr in sums.items()})
    # Saved, so that every later use sees the same rows in the same range.
    ranged = cut_lineage(weighed.repartitionByRange(ranges, *groups, *order).withColumn(RANGE, F.spark_partition_id()))

    within = Window.partitionBy(*groups, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({"_l_" + name: F.sum("_w_" + name).over(within) for name in sums})

    before = Window.partitionBy(*groups).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, RANGE).agg(*[F.sum("_w_" + name).alias("_t_" + name) for name in sums])
    offsets = totals.select(*groups, RANGE, *[F.coalesce(F.sum("_t_" + name).over(before), F.lit(0)).alias("_o_" + name) for name in sums])
    # Without groups there is one row per range; with them Spark chooses by size.
    joined = local.join(offsets if groups else F.broadcast(offsets), on=[*partition_by, RANGE])
    joined = joined.withColumns({name: F.col("_l_" + name) + F.col("_o_" + name) for name in sums})
    return joined.drop(RANGE, *[p + name for name in sums for p in ("_w_", "_l_", "_o_")])
