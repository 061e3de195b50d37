"""Carrying values along an order: for each row, the nearest one before or after it.

A window over a whole group would put a very frequent key, or a table without keys, in
one task. Here the rows are cut into ranges of the order itself. Each range looks for
itself first; what it does not find comes from the ranges before it (or after it), of
which only one row per group and range is compared.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.ranking import RANGE
from tablescope.workspace import cut_lineage


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` cut into ranges of ``keys`` and ``order`` and saved, for ``nearest_values``."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(ranges, *keys, *order).withColumn(RANGE, F.spark_partition_id()))


def nearest_values(
    ranged: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, Column], backward: bool = False
) -> DataFrame:
    """Add, for each name in ``values``, its last non-null value up to the row (this row included).

    ranged: from ``in_ranges`` with the same keys and order. Groups of ``keys`` do not see
    each other; without keys the table is one group. With ``backward``, it is the next
    non-null value from the row on. ``order`` should be a strict order of the rows.
    """
    sources = {name: "_v_" + name for name in values}
    found = ranged.withColumns({source: values[name] for name, source in sources.items()})
    return nearest_both_ways(found, keys, order, {} if backward else sources, sources if backward else {}).drop(*sources.values())


def nearest_both_ways(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], before: Mapping[str, str], after: Mapping[str, str]) -> DataFrame:
    """Add, for each name in ``before``, the last non-null value of its column up to the row,
    and for each name in ``after`` the next one from the row on (this row included).

    Both directions share one shuffle and one sort. ranged, keys, order: as in ``nearest_values``.
    """
    names = [*before, *after]
    within = Window.partitionBy(*keys, RANGE).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns(
        {"_l_" + name: F.last(q(c), ignorenulls=True).over(so_far) for name, c in before.items()}
        | {"_l_" + name: F.coalesce(q(c), _next(c).over(within)) for name, c in after.items()}
    )

    # The value that a range hands on is the one furthest along in it.
    place = lambda c: F.when(q(c).isNotNull(), F.struct(*order))
    ends = [F.max_by(q(c), place(c)).alias("_e_" + name) for name, c in before.items()]
    ends += [F.min_by(q(c), place(c)).alias("_e_" + name) for name, c in after.items()]
    ranges = Window.partitionBy(*keys).orderBy(RANGE)
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    handed = ranged.groupBy(*keys, RANGE).agg(*ends).select(
        *[F.col(key).alias("_k_" + key) for key in [*keys, RANGE]],
        *[F.last("_e_" + name, ignorenulls=True).over(earlier).alias("_o_" + name) for name in before],
        *[_next("_e_" + name).over(ranges).alias("_o_" + name) for name in after],
    )
    # Only a group that goes on in another range gets something, so this is at most two rows per border between ranges.
    handed = handed.where(" or ".join(f"`_o_{name}` is not null" for name in names))
    same = [F.col(key).eqNullSafe(F.col("_k_" + key)) for key in [*keys, RANGE]]
    joined = local.join(F.broadcast(handed), on=same, how="left")
    joined = joined.withColumns({name: F.coalesce("_l_" + name, "_o_" + name) for name in names})
    return joined.drop(*["_k_" + key for key in [*keys, RANGE]], *[p + name for name in names for p in ("_l_", "_o_")])


def _next(column: str) -> Column:
    """The next non-null value of a column after the row, for use over a window."""
    quoted = column.replace("`", "``")
    return F.expr(f"lead(`{quoted}`) ignore nulls")
