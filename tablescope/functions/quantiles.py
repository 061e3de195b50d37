"""Exact quantiles of groups of any size.

A quantile sketch first gives each wanted quantile a narrow bracket. One pass then counts
the values below each bracket and, per distinct value, those inside. Only these counts
are shuffled, and running totals down the few values inside tell which ones hold the
wanted ranks. No task gathers a whole group, and the steps are the same for any number of
rows and any share of ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.ranking import running_totals
from tablescope.workspace import cut_lineage

#: Size of the sketch; ranks it gives are off by about 0.2% of the rows.
SKETCH_SIZE = 1_600
#: Half the width of a bracket, as a share of the rows. A quantile outside its bracket is
#: looked for again in the next width; the last one holds every value.
WIDTHS = (0.01, 0.1, 1.0)
#: Groups whose brackets are sent to every task; more are joined by key.
BROADCAST_GROUPS = 100_000


def exact_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "x") -> DataFrame:
    """Quantiles of ``value`` (non-null doubles) per group of ``keys``.

    Returns one row per group: the keys, ``n`` and ``q0, q1, ...`` for the given
    probabilities, by linear interpolation between order statistics, the same as
    Spark's ``percentile``. Without values there is no row.
    """
    keys = list(keys)
    x = F.col(value).cast("double")
    sketches = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(x, F.lit(SKETCH_SIZE)).alias("sketch"), F.min(x).alias("least"), F.max(x).alias("most")
    )
    sketches = cut_lineage(sketches.where("n > 0"))
    few = sketches.count() <= BROADCAST_GROUPS
    for width in WIDTHS:
        found = cut_lineage(_within_brackets(values.select(*keys, x.alias("_x")), sketches, few, keys, probs, width))
        if found.where(" or ".join(f"q{i} is null" for i in range(len(probs)))).isEmpty():
            break
    return found


def _within_brackets(values: DataFrame, sketches: DataFrame, few: bool, keys: list[str], probs: Sequence[float], width: float) -> DataFrame:
    """The quantiles, null where one lies outside its bracket."""

    def edge(p: float):
        if p <= 0:
            return F.col("least")
        return F.col("most") if p >= 1 else F.kll_sketch_get_quantile_double("sketch", F.lit(float(p)))

    edges = [F.struct(F.lit(i).alias("i"), edge(p - width).alias("low"), edge(p + width).alias("high")) for i, p in enumerate(probs)]
    brackets = sketches.select(*keys, F.array(*edges).alias("_brackets"))
    placed = values.join(F.broadcast(brackets) if few else brackets, keys) if keys else values.crossJoin(F.broadcast(brackets))
    reached = F.filter("_brackets", lambda b: F.col("_x") <= b["high"])
    # A value below a bracket counts there, but which one it is does not matter.
    asked = F.transform(reached, lambda b: F.struct(b["i"].alias("_i"), F.when(F.col("_x") >= b["low"], F.col("_x")).alias("_at")))
    counts = placed.select(*keys, F.inline(asked)).groupBy(*keys, "_i", "_at").agg(F.count(F.lit(1)).alias("_count"))
    # Saved first, as cutting it into ranges reads it twice.
    ranked = running_totals(cut_lineage(counts), [F.asc_nulls_first("_at")], {"_upto": F.col("_count")}, [*keys, "_i"])

    sizes = sketches.select(*keys, "n")
    ranked = ranked.join(F.broadcast(sizes) if few else sizes, keys) if keys else ranked.crossJoin(F.broadcast(sizes))
    wanted = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1) * (F.col("n") - 1)

    def at(rank):
        """The value that holds a rank, counted from 0."""
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_count") <= rank), F.col("_at")))

    ends = ranked.groupBy(*keys, "n", "_i").agg(at(F.floor(wanted)).alias("low"), at(F.ceil(wanted)).alias("high"))
    quantile = F.col("low") + (F.col("high") - F.col("low")) * (wanted - F.floor(wanted))
    return ends.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_i") == i, quantile)).alias(f"q{i}") for i in range(len(probs))])
