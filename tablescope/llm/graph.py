"""Connected components of a large graph of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.storage import saved


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch of links: one link per node to its group's root."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            parent.setdefault(node, node)
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
        links = [(node, top) for node in parent if (top := root(node)) != node]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"]
        )


def components(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links`` (two columns of node ids) into connected components.

    Returns (node, component) for every node that has a link to another one;
    component is the smallest node of the group. Links with a null end and links
    of a node to itself say nothing and are ignored.

    Union-find first thins out each batch of links. Then every node joins its
    neighbour of lowest random rank, and the links between the joined groups go
    into the next pass; each pass leaves a fraction of the nodes, also in long
    chains, and no task ever holds a whole component.
    """
    a, b = links.columns
    edges = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    thin = lambda df: saved(df.where("a <> b").mapInArrow(_forest, "a long, b long"), "links")
    edges, steps = thin(edges), []
    while not edges.isEmpty():
        rank = lambda c: F.xxhash64(F.lit(len(steps)), c)
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("to"))).alias("n"))
        step = saved(nearest.select("a", F.when(F.col("n.rank") < rank(F.col("a")), F.col("n.to")).otherwise(F.col("a")).alias("to")), "steps")
        steps.append(step)
        ends = edges.join(step, "a").select("b", F.col("to").alias("x")).join(step.withColumnRenamed("a", "b"), "b")
        edges = thin(ends.select(F.col("x").alias("a"), F.col("to").alias("b")))
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    groups = steps[0].select(F.col("a").alias("node"), F.col("to").alias("top"))
    for step in steps[1:]:
        groups = groups.join(step.withColumnRenamed("a", "top"), "top", "left").select("node", F.coalesce("to", "top").alias("top"))
    smallest = groups.groupBy("top").agg(F.min("node").alias("component"))
    return saved(groups.join(smallest, "top").select("node", "component"), "components")
