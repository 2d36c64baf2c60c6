"""Connected components by randomised contraction.

Every node has a random rank, a hash of its value.  A round gives each node
the neighbour (or itself) with the smallest rank as its representative,
replaces the ends of all edges by their representatives and drops the edges
that became loops.  A chain of ``n`` nodes needs about ``log n`` rounds and a
star two, and since one end of every edge changes, the loop ends when no edge
is left.  The rounds' small mappings are then composed from the last one back
to the first.

Each round's edges and mapping are saved under ``work_dir``, which cuts the
lineage.  A node that many edges share skews only one side of a join, which
adaptive execution splits.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def contract(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges (src, dst)``; one root per component.

    The root is some node of the component.  Loops and repeated edges are
    harmless; nodes that only have loops are left out.
    """
    live = _save(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct(),
                 posixpath.join(work_dir, "edges-0"))
    if live.isEmpty():
        return live.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    maps: list[DataFrame] = []
    while not live.isEmpty():
        r = len(maps)

        def ranked(c):
            return F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))

        both = live.select("src", "dst").unionByName(live.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        best = both.groupBy("src").agg(F.min(ranked("dst")).alias("_b"))
        reps = _save(best.select(F.col("src").alias("node"), F.least("_b", ranked("src")).getField("node").alias("root")),
                     posixpath.join(work_dir, f"map-{r}"))
        maps.append(reps)
        for end in ("src", "dst"):
            live = live.join(reps.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        live = _save(live.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct(),
                     posixpath.join(work_dir, f"edges-{r + 1}"))
    out = maps.pop()
    while maps:
        later = out.select(F.col("node").alias("root"), F.col("root").alias("_last"))
        out = maps.pop().join(later, "root", "left").select("node", F.coalesce("_last", "root").alias("root"))
    return _save(out, posixpath.join(work_dir, "roots"))


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``(node, label)`` for each distinct ``node``; label is its component's smallest node."""
    roots = contract(edges, work_dir)
    smallest = roots.groupBy("root").agg(F.min("node").alias("label"))
    labels = roots.join(smallest, "root").select("node", "label")
    # A component's own root is among its nodes, so the smallest node is already known.
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))
