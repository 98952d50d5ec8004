"""Connected components of an edge list, as iterated DataFrame joins.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
pair of grouped aggregates and joins on node ids, the number of rounds grows
with the logarithm of the component size rather than its diameter, and a
high-degree node is handled by the aggregate rather than by one task holding
its neighbour list.  Each round's edges are checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor replays one
round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.session import shared_folder


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the rounds exceed their bound; results are never cut short."""


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m"))
    out = both.join(lowest, on="u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.least(F.col("u"), F.col("m")).alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    lowest = down.groupBy("u").agg(F.min("v").alias("m"))
    to_min = down.join(lowest, on="u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = lowest.select("u", F.col("m").alias("v"))
    out = to_min.unionByName(self_to_min).where(F.col("u") != F.col("v"))
    return out.distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node ``u`` has one edge and no ``v`` is itself a ``u``."""
    role = lambda end, below, above: F.struct(
        F.col(end).alias("node"), F.lit(below).alias("below"), F.lit(above).alias("above")
    )
    ends = edges.select(F.explode(F.array(role("u", 1, 0), role("v", 0, 1))).alias("end"))
    roles = ends.groupBy("end.node").agg((F.sum("end.below") + F.max("end.above")).alias("n"))
    return (roles.agg(F.max("n")).first()[0] or 0) <= 1


def component_labels(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Map every node of an undirected edge list ``(u, v)`` to the smallest
    node id of its component.  Returns ``(node, label)``; self-loops are
    ignored, so a node appears only if it has an edge to another node.

    The edges are done when they form stars around the smallest nodes.  The
    loop on the driver only reads one number per round to see that; no edges
    are collected.
    """
    shared_folder(edges.sparkSession)  # checkpoints below need the folder set
    ends = [F.col("u").cast("bigint"), F.col("v").cast("bigint")]
    current = (
        edges.where(ends[0] != ends[1])
        .select(F.greatest(*ends).alias("u"), F.least(*ends).alias("v"))
        .distinct()
        .checkpoint()
    )
    rounds = 0
    while not _are_stars(current):
        if rounds == max_rounds:
            raise ComponentsDidNotConverge(f"no stars after {max_rounds} rounds")
        current = _small_star(_large_star(current)).checkpoint()
        rounds += 1
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(centres)
