"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.tables import gathered, settled, sized


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node points at one centre and no centre points elsewhere."""
    nodes = edges.groupBy("u").agg(F.count("*").alias("out"))
    centres = edges.select(F.col("v").alias("u")).distinct().withColumn("centre", F.lit(True))
    return nodes.join(centres, "u", "left").where("out > 1 or centre").isEmpty()


def _to_smallest(edges: DataFrame, rows: int) -> DataFrame:
    """Attach to each edge the smallest neighbour of ``u``, itself included.

    ``rows`` is a bound on the nodes ``u``.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(sized(least.select("u", F.least("u", "m").alias("m")), rows), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (u, v) with the smallest node it reaches.

    Returns (node, component); the smallest node itself is included.  Nulls and
    loops are ignored.  Each pass joins edges to per-node minima, which are
    aggregated before they are shuffled, so a hub costs one row per task.
    """
    pairs = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    state = settled(pairs.distinct())
    rows = state.count()
    state = gathered(state, rows)
    while not _is_star_forest(state):
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, 2 * rows).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v")
        small = _to_smallest(large, rows)
        state = settled(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
            .unionByName(small.select("u", F.col("m").alias("v"))).distinct())
        rows = state.count()
        state = gathered(state, rows)
    centres = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
