"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one orderable type, a link per row in either
    direction.  Returns ``node, component``, where ``component`` is the smallest
    node reachable.  Links that hold a null, and links of a node to itself, say
    nothing; a node without other links isn't returned.

    Each pass hangs the neighbours of every node on the smallest of them, first
    the larger neighbours and then the smaller ones, until only stars are left.
    Passes grow with the logarithm of the longest path.  A node with very many
    links costs one aggregate row per task and a join that Spark can split.
    """
    a, b = links.columns
    edges = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
    )
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("to", "node"))
        edges = saved(_smaller_star(_larger_star(both)))
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.withColumnRenamed("to", "component")


def _larger_star(both: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    least = both.groupBy("node").agg(F.min("to").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    return (
        both.join(least, "node")
        .where(F.col("to") > F.col("node"))
        .select(F.col("to").alias("node"), F.col("low").alias("to"))
        .distinct()
    )


def _smaller_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("low"))
    moved = (
        edges.join(least, "node")
        .where(F.col("to") != F.col("low"))
        .select(F.col("to").alias("node"), F.col("low").alias("to"))
    )
    return moved.union(least.select("node", F.col("low").alias("to"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
