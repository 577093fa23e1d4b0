"""Connected components of a bipartite (node, key) graph by repeated contraction.

Nodes that share a key are connected. Instead of emitting every pair of nodes that share a key
(quadratic in a popular key), each round lets every component join the smallest component that
one of its keys reaches. Chains of joins collapse by pointer doubling. At least half of the
components that can still join something disappear per round, so the rounds grow with the
logarithm of the graph, long chains included. Every step is checkpointed to keep lineage short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def follow_pointers(pointers: DataFrame, source: str, target: str) -> DataFrame:
    """Replace each ``target`` by the end of its chain. ``pointers`` has one row per ``source``
    and no cycles; every step doubles the length of chain that a pointer spans."""
    while True:
        onward = pointers.select(F.col(source).alias(target), F.col(target).alias("_next"))
        moved = pointers.join(onward, target, "left")
        if moved.where(F.col("_next").isNotNull()).isEmpty():
            return pointers
        pointers = moved.select(source, F.coalesce("_next", target).alias(target)
                                ).checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` has column ``node``; ``edges`` has ``node`` and ``key``. Returns ``node`` and
    ``component``, the smallest node of its component (byte order)."""
    ensure_checkpoint_dir(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("component")).distinct().checkpoint()
    edges = edges.select(F.col("node").alias("component"), "key").distinct().checkpoint()
    while True:
        smallest = edges.groupBy("key").agg(F.min("component").alias("_to"))
        joins = (edges.join(smallest, "key").groupBy("component").agg(F.min("_to").alias("_to"))
                 .where(F.col("_to") < F.col("component")).checkpoint())
        if joins.isEmpty():
            return labels
        joins = follow_pointers(joins, "component", "_to")
        new = F.coalesce("_to", "component").alias("component")
        labels = labels.join(joins, "component", "left").select("node", new).checkpoint()
        edges = edges.join(joins, "component", "left").select(new, "key").distinct().checkpoint()
