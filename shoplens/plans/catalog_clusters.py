"""Product ids that are probably one product: records sharing a name or a link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components


def product_duplicate_clusters(records: DataFrame) -> DataFrame:
    """Each non-null objectID with its cluster (the smallest id linked to it through shared
    names or urls, transitively) and the cluster's size. Ids link through a shared key node, so
    a name held by many ids costs one edge per id, not one per pair."""
    ids = records.where(F.col("objectID").isNotNull())
    nodes = ids.select(F.col("objectID").alias("node")).distinct()
    by_name = ids.where(F.col("name").isNotNull()).select(
        F.col("objectID").alias("node"), F.concat(F.lit("name:"), "name").alias("key"))
    by_url = ids.where(F.col("url").isNotNull()).select(
        F.col("objectID").alias("node"), F.concat(F.lit("url:"), "url").alias("key"))
    comp = connected_components(nodes, by_name.unionByName(by_url))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("objectID"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
