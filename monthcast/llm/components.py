"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.session import checkpointed


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them (or on the node itself).

    ``links`` are pairs node > less. With ``both_ways`` a node's larger neighbours move; without,
    its smaller ones and the node. The minimum is pre-aggregated and joined back, so a node with
    very many neighbours is never gathered in one place.
    """
    if both_ways:
        ends = links.unionByName(links.select(F.col("less").alias("node"), F.col("node").alias("less")))
        least = ends.groupBy("node").agg(F.min("less").alias("least"))
        moved = ends.join(least, "node").where(F.col("less") > F.col("node"))
        moved = moved.select(F.col("less").alias("node"), F.least("least", "node").alias("less"))
    else:
        least = links.groupBy("node").agg(F.min("less").alias("least"))
        moved = links.join(least, "node").select(F.col("less").alias("node"), F.col("least").alias("less"))
        moved = moved.unionByName(least.select("node", F.col("least").alias("less")))
    return moved.where(F.col("node") > F.col("less")).distinct()


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """node, root for every node that has a link; the root is the smallest node it can reach.

    Alternates large and small star steps until every component is a star around its root, which
    takes a number of steps that grows with the logarithm of the component size. Each step is
    checkpointed. Null ends and links of a node to itself are ignored.
    """
    links = links.where(F.col(one) != F.col(other))
    links = checkpointed(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("less")).distinct())
    mark = (F.count("*"), F.sum(F.xxhash64("node", "less").cast("decimal(38,0)")))
    before = None
    while (now := tuple(links.agg(*mark).first())) != before:
        before = now
        links = checkpointed(_stars(_stars(links, True), False))
    return links.select("node", F.col("less").alias("root"))
