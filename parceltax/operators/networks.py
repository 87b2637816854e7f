"""Groups of ids that links tie together, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltax.session import stable


def star_links(members: DataFrame, key: str, node: str) -> DataFrame:
    """Links (``a, b``) that tie the nodes of each key together: each node with the key's smallest one.

    That is one link a node, however many nodes share a key.
    """
    centres = members.groupBy(F.col(key).alias("_key")).agg(F.min(node).alias("b"))
    return members.join(centres, F.col(key) == F.col("_key")).select(F.col(node).alias("a"), "b").where("a != b")


def networks(links: DataFrame) -> DataFrame:
    """Each linked node (``node``) that is not the smallest of its network, with that smallest (``network``).

    Every round links the greater neighbours of a node to its smallest one, and then the smaller
    neighbours too. Chains shorten quickly that way, and in the end only links to the smallest are left.
    """
    edges = stable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        around = edges.union(edges.select("b", "a"))
        nearest = around.groupBy(F.col("a").alias("_at")).agg(F.least("_at", F.min("b")).alias("_low"))
        greater = around.where("b > a").join(nearest, F.col("a") == F.col("_at")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
        lowest = greater.groupBy(F.col("a").alias("_at")).agg(F.min("b").alias("_low"))
        smaller = greater.join(lowest, F.col("a") == F.col("_at")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
        closer = stable(smaller.where("a != b").union(lowest).distinct())
        if closer.count() == edges.count() and closer.join(edges, ["a", "b"], "left_anti").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("network"))
        edges = closer
