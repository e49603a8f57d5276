"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with its component's smallest node, as ``node`` and ``root``.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest node around it, then its smaller ones. Both keep components whole and turn
    them into stars, in a number of rounds that grows with the logarithm of their size.
    Each round is saved under the shared checkpoint folder. Hubs are never gathered: the
    smallest neighbour is an aggregate, joined back to the links.

    Links with a null end and links of a node to itself are ignored, repeated ones count
    once. Without links the result is empty.
    """
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} <> {b}").distinct())
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(smallest, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(moved.union(smallest).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        seen = now
