"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach, as rows (node, component).

    ``links`` holds one undirected link a row, its ends in columns ``a`` and ``b`` of one type.  Links with a null
    end or to the node itself say nothing; nodes without other links are not returned.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours.  Both keep the components and turn each into a star around its smallest node in a
    number of rounds that grows with the logarithm of the graph.  Minima are pre-aggregated on the map side, so
    only joins meet a node with very many links, and adaptive execution splits those.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, seen = edges.checkpoint(), None
    while seen != (seen := _fingerprint(edges)):
        ends = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = ends.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
