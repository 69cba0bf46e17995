"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored


def _mark(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (the smallest node reachable) for every linked node.

    ``links`` has columns ``a`` and ``b``. Large-star and small-star steps
    alternate: each points neighbours at the smallest node next to them, until
    every component is a star around its smallest node. That takes a number of
    steps that grows with the logarithm of the longest chain. Minima are
    aggregated before they shuffle and stored before they are joined, so that a
    node with very many links can be split over tasks.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "components"
    )
    before = _mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("to"), F.col("node")))
        nearest = stored(both.groupBy("node").agg(F.min(F.least("node", "to")).alias("least")), "components")
        large = both.where("to > node").join(nearest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = stored(large.distinct(), "components")
        nearest = stored(large.groupBy("node").agg(F.min("to").alias("least")), "components")
        small = large.join(nearest, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(small.union(nearest.select("node", F.col("least").alias("to"))).distinct(), "components")
        after = _mark(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())
