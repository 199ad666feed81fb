"""Connected components of a graph given as a table of links, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links (a long, b long)`` to the smallest node it can reach.

    Alternating star contraction: first every node's larger neighbours are tied
    to its smallest neighbour, then its smaller ones.  Long chains shrink
    by a constant factor a round, and the links end as one star per component.
    Returns ``node, component`` without the components' smallest nodes' own
    rows; no links give no rows.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _signature(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_small_star(_large_star(both)), "links")
        after = _signature(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(both: DataFrame) -> DataFrame:
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    tied = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.union(smallest.select("a", F.col("m").alias("b"))).distinct()
