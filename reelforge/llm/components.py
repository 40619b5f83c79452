"""Connected components of a graph of links, by repeatedly turning neighbourhoods into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.tables import stored


def _hubs(links: DataFrame, key: str, other: str) -> DataFrame:
    """The smallest neighbour of every node, stored: a side that kept its aggregation's partitioning could not be split for a hub."""
    return stored(links.groupBy(F.col(key).alias("node")).agg(F.min(other).alias("hub")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node with a link to another one.

    Large-star and small-star steps alternate until the links stop changing:
    each node hangs its larger, then its smaller neighbours on the smallest
    node it knows.  The number of rounds grows with the logarithm of the
    component's size.  Smallest neighbours are found by partial aggregation and
    brought back by a join that can split a hub's rows, so no node's links meet
    in one task.
    """
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    links = stored(links.where(F.col(a) != F.col(b)).select(low, high).distinct())
    seen = None
    while True:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        large = (
            both.where(F.col("other") > F.col("node")).join(_hubs(both, "node", "other"), "node")
            .select(F.least("hub", "node").alias("low"), F.col("other").alias("high")).distinct()
        )
        large = stored(large)
        hubs = _hubs(large, "high", "low")
        small = (
            large.join(hubs, large["high"] == hubs["node"]).where(F.col("low") != F.col("hub"))
            .select(F.col("hub").alias("low"), F.col("low").alias("high"))
            .unionByName(hubs.select(F.col("hub").alias("low"), F.col("node").alias("high"))).distinct()
        )
        links = stored(small)
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        seen = state
