"""Connected components of an edge list, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.storage import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u`` and ``v``, longs).

    The component is its smallest node.  Each pass links every node's
    larger neighbours, then its smaller ones, to the smallest neighbour;
    the passes needed grow with the logarithm of the longest path.
    Self-links and repeated links change nothing.
    """
    links = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = saved(links, "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (both.join(least, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u")
        links = saved(small.filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .unionByName(small.select("u", F.col("low").alias("v"))).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
