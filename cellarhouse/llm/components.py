"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarhouse.llm.common import saved


def _hang_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least of them (or to the node itself
    if that is less): the larger neighbours if ``both_ways``, else the smaller."""
    if both_ways:
        links = links.union(links.select("low", "high")).toDF("high", "low")
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("least", "high"))
    near = links.join(least, "high")
    if both_ways:
        moved = near.filter(F.col("low") > F.col("high")).select("low", "least")
    else:
        moved = near.select("low", "least").union(least.select("high", "least"))
    return moved.toDF("high", "low").filter(F.col("high") != F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for the nodes of
    ``links``, whose two columns hold linked nodes in any order.

    Large-star and small-star steps shorten all paths at once until every node
    hangs on its component's least node; a well-connected node's links stay
    spread over tasks. Links to itself and repeats are harmless.
    """
    a, b = links.columns
    state = saved(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .filter(F.col("high") != F.col("low")).distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).alias("mark")
    before, now = None, state.agg(mark).first()
    while now != before:
        state = saved(_hang_on_least(_hang_on_least(state, True), False), "links")
        before, now = now, state.agg(mark).first()
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        state.select("low", "low").distinct())
