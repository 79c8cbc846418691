"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.storage import stored


def large_star(links: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the smallest node in reach of that node."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("least", "node").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).where("high <> low").distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Tie a node and all its neighbours below it to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.where("high <> low").union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node that ``links`` (two numeric columns) name: ``node`` and ``root``, the smallest node it reaches.

    Links may repeat, run in either direction or join a node to itself; those
    with a null end are left out.  Every step works on one row per link, so a
    node with very many links is spread over tasks; the Spark driver sees only
    a count and a checksum per step.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        links = stored(small_star(large_star(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select("low", "low").distinct())
