"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, int], width: float = 0.125) -> DataFrame:
    """Per group, the smallest values that at least so many percent of all do not exceed.

    Equal values are counted first.  The others are ranked within bands of
    ``width``, to which the sizes of the bands below are added, so no task has
    to sort a whole group.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n")).withColumn("band", F.floor(F.col(value) / width))
    lower = Window.partitionBy(*keys).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(*keys, "band").agg(F.sum("n").alias("size")).withColumns(
        {"below": F.coalesce(F.sum("size").over(lower), F.lit(0)), "total": F.sum("size").over(Window.partitionBy(*keys))})
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "band").orderBy(value))
    ranked = counts.join(bands.drop("size"), [*keys, "band"]).withColumn("up_to", up_to)
    return ranked.groupBy(*keys).agg(*[F.min(F.when(F.col("up_to") * 100 >= F.col("total") * share, F.col(value))).alias(name)
                                       for name, share in shares.items()])
