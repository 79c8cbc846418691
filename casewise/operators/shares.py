"""Disease shares and the exact split of forecast totals into whole cases.

Shares are kept as integer weights with their denominator, so a total T is
split exactly: each disease gets floor(T*w/S) and the T - sum(floors)
leftover units go one each to the largest remainders (T*w mod S), ties by
disease name in binary order.  Products are decimals, so large weights
cannot overflow.  Every window here is partitioned by series and month or
forecast step, whose size is bounded by the disease vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewise.functions import strip_whitespace


def _trimmed(counts: DataFrame) -> DataFrame:
    return counts.withColumn("disease", strip_whitespace("disease"))


def month_disease_totals(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Cases per series, calendar month and trimmed disease, pooled over all years."""
    keys = keys or ["clinic_id"]
    return (_trimmed(counts).groupBy(*keys, "month_num", "disease")
            .agg(F.sum("cases").cast("long").alias("cases")))


def seasonal_shares(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each disease's weight and share within a calendar month; months summing to 0 give no rows."""
    keys = keys or ["clinic_id"]
    totals = month_disease_totals(counts, keys)
    month_total = F.sum("cases").over(Window.partitionBy(*keys, "month_num"))
    return (totals.withColumn("month_total", month_total.cast("long"))
            .where(F.col("month_total") > 0)
            .select(*keys, "month_num", "disease", F.col("cases").alias("weight"), "month_total",
                    (F.col("cases") / F.col("month_total")).alias("share")))


def global_shares(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each disease's weight and share of all of a series' cases; series summing to 0 give no rows."""
    keys = keys or ["clinic_id"]
    weights = _trimmed(counts).groupBy(*keys, "disease").agg(F.sum("cases").cast("long").alias("weight"))
    total = F.sum("weight").over(Window.partitionBy(*keys))
    return (weights.withColumn("total", total.cast("long")).where(F.col("total") > 0)
            .select(*keys, "disease", "weight", "total", (F.col("weight") / F.col("total")).alias("share")))


def uniform_shares(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Equal shares over every trimmed disease a series has recorded."""
    keys = keys or ["clinic_id"]
    names = _trimmed(counts).select(*keys, "disease").distinct()
    n = F.count("*").over(Window.partitionBy(*keys))
    return names.select(*keys, "disease", n.cast("int").alias("n_diseases"),
                        (F.lit(1.0) / n).alias("share"))


def disease_vocabulary(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trimmed disease names of each series with the calendar months they appear in."""
    keys = keys or ["clinic_id"]
    return (_trimmed(counts).groupBy(*keys, "disease")
            .agg(F.array_sort(F.collect_set("month_num")).alias("months")))


def rank_diseases_by_month(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rank diseases per series and calendar month by pooled cases, ties by name."""
    keys = keys or ["clinic_id"]
    w = Window.partitionBy(*keys, "month_num").orderBy(F.desc("cases"), F.asc("disease"))
    return month_disease_totals(counts, keys).withColumn("rank", F.row_number().over(w).cast("int"))


def resolve_weights(counts: DataFrame, keys: list[str] | None = None, uniform: bool = False) -> DataFrame:
    """The weights used to split each series' forecasts for each calendar month.

    Tier 'month' when that calendar month has a positive sum, else 'global'
    when the series has one, else (only with ``uniform``) 'uniform' with
    weight 1 per known disease, else no rows.  A whole distribution is
    chosen; there is never a fallback for a single disease.  Output: keys,
    month_num, tier, disease, weight, weight_sum.
    """
    keys = keys or ["clinic_id"]
    return weights_from_totals(month_disease_totals(counts, keys), keys, uniform)


def weights_from_totals(totals: DataFrame, keys: list[str], uniform: bool = False) -> DataFrame:
    """``resolve_weights`` computed from month-disease totals (see ``month_disease_totals``).

    Every tier derives from this one aggregate, so the count table is
    scanned once.
    """
    months = Window.partitionBy(*keys, "month_num")
    seasonal = (totals.withColumn("weight_sum", F.sum("cases").over(months).cast("long"))
                .where(F.col("weight_sum") > 0)
                .select(*keys, "month_num", F.lit("month").alias("tier"), "disease",
                        F.col("cases").alias("weight"), "weight_sum"))
    grid = (totals.select(*keys).distinct()
            .select(*keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_num")))
    missing = grid.join(seasonal.select(*keys, "month_num").distinct(), keys + ["month_num"], "left_anti")
    per_disease = totals.groupBy(*keys, "disease").agg(F.sum("cases").cast("long").alias("weight"))
    overall = (per_disease.withColumn("weight_sum", F.sum("weight").over(Window.partitionBy(*keys)).cast("long"))
               .where(F.col("weight_sum") > 0))
    fallback = missing.join(overall, keys, "inner").select(
        *keys, "month_num", F.lit("global").alias("tier"), "disease", "weight", "weight_sum")
    chosen = seasonal.unionByName(fallback)
    if uniform:
        still = missing.join(overall.select(*keys).distinct(), keys, "left_anti")
        names = per_disease.select(*keys, "disease")
        flat = names.withColumn("weight_sum", F.count("*").over(Window.partitionBy(*keys)).cast("long"))
        chosen = chosen.unionByName(still.join(flat, keys, "inner").select(
            *keys, "month_num", F.lit("uniform").alias("tier"), "disease",
            F.lit(1).cast("long").alias("weight"), "weight_sum"))
    return chosen


def resolve_shares(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Shares per series and calendar month from the chosen distribution."""
    keys = keys or ["clinic_id"]
    return resolve_weights(counts, keys).select(
        *keys, "month_num", "tier", "disease", (F.col("weight") / F.col("weight_sum")).alias("share"))


def allocate_largest_remainder(totals: DataFrame, weights: DataFrame, group: list[str],
                               on: list[str], total: str = "total") -> DataFrame:
    """Split each whole ``total`` over the weighted diseases, exactly.

    ``totals``: ``group`` columns (one row per total), ``on`` join columns and
    ``total``.  ``weights``: ``on`` columns, disease, weight, weight_sum.
    Returns the ``group`` columns, disease and ``cases``; zero allocations
    are kept and the cases of a group sum to its total.
    """
    dec = "decimal(38,0)"
    joined = totals.join(weights, on, "inner")
    product = F.col(total).cast(dec) * F.col("weight").cast(dec)
    weight_sum = F.col("weight_sum").cast(dec)
    # A decimal quotient is rounded; without the remainder it is a whole number and exact.
    with_parts = joined.withColumn("rem", F.pmod(product, weight_sum)).withColumn(
        "base", ((product - F.col("rem")) / weight_sum).cast("long"))
    g = Window.partitionBy(*group)
    ranked = with_parts.withColumns({
        "leftover": F.col(total) - F.sum("base").over(g),
        "rank": F.row_number().over(g.orderBy(F.desc("rem"), F.asc("disease"))),
    })
    cases = F.col("base") + F.when(F.col("rank") <= F.col("leftover"), F.lit(1)).otherwise(F.lit(0))
    return ranked.select(*group, "disease", cases.cast("long").alias("cases"))
