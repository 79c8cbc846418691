"""Names that differ by a typing error or two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, i: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of a name that is cut into ``pieces`` even ones."""
    start = F.floor(i * length / pieces).cast("int")
    return start, F.floor((i + 1) * length / pieces).cast("int") - start


def close_pairs(names: DataFrame, most_edits: int = 2) -> DataFrame:
    """Pairs of names at most ``most_edits`` edits apart, of which the second has more uses.

    ``names`` has one row per ``name`` with its ``uses``.  The more common name
    is cut into one piece more than there may be edits, so at least one piece
    is unharmed, and the other name holds it at most ``most_edits`` characters from its
    place.  Names meet on such pieces, whatever their length, and only
    those that meet are compared.  A pair may occur more than once.
    """
    pieces = most_edits + 1
    places = F.sequence(F.lit(0), F.lit(most_edits))
    length = F.char_length("name")

    def own(i: Column) -> Column:
        start, size = _piece(length, i, pieces)
        return F.struct(length.alias("length"), i.alias("piece"), F.col("name").substr(start + 1, size).alias("text"))

    def held(target: Column) -> Column:
        def at(i: Column) -> Column:
            start, size = _piece(target, i, pieces)
            shifts = F.filter(F.sequence(start - most_edits, start + most_edits), lambda p: (p >= 0) & (p + size <= length))
            return F.transform(shifts, lambda p: F.struct(target.alias("length"), i.alias("piece"), F.col("name").substr(p + 1, size).alias("text")))
        return F.flatten(F.transform(places, at))
    lengths = F.sequence(F.greatest(length - most_edits, F.lit(1)), length + most_edits)
    common = names.select(F.col("name").alias("suggestion"), F.col("uses").alias("suggestion_uses"), F.explode(F.transform(places, own)).alias("part"))
    rare = names.select("name", "uses", F.explode(F.array_distinct(F.flatten(F.transform(lengths, held)))).alias("part"))
    return (rare.join(common, "part").where("suggestion_uses > uses").drop("part")
            .withColumn("distance", F.levenshtein("name", "suggestion", most_edits)).where("distance >= 0"))


def suggest_names(names: DataFrame, most_edits: int = 2) -> DataFrame:
    """For every name with a more common one nearby, the most common; on a tie the nearer, then the smaller."""
    best = F.min(F.struct((-F.col("suggestion_uses")).alias("order"), "distance", "suggestion")).alias("best")
    return close_pairs(names, most_edits).groupBy("name", "uses").agg(best).select(
        "name", "uses", "best.suggestion", (-F.col("best.order")).alias("suggestion_uses"), "best.distance")
