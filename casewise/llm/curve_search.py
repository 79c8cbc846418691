"""Approximate nearest neighbours by cosine, along several space-filling curves.

Each curve orders all vectors by a Hilbert curve through its own random
projection, shifted by its own offset, so that neighbours which one curve parts
meet on another.  Spark sorts each order by range partitioning.  A query is
compared with the rows in a window around its place on every curve, and the
best of all windows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.hilbert import hilbert_keys
from casewise.llm.storage import stored
from casewise.llm.vector_blocks import Search, best_per_query, matrix, ranked, search_blocks, usable

BLOCK_ROWS = 8192
BITS = 6
#: The place in a grid cell is the place on a curve through that cell, and so on, down to the precision of single floats.
KEYS = [f"key{level}" for level in range(4)]


def curve_keys(width: int, curves: int, axes: int):
    """Arrow mapper that gives every vector its place on every curve."""
    rng = np.random.default_rng(7)
    turns = [np.linalg.qr(rng.normal(size=(width, width)))[0][:, :axes] for _ in range(curves)]
    shifts = rng.random((curves, axes))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch["vector"], width).astype(float)
            unit = values / np.abs(values).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                cells, keys = (unit @ turn * np.sqrt(width) + 4 + shift) / 9 * (1 << BITS), {}
                for key in KEYS:
                    keys[key] = pa.array(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS))
                    cells = (cells - np.floor(cells)) * (1 << BITS)
                yield pa.record_batch({"curve": pa.array(np.full(len(cells), curve, np.int32)), **keys,
                                       "id": batch["id"], "vector": batch["vector"]})
    return work


def window_search(k: int, reach: int) -> Search:
    """Largest cosines among candidates at most ``reach`` places from the query."""
    def search(candidates: dict[str, np.ndarray], queries: dict[str, np.ndarray]):
        if "unit" not in candidates:
            candidates["unit"] = unit_rows(candidates["vector"])
        near = np.abs(queries["place"][:, None] - candidates["place"]) <= reach
        near &= queries["id"][:, None] != candidates["id"]
        unit = unit_rows(queries["vector"])
        close = np.where(near, unit @ candidates["unit"].T, -2.0)
        least = -np.partition(-close, min(k, close.shape[1]) - 1, axis=1)[:, min(k, close.shape[1]) - 1]
        query, found = np.nonzero(near & (close >= least[:, None] - 1e-9))
        a, b = queries["vector"][query].astype(float), candidates["vector"][found].astype(float)
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        best = best_per_query(query, candidates["id"][found], score, k)
        return query[best], found[best], score[best]
    return search


def unit_rows(values: np.ndarray) -> np.ndarray:
    values = values.astype(float)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def nearest_by_curves(vectors: DataFrame, is_query: F.Column, k: int = 5, curves: int = 12, axes: int = 8,
                      share: float = 0.1) -> DataFrame:
    """For every row of ``vectors`` where ``is_query`` holds, the k nearest others found: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``id`` (long) and ``vector`` (array of numbers).  A window
    spans ``share`` of all rows, so the recall does not fall as the table
    grows.  Vectors that cluster need far smaller windows than ones that
    point anywhere.  Of equal vectors, only the k+1 with the smallest ids
    (and queries) are indexed: others can be nobody's k nearest.

    Equal cosines go to the smaller id.  Rows with a null id, or a vector
    that is null, empty, zero or has a null or non-finite component, take no
    part; a shorter vector counts as followed by zeros; rows that repeat an id
    count once, with the smallest of their vectors.
    """
    good = F.col("id").isNotNull() & usable(F.col("vector"))
    rows = vectors.where(good).where(F.exists("vector", lambda x: x != 0)).select("id", "vector", is_query.alias("is_query"))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    same = Window.partitionBy("vector").orderBy("id")
    first = rows.select("id", "vector", F.row_number().over(same).alias("nth")).where(F.col("nth") <= k + 1).select("id", "vector")
    rows = stored(first.union(rows.where("is_query").select("id", "vector")).dropDuplicates(["id"]), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = size["n"], size["width"] or 1
    reach = max(10 * k, int(n * share / 2))
    kind = rows.schema["vector"].dataType.simpleString()
    placed = stored(rows.mapInArrow(curve_keys(width, curves, min(axes, width)), f"curve int, {' long, '.join(KEYS)} long, id long, vector {kind}")
                    .repartitionByRange("curve", *KEYS, "id").sortWithinPartitions("curve", *KEYS, "id").drop(*KEYS)
                    .withColumn("row", F.monotonically_increasing_id()), "curves")
    part = F.shiftright("row", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = (placed.join(before, part == F.col("part"))
              .select("curve", "id", "vector", (F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) - F.col("curve") * n).alias("place")))
    blocks = -(-n // BLOCK_ROWS)
    block = lambda place: F.floor(place / BLOCK_ROWS)
    index = placed.select((F.col("curve") * blocks + block(F.col("place"))).alias("block"), F.lit(False).alias("is_query"), "id", "vector", "place")
    asked = placed.join(vectors.where(is_query).select("id").distinct(), "id", "left_semi").select(
        F.explode(F.sequence(F.greatest(F.lit(0), block(F.col("place") - reach)), F.least(F.lit(max(0, blocks - 1)), block(F.col("place") + reach)))).alias("b"),
        "curve", "id", "vector", "place")
    asked = asked.select((F.col("curve") * blocks + F.col("b")).alias("block"), F.lit(True).alias("is_query"), "id", "vector", "place")
    return ranked(search_blocks(index.union(asked), window_search(k, reach), width, "double"), k)


def embedding_neighbours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five nearest others found by cosine."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_by_curves(rows, F.col("id") % 50 == 0)
