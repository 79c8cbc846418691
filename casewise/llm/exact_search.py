"""Exact search for the largest inner products, by branch and bound over blocks of dimensions.

Vectors are stored by dimension, those with the most mass first.  Products are
summed block by block.  What the remaining dimensions can still add is at most
the product of the two vectors' remaining lengths, so candidates that cannot
reach the k-th best score any more are dropped before the next block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import stored
from casewise.llm.vector_blocks import Search, best_per_query, search_blocks, ranked, usable

BLOCK_ROWS = 8192
BLOCK_WIDTH = 16


def remaining(values: np.ndarray) -> np.ndarray:
    """For each vector, its length without the first 0, 1, 2, ... blocks of dimensions."""
    squares = np.add.reduceat(values * values, np.arange(0, values.shape[1], BLOCK_WIDTH), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(values), 1)), axis=1))


def branch_and_bound(k: int) -> Search:
    def search(candidates: dict[str, np.ndarray], queries: dict[str, np.ndarray]):
        if "by_dimension" not in candidates:
            order = np.argsort(-np.square(candidates["vector"].astype(float)).sum(axis=0), kind="stable")
            values = candidates["vector"][:, order].astype(float)
            most = np.unique(candidates["id"], return_counts=True)[1].max()
            # So many rows have k different ids at least.
            candidates |= {"order": order, "by_dimension": np.ascontiguousarray(values.T), "rest": remaining(values), "enough": (k - 1) * most + 1}
        by_dimension, rest, enough = candidates["by_dimension"], candidates["rest"], candidates["enough"]
        wanted = queries["vector"][:, candidates["order"]].astype(float)
        wanted_rest = remaining(wanted)
        sums = wanted[:, :BLOCK_WIDTH] @ by_dimension[:BLOCK_WIDTH]
        pairs = []
        for q, total in enumerate(sums):
            alive = np.flatnonzero(candidates["id"] != queries["id"][q])
            total = total[alive]
            slack = 0.5 + 1e-9 * wanted_rest[q, 0] * rest[:, 0].max()
            for block in range(1, rest.shape[1]):
                if len(alive) <= enough:
                    break
                leaders = alive[np.argpartition(-total, enough - 1)[:enough]]
                least = (wanted[q] @ by_dimension[:, leaders]).min()
                keep = total + wanted_rest[q, block] * rest[alive, block] >= least - slack
                alive, total = alive[keep], total[keep]
                dims = slice(block * BLOCK_WIDTH, (block + 1) * BLOCK_WIDTH)
                if block < rest.shape[1] - 1:
                    total = total + wanted[q, dims] @ by_dimension[dims, alive]
            pairs.append(alive)
        query = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        found = np.concatenate(pairs)
        score = (queries["vector"][query] * candidates["vector"][found]).sum(axis=1)
        best = best_per_query(query, candidates["id"][found], score, k)
        return query[best], found[best], score[best]
    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k largest inner products with any other vector: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``id`` (long) and ``vector`` (array of long).  Candidates
    are dealt into blocks by hash and every query visits every block.  Equal
    scores go to the smaller id; a query with fewer than k others gets all;
    rows with the query's own id are left out; rows that repeat an id count
    once, with their largest product.  Rows with a null id, or a vector that
    is null, empty or has a null component, take no part.  A shorter vector
    counts as followed by zeros.
    Scores are 64-bit integers; products beyond them wrap around.
    """
    valid = F.col("id").isNotNull() & usable(F.col("vector"))
    vectors, queries = (x.where(valid).select("id", "vector") for x in (vectors, queries))
    vectors = stored(vectors.distinct(), "vectors")
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    blocks = max(1, -(-size["n"] // BLOCK_ROWS))
    dealt = vectors.select(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "id", "vector")
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "id", "vector")
    return ranked(search_blocks(dealt.union(sent), branch_and_bound(k), width, "long"), k)


def embedding_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest product, in steps of 1/256 per component."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    scaled = rows.select(F.col("vec_id").alias("id"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return largest_products(scaled, scaled.where("id % 50 = 0"))
