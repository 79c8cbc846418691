"""Compare streams of query vectors with blocks of candidate vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score {}"

#: (rows of candidates, rows of queries) -> query row, candidate row and score of the best pairs
Search = Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are followed by zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width), dtype=values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def columns(batches: list[pa.RecordBatch], width: int) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return {name: matrix(table[name].combine_chunks(), width) if name == "vector" else table[name].to_numpy()
            for name in table.column_names}


def best_per_query(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's best pairs with k different ids, equal scores by smaller id."""
    order = np.lexsort((-score, ids, query))
    again = (query[order][1:] == query[order][:-1]) & (ids[order][1:] == ids[order][:-1])
    order = order[np.append(True, ~again)] if len(order) else order
    order = order[np.lexsort((ids[order], -score[order], query[order]))]
    query = query[order]
    first = np.maximum.accumulate(np.where(np.append(True, query[1:] != query[:-1]), np.arange(len(query)), 0)) if len(query) else query
    return order[np.arange(len(query)) - first < k]


def search_blocks(rows: DataFrame, search: Search, width: int, kind: str) -> DataFrame:
    """Pairs that ``search`` finds between the candidates and the queries of every block.

    ``rows`` has ``block``, ``is_query``, ``id``, ``vector`` and whatever else
    ``search`` needs.  A task holds the candidates of one block, which the
    caller keeps small, and takes the queries as they arrive.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, candidates = None, [], None
        for batch in batches:
            blocks, is_query = batch["block"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(blocks))):
                part = batch.slice(a, b - a)
                if blocks[a] != block:
                    block, waiting, candidates = blocks[a], [], None
                if not is_query[a]:
                    waiting.append(part)
                elif waiting:
                    candidates = columns(waiting, width) if candidates is None else candidates
                    for at in range(0, len(part), 256):
                        queries = columns([part.slice(at, 256)], width)
                        query, found, score = search(candidates, queries)
                        yield pa.record_batch({"query_id": pa.array(queries["id"][query]), "vec_id": pa.array(candidates["id"][found]),
                                               "score": pa.array(score)})
    return (rows.repartition("block").sortWithinPartitions("block", "is_query").mapInArrow(work, FOUND.format(kind)))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best different vectors with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
