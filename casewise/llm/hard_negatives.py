"""Hard negatives: rows of another label that score nearly as high as an anchor's nearest rows of its own label.

Sign codes bound every score from both sides, so only rows whose bounds reach
into the wanted range are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.sign_codes import encode, sieve
from casewise.llm.storage import stored
from casewise.llm.vector_blocks import Search, ranked, search_blocks, usable

BLOCK_VALUES = 1 << 22


def within_labels(k: int, same: bool, least: int = 0, most: int = 0) -> Search:
    """Find each query's k best rows of its own label, or of others within ``least`` to ``most`` percent of its ``targets``."""
    def search(candidates: dict[str, np.ndarray], queries: dict[str, np.ndarray]):
        if "codes" not in candidates:
            order = np.argsort(candidates["label"], kind="stable")
            for name in ("id", "label", "vector"):
                candidates[name] = candidates[name][order]
            candidates["codes"] = encode(candidates["vector"].astype(float))
        ids, labels, vectors = candidates["id"], candidates["label"], candidates["vector"]
        pairs, scores = [], []
        for q, (label, vector) in enumerate(zip(queries["label"], queries["vector"])):
            first, last = np.searchsorted(labels, label), np.searchsorted(labels, label, side="right")
            if same:
                rows = np.arange(first, last)
                rows, low, high = rows[ids[rows] != queries["id"][q]], np.array([-np.inf]), np.array([np.inf])
            else:
                rows = np.append(np.arange(first), np.arange(last, len(ids)))
                low, high = (np.asarray(queries["targets"][q], dtype=float) * share / 100 for share in (least, most))
            rows = sieve(*candidates["codes"], rows, vector.astype(float), low, high, k)
            score = vectors[rows] @ vector
            best = np.lexsort((ids[rows], -score))
            chosen = [best[(score[best] >= a) & (score[best] <= b)][:k] for a, b in zip(low - 1e-6, high + 1e-6)]
            chosen = np.unique(np.concatenate(chosen))
            pairs.append(rows[chosen])
            scores.append(score[chosen])
        return np.repeat(np.arange(len(pairs)), [len(p) for p in pairs]), np.concatenate(pairs), np.concatenate(scores)
    return search


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For every anchor and each of its positives, the best rows of another label that score a bit lower.

    ``vectors`` has ``id`` (long), ``vector`` (array of long) and ``label``
    (long).  An anchor's positives are the rows of its label with the largest
    inner products.  Negatives score ``least`` to ``most`` percent of the
    positive's score.  Equal scores go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null in one of the
    three columns, or in the vector, take no part; of rows that repeat an id,
    only the largest vector does.  A shorter vector counts as followed by zeros.
    Every anchor visits every block of rows, so the work grows with the number
    of anchors times that of rows.
    """
    rows = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    rows = (rows.groupBy("id").agg(F.max(F.struct("vector", "label")).alias("row"))
            .select("id", "row.vector", F.col("row.label").cast("long").alias("label")).withColumn("anchor", is_anchor))
    rows = stored(rows, "labelled_vectors")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 1
    blocks = max(-(-size["n"] * width // BLOCK_VALUES), min(rows.sparkSession.sparkContext.defaultParallelism, -(-size["n"] // 2048)), 1)
    none = F.lit(None).cast("array<long>")
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "id", "vector", "label", none.alias("targets"))
    anchors = rows.where("anchor").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "id", "vector", "label")
    found = search_blocks(dealt.union(anchors.withColumn("targets", none)), within_labels(positives, same=True), width, "long")
    nearest = stored(ranked(found, positives).select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
                                                     F.col("score").alias("positive_score")), "positives")
    targets = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("targets"))
    wanted = anchors.join(targets, "id").select(dealt.columns)
    near = search_blocks(dealt.union(wanted), within_labels(negatives, False, least, most), width, "long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    share = F.col("negative_score") * 100
    return (near.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(nearest, "anchor_id").where((share >= F.col("positive_score") * least) & (share <= F.col("positive_score") * most))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives_report(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding (``vec_id``, ``embedding``, ``label``), in steps of 1/256 per component."""
    rows = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"), "label")
    return hard_negatives(rows, F.col("id") % 50 == 0)
