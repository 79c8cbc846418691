"""Near-duplicate documents by SimHash fingerprints, found through shared blocks of bits.

A fingerprint is cut into D+2 blocks.  Two fingerprints that differ in at most
D bits then agree in at least two whole blocks, so comparing only fingerprints
that share a pair of blocks loses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.llm.storage import stored

SEED = 42
TILE = 2048


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's shingles of ``words`` words: a bit is set if it is set in over half of their hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(texts: F.Column, words: int) -> F.Column:
    """Column of fingerprints as signed 64-bit integers; a null text has fingerprint zero."""
    def work(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint((t.as_py() or "").encode(), words) for t in texts], pa.int64())
    return F.arrow_udf(work, "long")(texts)


def block_masks(distance: int) -> list[int]:
    """For every pair of D+2 blocks, the mask of their bits, as a signed 64-bit integer."""
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all values within ``distance`` bits of each other, one per value at most."""
    left, right, rest = [], [], values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found)
                rest = rest[~near]
    return left, right


def link_groups(distance: int):
    """Arrow mapper over fingerprints sorted by group: the links within each group."""
    def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]).any(axis=1), [True]]))
        sizes, left, right = np.diff(cuts), [], []
        pair = cuts[:-1][sizes == 2]
        close = pair[np.bitwise_count(values[pair] ^ values[pair + 1]) <= distance]
        left.append(values[close])
        right.append(values[close + 1])
        for at, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
            for side, new in zip((left, right), spanning_links(values[at:at + size], distance)):
                side.extend(new)
        return pa.record_batch({"a": pa.array(np.concatenate(left)), "b": pa.array(np.concatenate(right))})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, values = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            groups = np.concatenate([groups, np.stack([batch[c].to_numpy() for c in ("mask", "bits", "i", "j")], axis=1)])
            values = np.concatenate([values, batch["fingerprint"].to_numpy()])
            if len(values):
                last = int(np.argmax((groups == groups[-1]).all(axis=1)))
                if last:
                    yield links(groups[:last], values[:last])
                    groups, values = groups[last:], values[last:]
        if len(values):
            yield links(groups, values)
    return work


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    Fingerprints that share two blocks form a group.  A group of more than
    ``TILE`` is dealt into tiles, and each pair of tiles is compared in a
    task of its own.
    """
    masks = F.array(*(F.struct(F.lit(i).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(block_masks(distance))))
    blocks = prints.select("fingerprint", F.explode(masks).alias("block")).select("fingerprint", "block.*")
    large = (blocks.groupBy("mask", "bits").count().where(F.col("count") > TILE)
             .select("mask", "bits", F.ceil(F.col("count") / TILE).alias("tiles")))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
                        lambda t: F.struct(F.least(t, tile).alias("i"), F.greatest(t, tile).alias("j")))
    return (blocks.join(large, ["mask", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1).cast("long")))
            .select("mask", "bits", "fingerprint", F.explode(pairs).alias("pair")).select("mask", "bits", "pair.*", "fingerprint")
            .repartition("mask", "bits", "i", "j").sortWithinPartitions("mask", "bits", "i", "j")
            .mapInArrow(link_groups(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, at ``distance`` or fewer bits.

    Returns ``id_col``, ``fingerprint`` (signed 64-bit integer) and
    ``component_id``, the smallest id of the group, for every row of ``docs``.
    Null and empty texts have fingerprint zero and are linked like any other;
    a text of fewer than ``words`` words is one shingle.  Rows that repeat an
    id each get a row; a null id is never the smallest.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    rooted = stored(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
                    .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "roots")
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(groups, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal digits, and the group of near copies it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
