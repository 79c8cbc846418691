"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only lengths matter for the choice of what goes together, and there are no
more of them than tokens in a sequence.  So Spark counts the pieces of each
length, the plan is made on those counts (best-two-fit), and every piece finds
its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.storage import stored
from casewise.llm.tokens import kept_encoder, text_parts, tokenizer_json, with_last

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"


def cut_pieces(definition: str, size: int, last: int):
    """Arrow mapper from (id, text) to pieces of at most ``size`` ids, numbered by length within the partition."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = kept_encoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for i, texts in text_parts(batch["text"]):
                ids, offsets = with_last(*encoder.encode(texts), last)
                total = np.diff(offsets)
                pieces = -(-total // size)
                doc = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = total[doc] - (pieces[doc] - 1 - piece) * size
                start = np.maximum(0, end - size)
                length = end - start
                order = np.argsort(length, kind="stable")
                classes, first, counts = np.unique(length[order], return_index=True, return_counts=True)
                nth = np.empty(len(length), dtype=np.int64)
                nth[order] = np.arange(len(length)) - np.repeat(first - seen[classes], counts)
                seen[classes] += counts
                flat, begin = ids.tobytes(), 4 * (offsets[:-1][doc] + start)
                yield pa.record_batch({
                    "doc_id": batch["id"].take(pa.array(i + doc)), "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start), "length": pa.array(length.astype(np.int32)),
                    "ids": pa.array([flat[b:b + 4 * n] for b, n in zip(begin.tolist(), length.tolist())], pa.binary()),
                    "part": pa.array(np.full(len(doc), part, np.int32)), "nth": pa.array(nth)})
    return work


def fill(counts: np.ndarray, size: int) -> list[int]:
    """Lengths for one sequence: greedily the longest that fits; then two for the smallest if they fit tighter."""
    left = counts.copy()
    chosen: list[int] = []
    gap = size
    while gap and len(fitting := np.flatnonzero(left[:gap + 1])):
        n = int(fitting[-1])
        take = min(int(left[n]), gap // n)
        chosen += [n] * take
        left[n] -= take
        gap -= take * n
    while gap and len(chosen) > 1:
        room = gap + chosen[-1]
        one = np.flatnonzero(left[:room])
        if not len(one):
            break
        fits = np.maximum.accumulate(np.where(left[:room] > 0, np.arange(room), 0))
        two = fits[room - one]
        again = (two == one) & (left[one] < 2)
        two[again] = fits[one[again] - 1]
        both = np.where(two > 0, one + two, 0)
        best = int(both.argmax())
        if both[best] <= chosen[-1]:
            break
        gap = room - int(both[best])
        chosen[-1:] = sorted((int(one[best]), int(two[best])), reverse=True)
        left[one[best]] -= 1
        left[two[best]] -= 1
    return chosen


def plan_sequences(counts: np.ndarray, size: int) -> np.ndarray:
    """Place every piece: rows of (length, first number, first sequence, offset), each for a range of numbers.

    ``counts[n]`` is the number of pieces of length n.  The filling found for
    one sequence is used for as many sequences as the counts allow, so the
    work depends on ``size``, not on the number of pieces.
    """
    left, placed = counts.copy(), np.zeros(size + 1, dtype=np.int64)
    rows, sequence = [], 0
    while left.any():
        chosen = fill(left, size)
        used = np.bincount(chosen, minlength=size + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        offset = 0
        for n in chosen:
            rows.append((n, placed[n], sequence, offset))
            placed[n] += times
            offset += n
        left -= times * used
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, size: int = 1024, last: int = 2, tokenizer_dir: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append the id ``last``, and give each piece a place in a sequence of at most ``size`` ids.

    Only documents longer than ``size`` are cut, from their end, so that the
    first piece may be shorter than ``size``.  Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``.  A null or empty text is the single id
    ``last``; repeated rows are packed each; other columns are not read.
    """
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(cut_pieces(tokenizer_json(tokenizer_dir), size, last), PIECES), "pieces", "zstd")
    sizes = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts, size)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy().astype(np.int64), number.to_numpy()
        at = np.searchsorted(keys, (length << 48) + number, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(plan[at, 2] + number - plan[at, 1]), pa.array(plan[at, 3])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["part", "length"])
            .withColumn("place", F.arrow_udf(place, "struct<sequence_id:long,offset:long>")("length", F.expr("before + nth")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "place.*"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
