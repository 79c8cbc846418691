"""Remove passages of many words that occur more than once, by relative Lempel-Ziv parsing.

A block of reference text is indexed by the order of its suffixes.  Every text
is then read from left to right as a sequence of factors, each the longest
copy of what comes next from another place of the block.  A repeated passage
of W words either lies inside one factor, or crosses the border between two:
wherever a factor begins inside the passage, it reaches the passage's end at
least.  So factors of W words or more are repeated, and only passages across
a border between two factors have to be looked up one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.arrays import flat_bytes, gather, joined_runs, prefix_sums, slice_hash, word_bounds
from casewise.llm.windows import RUNS, repeated_windows


def sorted_suffixes(block: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the suffixes of all texts begin, ordered word by word; each ends with its text, and its end sorts first."""
    at, ends = np.arange(len(block)), np.repeat(offsets[1:], np.diff(offsets))
    rank, known = np.unique(block, return_inverse=True)[1] + 1, 1
    while known < np.diff(offsets).max() and rank.max() < len(block):
        after = np.where(at + known < ends, rank[np.minimum(at + known, len(block) - 1)], 0)
        rank = np.unique(rank * (len(block) + 1) + after, return_inverse=True)[1] + 1
        known *= 2
    return np.argsort(rank, kind="stable")


def copy_finder(block: np.ndarray, offsets: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Index the block; the result gives, for places in it, how many words from there on also stand elsewhere."""
    order, sums = sorted_suffixes(block, offsets), prefix_sums(block)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(block))
    place = np.empty(len(block), dtype=np.int64)
    place[order] = np.arange(len(block))
    steps = [1 << k for k in reversed(range(int(left.max()).bit_length()))]

    def longest(at: np.ndarray) -> np.ndarray:
        best = np.zeros(len(at), dtype=np.int64)
        for side in (-1, 1):
            beside = place[at] + side
            other = order[np.clip(beside, 0, len(block) - 1)]
            room = np.where((beside >= 0) & (beside < len(block)), np.minimum(left[at], left[other]), 0)
            length = np.zeros(len(at), dtype=np.int64)
            for step in steps:
                longer = np.minimum(length + step, room)
                length = np.where(slice_hash(sums, at, at + longer) == slice_hash(sums, other, other + longer), longer, length)
            best = np.maximum(best, length)
        return best
    return longest


def repeated_factors(block: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Parse all texts of the block against it; mark where ``window`` words begin that also begin elsewhere."""
    marks = np.zeros(len(block), dtype=bool)
    if not len(block):
        return marks
    places, longest = np.arange(len(block)), copy_finder(block, offsets)
    at, stop = (x[np.diff(offsets) > 0] for x in (offsets[:-1], offsets[1:]))
    before, crossing = at, []
    while len(at):
        end = at + longest(at)
        marks[gather(places, at, np.maximum(0, end - window + 1 - at))[0]] = True
        first = np.maximum(before, at - window) + 1
        crossing.append(gather(places, first, np.maximum(0, np.minimum(at, end - window + 1) - first))[0])
        before, at = at, np.maximum(end, at + 1)
        unread = at < stop
        before, at, stop = before[unread], at[unread], stop[unread]
    crossing = np.concatenate(crossing)
    marks[crossing[longest(crossing) >= window]] = True
    return marks


def cut_words(length: int):
    """Arrow function of (text, runs): a text without its removed words, its word count and the removed spans."""
    def work(texts: pa.Array, runs: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        starts, stops, first = word_bounds(data, offsets)
        kept, spans = [], []
        for i, own in enumerate(runs):
            keep = np.ones(first[i + 1] - first[i], dtype=bool)
            removed = []
            if own.is_valid and len(own):
                inner = own.values
                for b, e in zip(*joined_runs(inner.field("first").to_numpy().astype(np.int64),
                                             inner.field("last").to_numpy().astype(np.int64) + length - 1)):
                    keep[b:e] = False
                    removed.append({"first": int(b), "last": int(e)})
            word = np.flatnonzero(keep) + first[i]
            spaced, _ = gather(data, starts[word], np.minimum(stops[word] - starts[word] + 1, len(data) - starts[word]))
            ends = np.cumsum(stops[word] - starts[word] + 1) - 1
            spaced = np.append(spaced, np.uint8(32))[:ends[-1]] if len(word) else spaced
            spaced[ends[:-1]] = 32
            kept.append(spaced.tobytes())
            spans.append(removed)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(first)),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))], ["kept", "n_words", "spans"])
    return work


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also start anywhere else.

    Words are runs of characters other than space and tab to carriage return,
    compared unchanged.  Passages are judged on the input: all occurrences
    go, the first one too.

    Returns the columns of ``docs`` followed by ``n_words``, ``kept`` (the
    words left, joined by one space) and ``spans`` (removed word ranges, end
    exclusive); columns of ``docs`` with these names are replaced.  A null
    text has no words; texts shorter than ``length`` words lose none; rows
    that repeat a text are copies of each other, whatever their ids.
    """
    own = [c for c in docs.columns if c not in ("n_words", "kept", "spans")]
    rows = docs.select(F.struct(*own).alias("row"), F.xxhash64(text_col).alias("digest"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    found = repeated_windows(texts, length, True, repeated_factors)
    found = found.withColumnsRenamed({"id": "i", "digest": "d"})
    cut = F.arrow_udf(cut_words(length), f"struct<kept:string,n_words:long,spans:{RUNS}>")
    return (rows.join(found, (F.col("row")[id_col].eqNullSafe(F.col("i"))) & (F.col("digest") == F.col("d")), "left")
            .select("row", cut(F.col("row")[text_col], "runs").alias("cut"))
            .select("row.*", "cut.n_words", "cut.kept", "cut.spans"))


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in 35-word passages found elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
