"""Find every window of W consecutive units (bytes or words) that occurs more than once in a corpus.

Listing all windows would need many times the corpus.  Instead each window is
filed under its *anchor*, the K-unit string inside it with the smallest hash.
Equal windows have equal anchors, and neighbouring windows mostly share one,
so a run of windows with one anchor becomes a single small row.  A run whose
anchor is seen once has no repeated window.  The contents of all others go to
a matcher, which decides window by window.  It gets each distinct content once,
or twice if several runs have it: two copies show as much as a thousand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.arrays import (BYTE_CODES, flat_bytes, parts, prefix_sums, slice_hash, word_bounds)
from casewise.llm.storage import stored

PART = 1 << 20
GROUP_BYTES = 1 << 21
RUN = "id long, digest long, start int, count int, key long, body long"
RUNS = "array<struct<first:int,last:int>>"
LOW = np.uint64(PART * 4 - 1)

#: (repeated contents as flat units, offset of each, W) -> bool per unit: a window starts here that also starts elsewhere
Matcher = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def units_of(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text as they are compared: its bytes, or a 64-bit hash of each word."""
    if not words:
        return data, offsets
    starts, stops, first = word_bounds(data, offsets)
    return slice_hash(prefix_sums(BYTE_CODES[data]), starts, stops), first


def read_units(batch: pa.RecordBatch, words: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The units of neighbouring rows at a time, from a column ``text`` or ``units``, with each row's offset."""
    given = "units" in batch.schema.names
    data, offsets = flat_bytes(batch["units" if given else "text"])
    for i, j in parts(offsets, PART):
        part, first = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        if not given:
            part, first = units_of(part, first, words)
        elif words:
            part, first = np.frombuffer(part.tobytes(), dtype=np.uint64), first // 8
        yield i, j, part, first


def anchored_runs(codes: np.ndarray, offsets: np.ndarray, window: int, anchor: int):
    """Runs of neighbouring windows with one anchor: first window, end, anchor hash, content hash."""
    n = len(codes)
    if n < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = prefix_sums(codes)
    at = np.arange(n - anchor + 1)
    grams = slice_hash(sums, at, at + anchor)
    least, size, span = (grams & ~LOW) | at.astype(np.uint64), 1, window - anchor + 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    valid = np.ones(len(least) + 1, dtype=bool)
    valid[-1] = False
    for begin, end in zip(offsets[:-1], offsets[1:]):
        valid[max(begin, end - window + 1):end] = False
    chosen = (least & LOW).astype(np.int64)
    new = np.ones(len(least), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | ~valid[:-2]
    first = np.flatnonzero(new & valid[:-1])
    stop = np.flatnonzero(np.append(new, True) | ~valid)
    end = stop[np.searchsorted(stop, first, side="right")]
    return first, end, grams[chosen[first]], slice_hash(sums, first, end + window - 1)


def list_runs(window: int, anchor: int, words: bool):
    """Arrow mapper from documents to one row per run."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, units, first in read_units(batch, words):
                codes = units if words else BYTE_CODES[units]
                for begin in range(0, max(1, len(codes) - window + 1), PART if j == i + 1 else len(codes) + 1):
                    piece = codes[begin:begin + PART + window - 1] if j == i + 1 else codes
                    bounds = first if j > i + 1 else np.array([0, len(piece)])
                    start, end, key, body = anchored_runs(piece, bounds, window, anchor)
                    doc = np.searchsorted(bounds, start, side="right") - 1
                    row = pa.array(i + doc)
                    yield pa.record_batch({
                        "id": batch["id"].take(row), "digest": batch["digest"].take(row),
                        "start": pa.array((start + begin - bounds[doc]).astype(np.int32)),
                        "count": pa.array((end - start).astype(np.int32)),
                        "key": pa.array(key.view(np.int64)), "body": pa.array(body.view(np.int64))})
    return work


def cut_contents(window: int, words: bool):
    """Arrow mapper from documents with their wanted runs to the units of each run."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, units, first in read_units(batch, words):
                rows = batch["wanted"].slice(i, j - i)
                inner = rows.flatten()
                start, count = (inner.field(k).to_numpy() for k in ("start", "count"))
                begin = start + np.repeat(first[:-1], rows.value_lengths().to_numpy())
                yield pa.record_batch({
                    "key": inner.field("key"), "body": inner.field("body"), "copies": inner.field("copies"),
                    "units": pa.array([units[b:b + n + window - 1].tobytes() for b, n in zip(begin, count)], pa.binary())})
    return work


def match_groups(window: int, words: bool, matcher: Matcher):
    """Arrow mapper over contents sorted by key and body: the repeated windows of each different content."""
    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        second = np.flatnonzero(table["copies"].to_numpy() > 1)
        data, offsets = flat_bytes(table["units"].take(pa.array(np.append(np.arange(len(table)), second))))
        if words:
            data, offsets = np.frombuffer(data.tobytes(), dtype=np.uint64), offsets // 8
        again = matcher(data, offsets, window)[:offsets[len(table)]]
        edge = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
        begin, end = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
        owner = np.searchsorted(offsets, begin, side="right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array((x - offsets[owner]).astype(np.int32)) for x in (begin, end)], ["first", "last"])
        runs = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(table) + 1)).astype(np.int32), runs)
        return pa.record_batch({"key": table["key"].combine_chunks(), "body": table["body"].combine_chunks(), "runs": runs})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            keys, bodies = batch["key"].to_numpy(), batch["body"].to_numpy()
            new = np.append((keys[0], bodies[0]) != last, (keys[1:] != keys[:-1]) | (bodies[1:] != bodies[:-1]))
            last = keys[-1], bodies[-1]
            batch, keys = batch.filter(pa.array(new)), keys[new]
            if not len(batch):
                continue
            lengths = flat_bytes(batch["units"])[1]
            cuts = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
            if held and held[-1]["key"][-1].as_py() != keys[0] and size >= GROUP_BYTES:
                yield settle(held)
                held, size = [], 0
            at = 0
            for cut in cuts:
                if size + lengths[cut] - lengths[at] >= GROUP_BYTES and cut < len(keys):
                    yield settle([*held, batch.slice(at, cut - at)])
                    held, size, at = [], 0, cut
            if at < len(keys):
                held.append(batch.slice(at))
                size += int(lengths[-1] - lengths[at])
        if held:
            yield settle(held)
    return work


def repeated_windows(docs: DataFrame, window: int, words: bool, matcher: Matcher, most: int = 5000,
                     anchors: tuple[int, ...] | None = None) -> DataFrame:
    """Per document with a repeated window: ``id``, ``digest`` and ``runs``, ranges of window starts.

    ``docs`` has ``id``, ``digest`` (a hash of the text, which tells apart
    rows that repeat an id) and ``text``, or its ``units``.

    A common phrase can be the anchor of any number of different contents.
    Where there are more than ``most``, these contents are searched in the
    same way as a corpus of their own, with the next longer of ``anchors``.
    The last anchor is the window itself, which leaves nothing to compare, so
    no group has to fit into one task.
    """
    anchor, *longer = anchors or (window // 5 + 1, window - window // 12, window)
    runs = stored(docs.mapInArrow(list_runs(window, anchor, words), RUN), "runs")
    shared = stored(runs.groupBy("key").count().where("count > 1").select("key"), "anchors")
    runs = stored(runs.join(shared, "key"), "shared-runs")
    contents = runs.groupBy("key", "body").agg(
        F.min(F.struct("id", "digest", "start", "count")).alias("at"), F.count("*").cast("int").alias("copies"))
    wanted = contents.groupBy(F.col("at.id").alias("i"), F.col("at.digest").alias("d")).agg(
        F.collect_list(F.struct("key", "body", "copies", "at.start", "at.count")).alias("wanted"))
    contents = stored(docs.join(wanted, F.expr("id <=> i and digest = d")).drop("id", "digest", "i", "d")
                      .mapInArrow(cut_contents(window, words), "key long, body long, copies int, units binary"), "contents")
    crowded = stored(contents.select("key", "body").distinct().groupBy("key").count().where(F.col("count") > most).select("key"), "crowded-anchors")
    matched = [contents.join(crowded, "key", "left_anti").select("key", "body", "copies", "units")
               .repartition("key").sortWithinPartitions("key", "body")
               .mapInArrow(match_groups(window, words, matcher), f"key long, body long, runs {RUNS}").where("size(runs) > 0")]
    if not crowded.isEmpty():
        # The second copy of a content has a digest of its own, so that what is found in it joins no run below.
        rest = contents.join(crowded, "key", "left_semi").select(
            F.col("key").alias("id"), F.explode(F.expr("if(copies > 1, array(body, ~body), array(body))")).alias("digest"), "units")
        matched.append(repeated_windows(rest, window, words, matcher, most, tuple(longer)).toDF("key", "body", "runs"))
    matched = stored(reduce(DataFrame.union, matched), "matched")
    found = runs.join(matched, ["key", "body"]).select("id", "digest", F.expr(
        "transform(runs, r -> struct(start + r.first as first, start + r.last as last))").alias("runs"))
    return found.groupBy("id", "digest").agg(F.flatten(F.collect_list("runs")).alias("runs"))
