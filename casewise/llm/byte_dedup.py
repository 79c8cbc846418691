"""Remove long byte strings that occur more than once, in one document or across the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.arrays import flat_bytes, joined_runs
from casewise.llm.suffix_sort import repeated_strings
from casewise.llm.windows import RUNS, repeated_windows


def cut_bytes(length: int):
    """Arrow function of (text, runs): what is left of a text's bytes, and the removed spans."""
    def work(texts: pa.Array, runs: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        kept, spans = [], []
        for i, own in enumerate(runs):
            text = data[offsets[i]:offsets[i + 1]]
            if not own.is_valid or not len(own):
                kept.append(text.tobytes())
                spans.append([])
                continue
            inner = own.values
            begin, end = joined_runs(inner.field("first").to_numpy().astype(np.int64),
                                     inner.field("last").to_numpy().astype(np.int64) + length - 1)
            keep = np.ones(len(text), dtype=bool)
            for b, e in zip(begin, end):
                keep[b:e] = False
            kept.append(text[keep].tobytes())
            spans.append([{"first": b, "last": e} for b, e in zip(begin.tolist(), end.tolist())])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
            ["kept", "spans"])
    return work


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are compared as UTF-8 bytes; a match may begin or end inside a
    character, so what is left is binary.  Strings are judged on the input:
    all occurrences go, the first one too.

    Returns ``id_col``, ``n_bytes``, ``kept`` (binary) and ``spans`` (removed
    byte ranges, end exclusive), one row per row of ``docs``.  A null text
    counts as empty; texts shorter than ``length`` stay whole; rows that
    repeat a text are copies of each other, whatever their ids; other columns
    of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    found = repeated_windows(texts, length, False, repeated_strings)
    found = found.withColumnsRenamed({"id": "i", "digest": "d"})
    cut = F.arrow_udf(cut_bytes(length), f"struct<kept:binary,spans:{RUNS}>")
    return (texts.join(found, F.expr("id <=> i and digest = d"), "left")
            .select(F.col("id").alias(id_col), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    cut("text", "runs").alias("cut"))
            .select(id_col, "n_bytes", "cut.kept", "cut.spans"))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of 400-byte strings found elsewhere, and a digest of the rest."""
    cut = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
