"""Token files: ids in document order, coded by frequency rank in one to four bytes.

A file is a sequence of blocks.  A block holds whole documents and has its own
table of ids, the most frequent first, so frequent ids take one byte.  The
byte length of each rank (two bits) is kept apart from the rank's bytes, four
to a control byte, so a reader gets all lengths by table lookup and all ranks
by array operations.  The container is Parquet, which any store that Spark
writes to can hold; a block can be read without any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.tokens import kept_encoder, text_parts, tokenizer_json, with_last
from casewise.session import work_dir

LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
BLOCK = ("part int, start long, doc_ids array<long>, lengths array<int>, "
         "ranked binary, control binary, data binary")


def code_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids by falling frequency, the control bytes and the rank bytes."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), dtype="<u4")
    place[ranked] = np.arange(len(ranked))
    ranks = place[ids]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.concatenate([more, np.zeros(-len(more) % 4, np.uint8)]).reshape(-1, 4)
    control = padded[:, 0] | padded[:, 1] << 2 | padded[:, 2] << 4 | padded[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return ranked.astype("<u4"), control.astype(np.uint8), data


def decode_ids(ranked: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """Undo ``code_ids``."""
    lengths = LENGTHS[control].ravel()[:n]
    at = np.cumsum(lengths) - lengths
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    ranks = padded[at]
    for byte in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > byte, padded[at + byte] << np.uint32(8 * byte), np.uint32(0))
    return ranked[ranks]


def encode_blocks(definition: str, last: int):
    """Arrow mapper from (id, text) in order to coded blocks of about four million bytes of text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = kept_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i, texts in text_parts(batch["text"]):
                ids, offsets = with_last(*encoder.encode(texts), last)
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "start": pa.array([start]),
                    "doc_ids": pa.array([batch["id"].slice(i, len(texts))], pa.list_(pa.int64())),
                    "lengths": pa.array([np.diff(offsets)], pa.list_(pa.int32()))}
                    | {name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("ranked", "control", "data"), code_ids(ids))})
                start += len(ids)
    return work


def write_token_files(docs: DataFrame, path: str, last: int = 0, tokenizer_dir: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append the id ``last`` to it, and write the ids to ``path`` by rising ``id_col``.

    A null or empty text has only the id ``last``.  Rows that repeat an id
    each have their ids, one after the other; rows with a null id come first.
    """
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode_blocks(tokenizer_json(tokenizer_dir), last), BLOCK)
     .write.option("compression", "none").parquet(path))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            lengths = batch["lengths"][i].values.to_numpy().astype(np.int64)
            coded = [np.frombuffer(batch[c][i].as_buffer(), t) for c, t in (("ranked", "<u4"), ("control", "u1"), ("data", "u1"))]
            ids = decode_ids(*coded, int(lengths.sum())).tobytes()
            ends = np.cumsum(lengths)
            yield pa.record_batch({
                "doc_id": batch["doc_ids"][i].values, "start": pa.array(batch["start"][i].as_py() + ends - lengths),
                "ids": pa.array([ids[4 * b:4 * e] for b, e in zip((ends - lengths).tolist(), ends.tolist())], pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, ready for
    ``numpy.frombuffer``.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n"))
    before = sizes.select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # One row of two numbers per written file, so the blocks need not be shuffled to meet it.
    return (blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
            .mapInArrow(read_blocks, "doc_id long, start long, ids binary"))


def token_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place, length and checksum."""
    path = f"{work_dir(spark, 'token-files')}/ids"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
