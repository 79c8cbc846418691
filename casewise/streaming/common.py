"""Shared pieces of the streaming jobs: sources, logs of events, and runs over what is there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch: a folder as is, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into its own partitions of ``path``, replacing a replay.

    ``partition_by`` adds leading partition columns (for pruning later reads);
    the batch id is always the last one, so a replayed batch overwrites
    exactly the partitions it wrote before.
    """
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written to ``path`` with their ``batch_id``.

    The schema is declared, so a table whose batches had no rows reads as empty.
    """
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)


def run_available(query_builder, checkpoint: str) -> None:
    """Start a streaming query that processes all available input and stop when done."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
