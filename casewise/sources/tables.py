"""Reading and writing the clinic tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from casewise.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one clinic table with its declared schema.

    Projections and filters applied later are pushed into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def write_versioned(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``target``.

    Each write goes to its own folder ``v=<millis>_<id>``.  Spark's committer
    writes the ``_SUCCESS`` marker only after every task has committed, and
    readers take the newest version that has the marker, so they see the old
    or the new version, never a mix.  Older versions are left for the
    caller's retention policy.
    """
    version = f"{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"
    path = f"{target.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed version of ``target``, or None."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/v=*/_SUCCESS")
    fs = pattern.getFileSystem(hconf)
    found = fs.globStatus(pattern)
    if not found:
        return None
    done = sorted(str(status.getPath().getParent().toString()) for status in found)
    return done[-1]


def read_versioned(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """Read the newest committed version of a table written by ``write_versioned``."""
    current = latest_version(spark, target)
    if current is None:
        raise FileNotFoundError(f"no committed version under {target}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current)


def read_counts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Scan chosen columns of the count table, exposing ``month_num`` as ``monthnum``.

    Only the chosen columns are read from Parquet.
    """
    counts = read_table(spark, data_dir, "disease_counts")
    chosen = columns or counts.columns
    return counts.select(*[counts[c].alias("monthnum") if c == "month_num" else counts[c] for c in chosen])
