"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewise.session import work_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a table under the session's checkpoint folder and read it back.

    The result has no lineage: a lost executor costs only the tasks it ran,
    and several later steps read the table without computing it again.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
