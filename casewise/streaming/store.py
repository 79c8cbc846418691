"""Tables that micro-batches keep up to date: each writes the rows it changed, and now and then one writes all."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


@dataclass(frozen=True)
class KeyedTable:
    """The current row of every key, under ``path``.

    Every write goes to a folder of its own and counts once Spark has marked it
    complete.  A batch that is repeated after a failure reads the table as it
    was before it, so it writes the same rows again.  After ``merge_every``
    batches all current rows are written together, so a read takes that many folders at most,
    however many batches there were.  A merge that was cut short is ignored and made up for
    by a later batch.  Folders that no read needs any more are left to the caller (``superseded``).
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    merge_every: int = 8

    def _complete(self) -> dict[tuple[str, int], str]:
        """Folder of each kind ('part' or 'full') and batch; of repeated ones the last."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/kind=*/batch=*/attempt=*/_SUCCESS")
        marks = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = sorted(mark.getPath().getParent().toString() for mark in marks)
        names = [re.search(r"kind=(\w+)/batch=(\d+)/", folder) for folder in folders]
        return {(name[1], int(name[2])): folder for name, folder in zip(names, folders)}

    def _needed(self, before: int | None) -> list[str]:
        found = {k: v for k, v in self._complete().items() if before is None or k[1] < before}
        full = max((batch for kind, batch in found if kind == "full"), default=-1)
        return [folder for (kind, batch), folder in found.items() if batch > full or (kind == "full" and batch == full)]

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)

    def rows(self, before: int | None = None) -> DataFrame:
        """The current row of every key, or the one it had before batch ``before``."""
        folders = self._needed(before)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        newest = F.row_number().over(Window.partitionBy(*self.keys).orderBy(F.desc("batch")))
        rows = self._read(folders)
        return (rows.withColumn("_age", newest).where("_age = 1") if len(folders) > 1 else rows).select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write the new rows of the keys that ``batch`` changed, one each, and return them as written."""
        folder = self._write(rows, "part", batch)
        if len(self._needed(batch + 1)) > self.merge_every:
            self._write(self.rows(batch + 1), "full", batch)
        return self._read([folder]).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, kind: str, batch: int) -> str:
        folder = f"{self.path}/kind={kind}/batch={batch}/attempt={uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        return folder

    def superseded(self) -> list[str]:
        """Folders older than the last merge but one, which not even a repeated batch reads."""
        found = self._complete()
        merges = sorted(batch for kind, batch in found if kind == "full")
        return [folder for (_, batch), folder in found.items() if len(merges) > 1 and batch < merges[-2]]
