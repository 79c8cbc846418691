"""Case counts that stay right while notes, diagnosis changes and reschedules all arrive as streams.

What is known of a note or an encounter is a fact that only its newest change
can alter, so facts can be put together in any order and any number of times.
A batch finds the notes it touches, takes away the cases they made before and
adds those they make now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewise.operators.counts import CELL, finish_cells, with_cell
from casewise.session import work_dir
from casewise.sources.schemas import DIAGNOSIS_CHANGES, DOCTOR_NOTES, SCHEDULE_CHANGES
from casewise.sources.tables import read_table, table_path
from casewise.streaming.common import read_stream, run_available
from casewise.streaming.store import KeyedTable

CHANGE = "struct<seq:bigint,diagnosis:string>"
NOTES = f"note_id long, screening_id long, own struct<screening_id:bigint,diagnosis:string>, inserted struct<seq:bigint,screening_id:bigint>, last {CHANGE}"
TIMES = "screening_id long, moved struct<seq:bigint,new_time:timestamp_ntz>"
SPELLINGS = "clinic_id long, year int, month_num int, key string, disease string, cases long"


def note_facts(rows: DataFrame) -> DataFrame:
    """One row per note from any number of partial ones: its own row, its first 'insert' and its last change."""
    facts = rows.where("note_id is not null").groupBy("note_id").agg(F.max("own").alias("own"), F.min("inserted").alias("inserted"), F.max("last").alias("last"))
    return facts.withColumn("screening_id", F.when(F.col("own").isNotNull(), F.col("own.screening_id")).otherwise(F.col("inserted.screening_id")))


def time_facts(rows: DataFrame) -> DataFrame:
    """Each encounter's last reschedule."""
    return rows.where("moved is not null").groupBy("screening_id").agg(F.max("moved").alias("moved"))


def events(notes: DataFrame, diagnoses: DataFrame, schedules: DataFrame) -> DataFrame:
    """Rows of the three sources as partial facts, in one stream."""
    note = notes.select(F.col("id").alias("note_id"), F.struct("screening_id", "diagnosis").alias("own"))
    change = diagnoses.select("note_id", F.struct("seq", F.col("new_diagnosis").alias("diagnosis")).alias("last"),
                              F.when(F.col("op") == "insert", F.struct("seq", "screening_id")).alias("inserted"))
    move = schedules.select("screening_id", F.struct("seq", "new_time").alias("moved"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [note, change, move])


def cases_of(notes: DataFrame, times: DataFrame, encounters: DataFrame) -> DataFrame:
    """Cases per cell and spelling that these notes make at these times."""
    diagnosis = F.when(F.col("last").isNotNull(), F.col("last.diagnosis")).otherwise(F.col("own.diagnosis"))
    time = F.when(F.col("moved").isNotNull(), F.col("moved.new_time")).otherwise(F.col("schedule_time"))
    placed = (notes.where("own is not null or inserted is not null").select("screening_id", diagnosis.alias("diagnosis")).where("diagnosis is not null")
              .join(encounters, "screening_id").join(times, "screening_id", "left").withColumn("schedule_time", time).where("schedule_time is not null"))
    return with_cell(placed).groupBy(*CELL, "disease").agg(F.count("*").alias("cases"))


class LiveCounts:
    """Counts per cell and spelling, and the facts behind them, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, encounters: DataFrame, merge_every: int = 8):
        table = lambda name, columns, keys: KeyedTable(spark, f"{root}/{name}", StructType.fromDDL(columns), keys, merge_every)
        self.notes = table("notes", NOTES, ["note_id"])
        self.times = table("times", TIMES, ["screening_id"])
        self.spellings = table("spellings", SPELLINGS, [*CELL, "disease"])
        self.encounters = encounters.select(F.col("id").alias("screening_id"), "clinic_id", "schedule_time")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring all three tables up to date; a repeated batch starts from the tables before it."""
        old_notes, old_times = self.notes.rows(batch_id), self.times.rows(batch_id)
        fresh_times = time_facts(batch)
        times = self.times.write(time_facts(fresh_times.unionByName(old_times.join(fresh_times, "screening_id", "left_semi"))), batch_id)
        named = batch.where("note_id is not null").select("note_id", F.lit(True).alias("named")).distinct()
        moved = times.select("screening_id", F.lit(True).alias("moved_now"))
        before = (old_notes.join(named, "note_id", "left").join(moved, "screening_id", "left")
                  .where("named or moved_now").select(*old_notes.columns))
        notes = self.notes.write(note_facts(before.select("note_id", "own", "inserted", "last").unionByName(
            batch.select("note_id", "own", "inserted", "last"))), batch_id)
        gone = cases_of(before, old_times, self.encounters).withColumn("cases", -F.col("cases"))
        come = cases_of(notes, self.times.rows(batch_id + 1), self.encounters)
        change = gone.unionByName(come).groupBy(*CELL, "disease").agg(F.sum("cases").alias("change")).where("change <> 0")
        current = self.spellings.rows(batch_id)
        self.spellings.write(change.join(current, [*CELL, "disease"], "left")
                             .withColumn("cases", F.coalesce("cases", F.lit(0)) + F.col("change")), batch_id)

    def counts(self) -> DataFrame:
        """The count table: cells with cases, under the smallest spelling that still has any."""
        cells = self.spellings.rows().where("cases > 0").groupBy(*CELL).agg(F.min("disease").alias("disease"), F.sum("cases").alias("cases"))
        return finish_cells(cells).select("clinic_id", "year", "month", "month_num", "weather", "disease", "cases")


def live_case_counts(spark: SparkSession, data_dir: str, inbox: str | None = None, root: str | None = None,
                     max_files_per_trigger: int | None = None, merge_every: int = 8) -> DataFrame:
    """Monthly case counts after all that has arrived of notes, diagnosis changes and reschedules.

    ``inbox`` has a folder or file for each of the three tables, named like the
    table; the encounters' starting state comes from ``data_dir``.  With the
    same ``root`` a later run goes on where the last one stopped.  No row is too
    late, and repeated rows change nothing.  A batch reads the facts of all notes once.
    """
    root, inbox = root or work_dir(spark, "live_case_counts"), inbox or data_dir
    arriving = [read_stream(spark, table_path(inbox, name), schema, max_files_per_trigger) for name, schema in (
        ("doctor_notes", DOCTOR_NOTES), ("diagnosis_changes", DIAGNOSIS_CHANGES), ("schedule_changes", SCHEDULE_CHANGES))]
    live = LiveCounts(spark, root, read_table(spark, data_dir, "screening_data"), merge_every)
    run_available(events(*arriving).writeStream.foreachBatch(live.apply), f"{root}/checkpoint")
    return live.counts()
