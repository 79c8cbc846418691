"""Streaming jobs that keep counts, totals, note times and forecast documents current.

Diagnosis notes can arrive years after the visit, and a late note still
counts in its visit's month, so the count streams use no watermark: their
state is one counter per cell (clinic, month, disease), which grows with
cells rather than with notes, plus the set of note ids already counted so a
redelivered note counts once.  State lives in the checkpoint (RocksDB when
the session selects it), so a restart neither loses nor double counts.

Results are ``KeyedTable`` tables of absolute values, which are merged every few
batches, so reading them does not take longer with every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewise.operators import corrections as cor
from casewise.operators.counts import CELL, encounter_times, finish_cells, with_cell
from casewise.session import work_dir
from casewise.sources import payloads as pl
from casewise.sources.schemas import DIAGNOSIS_CHANGES, DOCTOR_NOTES, FORECAST_PAYLOADS, SCHEDULE_CHANGES
from casewise.sources.tables import read_table, table_path
from casewise.streaming.common import read_batches, read_stream, run_available, write_batch
from casewise.streaming.store import KeyedTable


CASES = "clinic_id long, year int, month_num int, key string, cases long, disease string"
TOTALS = "clinic_id long, year int, month_num int, total_cases long"
TIMES = "screening_id long, new_time timestamp_ntz"
CORRECTED = "clinic_id long, year int, month_num int, key string, target_id long, disease string, cases long"
DOCUMENTS = ("payload_id long, clinic_id long, position int, year int, month string, monthnum int, predicted_cases long, "
             "r2_accuracy double")


def result_table(spark: SparkSession, path: str, columns: str, keys: list[str]) -> KeyedTable:
    return KeyedTable(spark, path, StructType.fromDDL(columns), keys)


def _timed_encounters(encounters: DataFrame) -> DataFrame:
    return encounter_times(encounters).where(F.col("schedule_time").isNotNull())


def counted_note_stream(notes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Countable notes of a note stream, each id once, placed in its encounter's cell.

    Every counted id stays in state, so a redelivery is dropped however late
    it comes and no note is ever too late to count.
    """
    n = notes.where(F.col("diagnosis").isNotNull()).select(F.col("id").alias("note_id"), "screening_id", "diagnosis")
    return with_cell(n.dropDuplicates(["note_id"]).join(_timed_encounters(encounters), "screening_id", "inner"))


def start_case_counts(notes: DataFrame, encounters: DataFrame, sink: KeyedTable, checkpoint: str) -> None:
    """Run the cell-count stream until the available notes are processed.

    Each micro-batch emits the absolute count of every cell it changed.
    """
    cells = counted_note_stream(notes, encounters).groupBy(*CELL).agg(
        F.count("*").alias("cases"), F.min("disease").alias("disease"))
    writer = cells.writeStream.outputMode("update").foreachBatch(lambda df, i: sink.write(df, i) and None)
    run_available(writer, checkpoint)


def stream_case_counts(spark: SparkSession, data_dir: str, notes_path: str | None = None,
                       root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly case counts kept current from a stream of notes, however late each note is."""
    root = root or work_dir(spark, "stream_case_counts")
    notes = read_stream(spark, notes_path or table_path(data_dir, "doctor_notes"), DOCTOR_NOTES,
                        max_files_per_trigger)
    sink = result_table(spark, f"{root}/sink", CASES, CELL)
    start_case_counts(notes, read_table(spark, data_dir, "screening_data"), sink, f"{root}/checkpoint")
    return finish_cells(sink.rows()).select("clinic_id", "year", "month", "month_num", "weather", "disease", "cases")


def start_monthly_totals(notes: DataFrame, encounters: DataFrame, sink: KeyedTable, checkpoint: str) -> None:
    """Run the per-clinic monthly total stream; batches emit absolute totals of changed months."""
    months = counted_note_stream(notes, encounters).groupBy("clinic_id", "year", "month_num").agg(
        F.count("*").alias("total_cases"))
    writer = months.writeStream.outputMode("update").foreachBatch(lambda df, i: sink.write(df, i) and None)
    run_available(writer, checkpoint)


def stream_monthly_totals(spark: SparkSession, data_dir: str, notes_path: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Each clinic's monthly case total maintained from the note stream."""
    root = root or work_dir(spark, "stream_monthly_totals")
    notes = read_stream(spark, notes_path or table_path(data_dir, "doctor_notes"), DOCTOR_NOTES)
    sink = result_table(spark, f"{root}/sink", TOTALS, ["clinic_id", "year", "month_num"])
    start_monthly_totals(notes, read_table(spark, data_dir, "screening_data"), sink, f"{root}/checkpoint")
    return finish_cells(sink.rows()).select("clinic_id", "year", "month", "month_num", "weather", "total_cases")


def start_reschedules(changes: DataFrame, sink: KeyedTable, checkpoint: str) -> None:
    """Run the reschedule stream: latest effective change per encounter.

    The latest change is a max over (seq, new_time), which neither
    redelivery nor arrival order can alter, so it is a plain streaming
    aggregation with one state row per encounter.
    """
    effective = changes.where(F.col("old_time").isNotNull() & F.col("new_time").isNotNull()
                              & (F.col("old_time") != F.col("new_time")))
    latest = effective.groupBy("screening_id").agg(F.max(F.struct("seq", "new_time")).alias("last")).select(
        "screening_id", F.col("last.new_time").alias("new_time"))
    writer = latest.writeStream.outputMode("update").foreachBatch(lambda df, i: sink.write(df, i) and None)
    run_available(writer, checkpoint)


def stream_reschedules(spark: SparkSession, data_dir: str, changes_path: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Notes' copied encounter times kept current from the reschedule stream."""
    root = root or work_dir(spark, "stream_reschedules")
    changes = read_stream(spark, changes_path or table_path(data_dir, "schedule_changes"), SCHEDULE_CHANGES)
    latest = result_table(spark, f"{root}/sink", TIMES, ["screening_id"])
    start_reschedules(changes, latest, f"{root}/checkpoint")
    notes = read_table(spark, data_dir, "doctor_notes").select(
        F.col("id").alias("note_id"), "screening_id", "schedule_time")
    return notes.join(latest.rows(), "screening_id", "left").select(
        "note_id", "screening_id", F.coalesce("new_time", "schedule_time").alias("schedule_time"),
        F.col("new_time").isNotNull().alias("moved"))


def start_corrected_counts(changes: DataFrame, counts: DataFrame, encounters: DataFrame, sink: KeyedTable,
                           root: str, slice_rows: int = 1 << 16) -> None:
    """Run the correction stream; its state lies under ``root``.

    Floors make the result depend on seq order, and rows may arrive out of
    order.  State is therefore one summary per cell and slice of ``slice_rows``
    consecutive seq values.  A batch adds its events to the log, summarises
    the slices it touched anew from the log, and combines all summaries of
    the touched cells into absolute counts.  It reads only those slices of the
    log, and the current summaries, so its cost grows with the cells, not with the log.
    """
    spark = counts.sparkSession
    log = f"{root}/log"
    schema = cor.change_events(spark.createDataFrame([], DIAGNOSIS_CHANGES), encounters).schema.add("slice", "long")
    state = KeyedTable(spark, f"{root}/state", cor.slice_summaries(spark.createDataFrame([], schema)).schema, [*CELL, "slice"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(cor.change_events(batch, encounters).withColumn("slice", cor.seq_slice(slice_rows)), batch_id, log,
                    partition_by=["slice"])
        so_far = read_batches(spark, log, schema)
        touched = so_far.where(F.col("batch_id") == batch_id).select(*CELL, "slice").distinct()
        events = so_far.join(touched, [*CELL, "slice"], "left_semi").dropDuplicates([*CELL, "seq"]).drop("batch_id")
        cells = state.write(cor.slice_summaries(events, slice_rows), batch_id).select(*CELL).distinct()
        slices = state.rows(batch_id + 1).join(cells, CELL, "left_semi")
        sink.write(cor.cell_corrections(cor.floored_totals(slices, cor.cell_starts(counts))), batch_id)

    run_available(changes.writeStream.foreachBatch(apply), f"{root}/checkpoint")


def stream_corrected_counts(spark: SparkSession, data_dir: str, changes_path: str | None = None,
                            root: str | None = None) -> DataFrame:
    """Stored counts kept current under the diagnosis change stream, floors applied step by step."""
    root = root or work_dir(spark, "stream_corrected_counts")
    counts = read_table(spark, data_dir, "disease_counts")
    encounters = read_table(spark, data_dir, "screening_data")
    changes = read_stream(spark, changes_path or table_path(data_dir, "diagnosis_changes"), DIAGNOSIS_CHANGES)
    sink = result_table(spark, f"{root}/sink", CORRECTED, CELL)
    start_corrected_counts(changes, counts, encounters, sink, root)
    return cor.overlay_corrections(counts, sink.rows())


def start_forecast_documents(payloads: DataFrame, sink: KeyedTable, quarantine: str, checkpoint: str) -> None:
    """Run the payload stream: flatten valid bodies, quarantine the rest, once per batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(pl.quarantined_payloads(batch), batch_id, quarantine)
        sink.write(pl.forecast_documents(batch), batch_id)

    run_available(payloads.writeStream.foreachBatch(apply), checkpoint)


def stream_forecast_documents(spark: SparkSession, data_dir: str, payloads_path: str | None = None,
                              root: str | None = None) -> DataFrame:
    """Stored forecast responses flattened as they arrive."""
    root = root or work_dir(spark, "stream_forecast_documents")
    payloads = read_stream(spark, payloads_path or table_path(data_dir, "forecast_payloads"), FORECAST_PAYLOADS)
    sink = result_table(spark, f"{root}/sink", DOCUMENTS, ["payload_id", "position"])
    start_forecast_documents(payloads, sink, f"{root}/quarantine", f"{root}/checkpoint")
    return sink.rows()
