"""Jobs that turn diagnosis notes into case counts and keep those counts correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import add_calendar_parts, code_of, disease_key, disease_of, three_seasons
from casewise.operators import corrections as cor
from casewise.operators import counts as cnt
from casewise.sources.tables import read_table, write_versioned


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doctor_notes")


def _encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screening_data")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disease_counts")


def build_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly case counts per clinic, month and disease rebuilt from notes and encounters."""
    return cnt.build_case_counts(_notes(spark, data_dir), _encounters(spark, data_dir))


def run_build_case_counts(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Rebuild the count table, publish it as a new version partitioned by year,
    and return the number of notes left out per reason."""
    notes, encounters = _notes(spark, data_dir), _encounters(spark, data_dir)
    write_versioned(cnt.build_case_counts(notes, encounters), target, partition_by=["year"])
    return cnt.exclusion_report(notes, encounters)


def quarantine_uncountable_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note that cannot be counted, with the reason, for fixing at the source."""
    return cnt.uncountable_notes(_notes(spark, data_dir), _encounters(spark, data_dir))


def run_quarantine_uncountable_notes(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write the uncountable notes to their own table."""
    return write_versioned(quarantine_uncountable_notes(spark, data_dir), target)


def countable_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes that count as cases, with their encounter's clinic and time."""
    return cnt.countable_notes(_notes(spark, data_dir), _encounters(spark, data_dir))


def attach_encounter_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note with its encounter's current time and whether its stored copy is stale."""
    return cnt.attach_encounter_times(_notes(spark, data_dir), _encounters(spark, data_dir))


def propagate_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes with the reschedule log applied to their copied encounter times."""
    return cnt.propagate_reschedules(_notes(spark, data_dir), read_table(spark, data_dir, "schedule_changes"))


def run_propagate_reschedules(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write the notes table with reschedules applied."""
    notes = _notes(spark, data_dir)
    moved = propagate_reschedules(spark, data_dir).select(
        F.col("note_id").alias("id"), F.col("schedule_time").alias("new_schedule_time"))
    updated = notes.join(moved, "id", "left").withColumn(
        "schedule_time", F.col("new_schedule_time")).drop("new_schedule_time")
    return write_versioned(updated.select(*notes.columns), target)


def first_note_per_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-id note of every encounter with notes, with the encounter's time."""
    return cnt.first_note_per_encounter(_notes(spark, data_dir), _encounters(spark, data_dir))


def correct_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count table with the diagnosis change log applied in seq order."""
    return cor.correct_case_counts(_stored(spark, data_dir), read_table(spark, data_dir, "diagnosis_changes"),
                                   _encounters(spark, data_dir))


def upsert_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count table with counts rebuilt from notes merged in."""
    return cnt.upsert_case_counts(_stored(spark, data_dir), _notes(spark, data_dir), _encounters(spark, data_dir))


def run_upsert_case_counts(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the merged count table as a new version, so readers never see a mix."""
    return write_versioned(upsert_case_counts(spark, data_dir), target)


def recount_encounters(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """The stored count table after one case is added per requested encounter."""
    return cnt.recount_encounters(_stored(spark, data_dir), requests, _notes(spark, data_dir),
                                  _encounters(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt cells missing from the stored table, with ids above every id in use."""
    rebuilt = cnt.build_case_counts(_notes(spark, data_dir), _encounters(spark, data_dir), keyed=True)
    return cnt.new_cells_with_ids(_stored(spark, data_dir), rebuilt)


def dedupe_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis change log with one row per seq, copy counts and chain checks."""
    return cor.dedupe_change_log(read_table(spark, data_dir, "diagnosis_changes"))


def extract_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note's disease (text before the first pipe) and code."""
    notes = _notes(spark, data_dir)
    return notes.select(F.col("id").alias("note_id"), "diagnosis",
                        disease_of("diagnosis").alias("disease"), code_of("diagnosis").alias("code"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, year, month name and month number of each timed encounter."""
    e = _encounters(spark, data_dir).where(F.col("schedule_time").isNotNull())
    return add_calendar_parts(e.select(F.col("id").alias("screening_id"), "schedule_time"), "schedule_time").select(
        "screening_id", "visit_date", "year", "month", "month_num")


def label_three_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per clinic and month with the three-season label of the month."""
    e = _encounters(spark, data_dir).where(F.col("schedule_time").isNotNull())
    months = e.select("clinic_id", F.year("schedule_time").alias("year"), F.month("schedule_time").alias("month_num"))
    return (months.groupBy("clinic_id", "year", "month_num").agg(F.count("*").alias("encounters"))
            .select("clinic_id", "year", "month_num", three_seasons("month_num").alias("season"), "encounters"))


def disease_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease names written in several spellings that count as one cell."""
    notes = _notes(spark, data_dir).where(F.col("diagnosis").isNotNull())
    d = notes.select(disease_of("diagnosis").alias("disease")).withColumn("key", disease_key("disease"))
    return (d.groupBy("key").agg(F.array_sort(F.collect_set("disease")).alias("variants"),
                                 F.count("*").alias("n_notes"))
            .where(F.size("variants") >= 2))


def note_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the encounter notes are written, per encounter month.

    ``created_at`` is read as UTC wall-clock time and compared with the
    encounter time on the same clock; whole days round toward negative
    infinity.  The late tail sizes the state a streaming count must keep.
    """
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    notes = _notes(spark, data_dir).where(F.col("diagnosis").isNotNull()).select(
        "screening_id", "created_at")
    e = cnt.encounter_times(_encounters(spark, data_dir)).where(F.col("schedule_time").isNotNull())
    joined = notes.join(e, "screening_id", "inner")
    written = F.convert_timezone(F.lit(session_zone), F.lit("UTC"), F.col("created_at").cast("timestamp_ntz"))
    micros = F.timestamp_diff("MICROSECOND", F.col("schedule_time"), written)
    lag = F.floor(micros / F.lit(86_400_000_000)).cast("long")
    profiled = joined.select(F.year("schedule_time").alias("year"), F.month("schedule_time").alias("month_num"),
                             lag.alias("lag_days"))
    return profiled.groupBy("year", "month_num").agg(
        F.count("*").alias("notes"),
        F.count(F.when(F.col("lag_days") >= 30, 1)).alias("late_30"),
        F.count(F.when(F.col("lag_days") >= 365, 1)).alias("late_365"),
        F.max("lag_days").alias("max_lag_days"))


def approx_patients_per_month(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Approximate distinct patients per clinic and month with a HyperLogLog sketch.

    Small months are exact or nearly so; at ``precision`` 14 the error stays
    under one percent for large ones.

    Sketches merge map-side, so the shuffle carries one small sketch per
    clinic-month and task instead of every patient id.
    """
    e = _encounters(spark, data_dir).where(F.col("schedule_time").isNotNull() & F.col("user_id").isNotNull())
    return (e.groupBy("clinic_id", F.year("schedule_time").alias("year"), F.month("schedule_time").alias("month_num"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("patients"),
                 F.count("*").alias("encounters")))


def run_correct_case_counts(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the corrected count table as a new version (redelivered changes count once)."""
    return write_versioned(correct_case_counts(spark, data_dir), target, partition_by=["year"])


def count_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of notes left out of the rebuilt counts, per reason."""
    return cnt.exclusion_report(_notes(spark, data_dir), _encounters(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counts against counts rebuilt from notes, per clinic, month and disease key."""
    rebuilt = cnt.build_case_counts(_notes(spark, data_dir), _encounters(spark, data_dir))
    return cnt.reconcile_counts(_stored(spark, data_dir), rebuilt)


def correction_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose count after replaying the change log differs from a recount, and how often a floor was hit."""
    return cor.replay_audit(_stored(spark, data_dir), _notes(spark, data_dir), read_table(spark, data_dir, "diagnosis_changes"),
                            _encounters(spark, data_dir))
