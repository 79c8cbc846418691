"""Monthly case counts from diagnosis notes, and their set-based maintenance.

A case is a diagnosis note whose encounter exists with a known time.  The
encounter's current time decides the month, so a note written long after the
visit still counts in the visit's month.  Cells are keyed by clinic, year,
month number and the disease in lower case without trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewise.functions import disease_key, disease_of, month_name, two_seasons
from casewise.session import cut_lineage

CELL = ["clinic_id", "year", "month_num", "key"]
COUNT_COLUMNS = ["id", "clinic_id", "year", "month", "month_num", "weather", "disease", "cases"]


def encounter_times(encounters: DataFrame) -> DataFrame:
    """Encounter id, clinic and current time: the lookup side of note joins."""
    return encounters.select(F.col("id").alias("screening_id"), "clinic_id", "schedule_time")


def countable_notes(notes: DataFrame, encounters: DataFrame, note_columns: list[str] | None = None,
                    encounter_columns: list[str] | None = None) -> DataFrame:
    """Notes that count as cases, with their encounter's clinic and time.

    A note counts when its diagnosis is not null (empty text counts) and its
    encounter exists with a non-null time.  The note's stored time copy is
    ignored.  Output: note_id, screening_id, clinic_id, diagnosis, schedule_time,
    then the further columns asked for.
    """
    note_columns, encounter_columns = note_columns or [], encounter_columns or []
    n = (notes.where(F.col("diagnosis").isNotNull())
         .select(F.col("id").alias("note_id"), "screening_id", "diagnosis", *note_columns))
    e = (encounters.where(F.col("schedule_time").isNotNull())
         .select(F.col("id").alias("screening_id"), "clinic_id", "schedule_time", *encounter_columns))
    return (n.join(e, "screening_id", "inner")
            .select("note_id", "screening_id", "clinic_id", "diagnosis", "schedule_time", *note_columns, *encounter_columns))


def with_cell(df: DataFrame, time_col: str = "schedule_time", diagnosis_col: str = "diagnosis") -> DataFrame:
    """Add year, month_num, disease (before the first pipe) and its cell key."""
    return df.withColumns({
        "year": F.year(time_col),
        "month_num": F.month(time_col),
        "disease": disease_of(diagnosis_col),
    }).withColumn("key", disease_key("disease"))


def finish_cells(cells: DataFrame) -> DataFrame:
    """Add the month name and the stored two-season weather to aggregated cells."""
    return cells.withColumns({"month": month_name("month_num"), "weather": two_seasons("month_num")})


def build_case_counts(notes: DataFrame, encounters: DataFrame, keyed: bool = False) -> DataFrame:
    """Rebuild the count table: one row per clinic, year, month number and disease key.

    ``cases`` counts notes (note ids are unique in the notes table; the
    streaming variant also drops redelivered ids).  ``disease`` is the
    smallest spelling of the key in binary order.  Notes are counted per
    spelling first, so the smallest one is sought among few rows.  With
    ``keyed`` the column ``key`` stays, by which the rows are partitioned.
    """
    # Only a visit's month and the name before the pipe matter, so no more than these is shuffled for the join.
    counted = with_cell(countable_notes(notes.withColumn("diagnosis", disease_of("diagnosis")),
                                        encounters.withColumn("schedule_time", F.trunc("schedule_time", "month"))))
    # The key follows from the spelling, so it isn't shuffled beside it.
    spellings = (counted.groupBy("clinic_id", "year", "month_num", "disease").agg(F.count("*").alias("cases"))
                 .withColumn("key", disease_key("disease")))
    cells = spellings.groupBy(*CELL).agg(F.min("disease").alias("disease"), F.sum("cases").alias("cases"))
    return finish_cells(cells).select(
        "clinic_id", "year", "month", "month_num", "weather", "disease", "cases", *["key"] * keyed)


def uncountable_notes(notes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every note that cannot be counted, with the first reason that applies.

    Reasons in order: 'unknown_encounter', 'no_encounter_time', 'no_diagnosis'.
    An empty or blank diagnosis is countable.
    """
    e = encounter_times(encounters).select(
        "screening_id", F.col("schedule_time").alias("encounter_time"), F.lit(True).alias("found"))
    n = notes.select(F.col("id").alias("note_id"), "screening_id", "created_at", "diagnosis")
    joined = n.join(e, "screening_id", "left")
    reason = (F.when(F.col("found").isNull(), F.lit("unknown_encounter"))
              .when(F.col("encounter_time").isNull(), F.lit("no_encounter_time"))
              .when(F.col("diagnosis").isNull(), F.lit("no_diagnosis")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("note_id", "screening_id", "created_at", "reason"))


def exclusion_report(notes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Number of notes left out of the counts, per reason."""
    return uncountable_notes(notes, encounters).groupBy("reason").agg(F.count("*").alias("notes"))


def attach_encounter_times(notes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Give each note its encounter's current time and flag stale stored copies.

    The time is null when the encounter is missing or has no time.  ``stale``
    compares the stored copy null-safely with the encounter's time.
    """
    e = encounter_times(encounters).select("screening_id", F.col("schedule_time").alias("encounter_time"))
    n = notes.select(F.col("id").alias("note_id"), "screening_id", F.col("schedule_time").alias("stored_time"))
    return (n.join(e, "screening_id", "left")
            .select("note_id", "screening_id", "stored_time",
                    F.col("encounter_time").alias("schedule_time"),
                    (~F.col("stored_time").eqNullSafe(F.col("encounter_time"))).alias("stale")))


def effective_reschedules(changes: DataFrame) -> DataFrame:
    """Latest effective reschedule per encounter: screening_id, new_time.

    A change is effective when both times are known and differ; changes to or
    from null and no-op changes are ignored.  Redelivered copies share a seq
    and do not alter the largest-seq choice.
    """
    effective = changes.where(
        F.col("old_time").isNotNull() & F.col("new_time").isNotNull() & (F.col("old_time") != F.col("new_time")))
    return effective.groupBy("screening_id").agg(F.max_by("new_time", "seq").alias("new_time"))


def propagate_reschedules(notes: DataFrame, changes: DataFrame) -> DataFrame:
    """Copy each encounter's latest effective new time onto all of its notes."""
    latest = effective_reschedules(changes)
    n = notes.select(F.col("id").alias("note_id"), "screening_id", "schedule_time")
    return (n.join(latest, "screening_id", "left")
            .select("note_id", "screening_id",
                    F.coalesce("new_time", "schedule_time").alias("schedule_time"),
                    F.col("new_time").isNotNull().alias("moved")))


def first_note_per_encounter(notes: DataFrame, encounters: DataFrame) -> DataFrame:
    """The lowest-id note of every encounter that has notes, with the encounter's time.

    Notes are reduced to one per encounter before the join, so the join
    carries one row per encounter.
    """
    first = notes.groupBy("screening_id").agg(
        F.min("id").alias("note_id"),
        F.min_by("diagnosis", "id").alias("diagnosis"),
    )
    return (first.join(encounter_times(encounters), "screening_id", "inner")
            .select("screening_id", "clinic_id", "note_id", "diagnosis", "schedule_time"))


def _cell_targets(counts: DataFrame) -> DataFrame:
    """The row of each stored cell that receives changes: the smallest id."""
    return (counts.withColumn("key", disease_key("disease"))
            .groupBy(*CELL).agg(F.min("id").alias("target_id"), F.min_by("cases", "id").alias("base_cases")))


def merge_increments(counts: DataFrame, increments: DataFrame) -> DataFrame:
    """Add per-cell increments to the stored count table, creating missing cells.

    ``increments`` has clinic_id, year, month_num, disease and cases.  A
    stored row keeps its id, spelling, month and weather; when several rows
    share a cell the one with the smallest id gains the increment.  A new
    cell gets a null id, the increment's smallest spelling, the English month
    name and the two-season weather.
    """
    inc = cut_lineage(increments.withColumn("key", disease_key("disease"))
                      .groupBy(*CELL).agg(F.sum("cases").alias("inc"), F.min("disease").alias("new_disease")))
    targets = _cell_targets(counts)
    matched = inc.join(targets, CELL, "left")
    bumps = matched.where(F.col("target_id").isNotNull()).select(F.col("target_id").alias("id"), "inc")
    created = finish_cells(
        matched.where(F.col("target_id").isNull())
        .select("clinic_id", "year", "month_num", F.col("new_disease").alias("disease"), F.col("inc").alias("cases"))
    ).select(F.lit(None).cast("long").alias("id"), "clinic_id", "year", "month", "month_num", "weather",
             "disease", "cases")
    updated = (counts.join(bumps, "id", "left")
               .withColumn("cases", F.col("cases") + F.coalesce("inc", F.lit(0)))
               .select(*COUNT_COLUMNS))
    return updated.unionByName(created)


def upsert_case_counts(counts: DataFrame, notes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Merge counts rebuilt from notes into the stored table (add or create)."""
    return merge_increments(counts, build_case_counts(notes, encounters))


def recount_encounters(counts: DataFrame, requests: DataFrame, notes: DataFrame,
                       encounters: DataFrame) -> DataFrame:
    """Add one case per requested encounter from its lowest-id note.

    ``requests`` has one column ``screening_id``.  Nothing is added when the
    first note's diagnosis is null or the encounter has no time.  The
    addition happens even if that note was already counted, as the recount
    procedure does.
    """
    wanted = requests.select("screening_id").distinct()
    first = first_note_per_encounter(notes.join(wanted, "screening_id", "left_semi"), encounters)
    picked = first.where(F.col("diagnosis").isNotNull() & F.col("schedule_time").isNotNull())
    increments = with_cell(picked).select("clinic_id", "year", "month_num", "disease", F.lit(1).cast("long").alias("cases"))
    return merge_increments(counts, increments)


def new_cells_with_ids(counts: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rebuilt cells missing from the stored table, numbered above every stored id.

    ``rebuilt`` is what ``build_case_counts`` returns with ``keyed``.  Ordered
    by clinic, year, month number and disease, they receive M+1, M+2, ...
    where M is the largest stored id.  Numbering runs within (clinic, year)
    buckets plus each bucket's offset, so no task holds all new cells.
    """
    stored = counts.select("clinic_id", "year", "month_num", disease_key("disease").alias("key")).distinct()
    # Ids depend on how many cells come before, so the new cells are read several times.
    new = cut_lineage(rebuilt.join(stored, CELL, "left_anti").drop("key"))
    bucket = ["clinic_id", "year"]
    # Clinics start after all earlier clinics, and years after a clinic's earlier years.  The
    # stored maximum enters as a clinic that sorts before every real one.
    sizes = new.groupBy(*bucket).agg(F.count("*").alias("n"))
    top = counts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("n")).select(F.lit(None).cast("long").alias("clinic_id"), "n")
    preceding = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    clinics = (sizes.groupBy("clinic_id").agg(F.sum("n").alias("n")).unionByName(top)
               .select("clinic_id", preceding(Window.orderBy(F.col("clinic_id").asc_nulls_first())).alias("start")))
    offsets = (sizes.withColumn("earlier", preceding(Window.partitionBy("clinic_id").orderBy("year"))).join(clinics, "clinic_id")
               .select(*bucket, (F.col("start") + F.col("earlier")).alias("offset")))
    within = Window.partitionBy(*bucket).orderBy("month_num", "disease")
    numbered = new.withColumn("rn", F.row_number().over(within)).join(offsets, bucket, "inner")
    return numbered.select((F.col("offset") + F.col("rn")).cast("long").alias("id"),
                           "clinic_id", "year", "month", "month_num", "weather", "disease", "cases")


def reconcile_counts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored against rebuilt cases per cell, with the difference.

    Cells compare the disease without case or trailing spaces.  A cell
    present on one side only has 0 on the other.  Both sides are reduced to
    one row per cell before the full outer join.
    """
    s = (stored.withColumn("key", disease_key("disease")).groupBy(*CELL)
         .agg(F.sum("cases").cast("long").alias("stored_cases"), F.min("disease").alias("stored_disease")))
    r = (rebuilt.withColumn("key", disease_key("disease")).groupBy(*CELL)
         .agg(F.sum("cases").cast("long").alias("rebuilt_cases"), F.min("disease").alias("rebuilt_disease")))
    j = s.join(r, CELL, "full_outer")
    stored_cases = F.coalesce("stored_cases", F.lit(0).cast("long"))
    rebuilt_cases = F.coalesce("rebuilt_cases", F.lit(0).cast("long"))
    return j.select("clinic_id", "year", "month_num", "key",
                    F.coalesce("stored_disease", "rebuilt_disease").alias("disease"),
                    stored_cases.alias("stored_cases"), rebuilt_cases.alias("rebuilt_cases"),
                    (rebuilt_cases - stored_cases).alias("difference"))
