"""Applying the diagnosis change log to stored counts.

Each change moves cases between cells: a new note adds one to its cell, and a
diagnosis edit that changes the disease takes one from the old cell (never
below zero, and only if that cell exists at that point) and adds one to the
new.  Flooring at every step makes the result depend on order, so changes
are applied in ``seq`` order with a parallel prefix scan (Lindley's
recursion): for a start value x0 and running sums S_k = x0 + d_1 + ... + d_k,
the floored result is S_n - min(0, min_k S_k).  Running sums are computed
within (cell, seq chunk) slices and then combined per cell, so a cell that
receives a large share of all changes is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewise.functions import disease_key, disease_of
from casewise.operators.counts import CELL, COUNT_COLUMNS, build_case_counts, encounter_times, finish_cells
from casewise.session import cut_lineage

SEQ_CHUNK = 1 << 20


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq: rows sharing a seq are redelivered copies."""
    return changes.dropDuplicates(["seq"])


def dedupe_change_log(changes: DataFrame) -> DataFrame:
    """The change log with one row per seq, its copy count and its place in its note's chain.

    ``note_order`` numbers the changes of a note by seq.  ``chain_ok`` is true
    for a note's first change, and for a later 'update' whose old diagnosis
    equals (null-safe) the previous change's new diagnosis.
    """
    cols = ["op", "note_id", "screening_id", "old_diagnosis", "new_diagnosis", "changed_at"]
    once = changes.groupBy("seq").agg(
        *[F.first(c).alias(c) for c in cols], F.count("*").cast("int").alias("copies"))
    per_note = Window.partitionBy("note_id").orderBy("seq")
    prev_new = F.lag("new_diagnosis").over(per_note)
    has_prev = F.lag("seq").over(per_note).isNotNull()
    chain_ok = F.when(~has_prev, F.lit(True)).otherwise(
        (F.col("op") == "update") & F.col("old_diagnosis").eqNullSafe(prev_new))
    return once.select(
        "seq", *cols, "copies",
        F.row_number().over(per_note).cast("int").alias("note_order"),
        chain_ok.alias("chain_ok"))


def change_events(changes: DataFrame, encounters: DataFrame, scope: str = "month") -> DataFrame:
    """Signed per-cell events of the change log: cell, seq, delta, spelling.

    Changes whose encounter is missing or has no time do nothing.  Inserts
    with a diagnosis add 1; updates with both diagnoses present and different
    disease keys give -1 on the old cell and +1 on the new.  With
    ``scope="year"`` the -1 applies to the old disease in every month of the
    encounter's year, as the database trigger's year-wide condition does; a
    month whose cell does not exist is skipped like any missing cell.
    """
    if scope not in ("month", "year"):
        raise ValueError("scope is 'month' or 'year'")
    e = (encounter_times(encounters).where(F.col("schedule_time").isNotNull())
         .withColumn("schedule_time", F.trunc("schedule_time", "month")))
    c = (distinct_changes(changes).join(e, "screening_id", "inner")
         .withColumns({
             "year": F.year("schedule_time"),
             "month_num": F.month("schedule_time"),
             "old_disease": disease_of("old_diagnosis"),
             "new_disease": disease_of("new_diagnosis"),
         })
         .withColumns({"old_key": disease_key("old_disease"), "new_key": disease_key("new_disease")}))
    insert = (F.col("op") == "insert") & F.col("new_diagnosis").isNotNull()
    moved = ((F.col("op") == "update") & F.col("old_diagnosis").isNotNull() & F.col("new_diagnosis").isNotNull()
             & (F.col("old_key") != F.col("new_key")))
    parts = F.when(insert, F.array(F.struct(F.lit(1).alias("delta"), F.col("new_key").alias("key"),
                                            F.col("new_disease").alias("disease")))) \
        .when(moved, F.array(
            F.struct(F.lit(-1).alias("delta"), F.col("old_key").alias("key"), F.col("old_disease").alias("disease")),
            F.struct(F.lit(1).alias("delta"), F.col("new_key").alias("key"), F.col("new_disease").alias("disease"))))
    events = (c.where(insert | moved)
              .select("clinic_id", "year", "month_num", "seq", F.explode(parts).alias("ev"))
              .select("clinic_id", "year", "month_num", F.col("ev.key").alias("key"), "seq",
                      F.col("ev.delta").alias("delta"), F.col("ev.disease").alias("disease")))
    if scope == "year":
        every_month = F.when(F.col("delta") < 0, F.sequence(F.lit(1), F.lit(12))).otherwise(F.array("month_num"))
        events = events.withColumn("month_num", F.explode(every_month))
    return events


def slice_summaries(events: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """What a cell's count needs to know of each slice of ``chunk`` consecutive seq values.

    ``events``: CELL columns, seq, delta, disease.  Returns CELL columns,
    ``slice``, the sum of its changes, their lowest running sum, and the seq
    and spelling of its first addition (null without one).
    """
    order = Window.partitionBy(*CELL, "slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    added = F.when(F.col("delta") > 0, F.struct("seq", "disease"))
    return (events.withColumn("slice", seq_slice(chunk)).withColumn("run", F.sum("delta").over(order))
            .groupBy(*CELL, "slice").agg(F.sum("delta").alias("change"), F.min("run").alias("lowest"), F.min(added).alias("added")))


def seq_slice(chunk: int = SEQ_CHUNK) -> Column:
    return F.floor(F.col("seq") / F.lit(chunk))


def floored_totals(slices: DataFrame, starts: DataFrame) -> DataFrame:
    """Every cell's count after all its changes, applied in seq order from a start value and floored at 0.

    ``slices`` are the cells' ``slice_summaries``; ``starts`` has CELL
    columns, ``x0`` and whatever else is to be kept.  Adds ``cases``,
    ``floored`` (subtractions that changed nothing) and ``added``, the first
    addition.
    """
    before = Window.partitionBy(*CELL).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = (slices.withColumn("prior", F.coalesce(F.sum("change").over(before), F.lit(0)))
             .groupBy(*CELL).agg(F.sum("change").alias("change"), F.min(F.col("prior") + F.col("lowest")).alias("lowest"),
                                 F.min("added").alias("added")))
    x0 = F.coalesce(F.col("x0"), F.lit(0))
    floored = -F.least(F.lit(0), x0 + F.col("lowest"))
    return (cells.join(starts, CELL, "left")
            .withColumns({"cases": (x0 + F.col("change") + floored).cast("long"), "floored": floored.cast("long")})
            .drop("change", "lowest", "x0"))


def cell_starts(counts: DataFrame) -> DataFrame:
    """Each stored cell's row that takes changes (``target_id``, the smallest id) and its count ``x0``."""
    return (counts.withColumn("key", disease_key("disease"))
            .groupBy(*CELL).agg(F.min("id").alias("target_id"), F.min_by("cases", "id").alias("x0")))


def cell_corrections(totals: DataFrame) -> DataFrame:
    """Resulting count of every cell that changes touch, from ``floored_totals`` that started at ``cell_starts``.

    Returns CELL columns, ``target_id`` (the stored row that takes the
    changes, null for a created cell), ``disease`` (the creating change's
    spelling for a created cell) and ``cases``.
    """
    # A cell that is not stored exists from its first increment on.  Decrements
    # before that do nothing, as they do at the floor of a cell that starts at
    # zero, so only cells without any increment have to be left out.
    return (totals.where(F.col("target_id").isNotNull() | F.col("added").isNotNull())
            .select(*CELL, "target_id",
                    F.when(F.col("target_id").isNull(), F.col("added.disease")).alias("disease"), "cases"))


def overlay_corrections(counts: DataFrame, corrected: DataFrame) -> DataFrame:
    """The stored table with corrected cells applied and created cells appended."""
    bumps = corrected.where(F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("id"), F.col("cases").alias("new_cases"))
    created = finish_cells(
        corrected.where(F.col("target_id").isNull())
        .select("clinic_id", "year", "month_num", "disease", "cases")
    ).select(F.lit(None).cast("long").alias("id"), "clinic_id", "year", "month", "month_num", "weather",
             "disease", "cases")
    updated = (counts.join(bumps, "id", "left")
               .withColumn("cases", F.coalesce("new_cases", "cases"))
               .select(*COUNT_COLUMNS))
    return updated.unionByName(created)


def correct_case_counts(counts: DataFrame, changes: DataFrame, encounters: DataFrame,
                        chunk: int = SEQ_CHUNK, scope: str = "month") -> DataFrame:
    """Apply the diagnosis change log to the stored count table.

    Returns every resulting row: stored rows (the smallest-id row of a cell
    takes its changes; others are untouched) and created cells with a null
    id, the creating change's spelling, the English month name and the
    two-season weather.  ``scope="year"`` reproduces the database trigger,
    which lowers the old disease in every month of the encounter's year.
    """
    slices = slice_summaries(change_events(changes, encounters, scope), chunk)
    return overlay_corrections(counts, cell_corrections(floored_totals(slices, cell_starts(counts))))


def notes_after(notes: DataFrame, changes: DataFrame) -> DataFrame:
    """Notes as they stand after the diagnosis log: id, screening_id and diagnosis.

    A note that the log inserts is added if it is missing; its encounter is
    the one named by its first 'insert'.  A note's diagnosis is that of its
    last change, null included.  Updates of unknown notes do nothing.
    """
    logged = changes.groupBy(F.col("note_id").alias("id")).agg(
        F.max(F.struct("seq", "new_diagnosis")).alias("last"),
        F.min(F.when(F.col("op") == "insert", F.struct("seq", "screening_id"))).alias("inserted"))
    known = notes.select("id", "screening_id", "diagnosis", F.lit(True).alias("known"))
    return (known.join(logged, "id", "full_outer").where(F.col("known") | F.col("inserted").isNotNull())
            .select("id", F.when(F.col("known"), F.col("screening_id")).otherwise(F.col("inserted.screening_id")).alias("screening_id"),
                    F.when(F.col("last").isNotNull(), F.col("last.new_diagnosis")).otherwise(F.col("diagnosis")).alias("diagnosis")))


def _cell_sums(rows: DataFrame) -> DataFrame:
    """The sum of every other column per cell, 0 if all its values are null."""
    return rows.groupBy(*CELL).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in rows.columns if c not in CELL])


def replay_audit(counts: DataFrame, notes: DataFrame, changes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per cell, the count after replaying the change log against a recount of the changed notes.

    ``floored`` counts the subtractions that found nothing to take away, which
    is how the two drift apart.  Cells with none of the three are left out.
    """
    # Cells are compared by key, so the notes' spellings and codes need not be shuffled.
    notes = notes.withColumn("diagnosis", disease_key(disease_of("diagnosis")))
    totals = cut_lineage(floored_totals(slice_summaries(change_events(changes, encounters)), cell_starts(counts)))
    replayed = (overlay_corrections(counts, cell_corrections(totals)).withColumn("key", disease_key("disease"))
                .select(*CELL, F.col("cases").alias("replayed_cases")))
    floored = totals.where(F.col("floored") > 0).select(*CELL, "floored")
    recounted = (build_case_counts(notes_after(notes, changes), encounters, keyed=True)
                 .select(*CELL, F.col("cases").alias("recounted_cases")))
    # Recounted cells are already partitioned by cell. With the rest summed first, the second sum needs no shuffle.
    sides = _cell_sums(replayed.unionByName(floored, True)).unionByName(recounted, True)
    return (_cell_sums(sides).withColumnRenamed("key", "disease_key")
            .select("clinic_id", "year", "month_num", "disease_key", "replayed_cases", "recounted_cases", "floored",
                    (F.col("replayed_cases") - F.col("recounted_cases")).alias("gap")))
