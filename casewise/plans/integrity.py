"""Integrity jobs over all clinic tables: keys, references, domains and set-based changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import disease_key
from casewise.operators import integrity as ig
from casewise.operators.integrity import Relation, Rule
from casewise.sources.schemas import TABLES
from casewise.sources.tables import read_table, write_versioned

# References between the clinic tables: child column -> parent column.
RELATIONS = [
    Relation("doctor_notes", "screening_id", "screening_data", "id"),
    Relation("doctor_notes", "doctor_id", "doctors", "doctor_id"),
    Relation("screening_data", "doctor_id", "doctors", "doctor_id"),
    Relation("screening_data", "clinic_id", "clinics", "clinic_id"),
    Relation("disease_counts", "clinic_id", "clinics", "clinic_id"),
    Relation("forecast_payloads", "clinic_id", "clinics", "clinic_id"),
    Relation("staged_counts", "clinic_code", "clinics", "clinic_code"),
    Relation("schedule_changes", "screening_id", "screening_data", "id"),
    Relation("diagnosis_changes", "screening_id", "screening_data", "id"),
    Relation("diagnosis_changes", "note_id", "doctor_notes", "id", where="op = 'update'"),
]

# Declared domains of the clinic tables, and the id column that names a failing row.
DOMAIN_RULES = {
    "disease_counts": ("id", [
        Rule("disease_counts", "weather", "enum", values=("Sunny", "Rainy")),
        Rule("disease_counts", "month_num", "range", low=1, high=12),
        Rule("disease_counts", "disease", "length", max_length=100),
        Rule("disease_counts", "month", "length", max_length=50),
    ]),
    "screening_data": ("id", [
        Rule("screening_data", "status", "enum", values=("pending", "approved", "rejected")),
        Rule("screening_data", "consultation_status", "enum", values=("pending", "in_progress", "completed")),
        Rule("screening_data", "consultation_mode", "enum", values=("online", "face_to_face")),
        Rule("screening_data", "temperature", "length", max_length=10),
        Rule("screening_data", "blood_pressure", "length", max_length=15),
        Rule("screening_data", "weight", "length", max_length=10),
    ]),
    "doctor_notes": ("id", [
        Rule("doctor_notes", "screening_id", "not_null"),
        Rule("doctor_notes", "doctor_id", "not_null"),
        Rule("doctor_notes", "created_at", "not_null"),
    ]),
}


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in TABLES}


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored count cells held by several rows, and reused ids."""
    return ig.find_duplicate_keys(read_table(spark, data_dir, "disease_counts"))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to rows that do not exist, per relation and value."""
    return ig.find_orphans(_tables(spark, data_dir), RELATIONS)


def find_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared domains, per table, row and rule."""
    tables = _tables(spark, data_dir)
    parts = [ig.find_domain_violations(tables[t], t, id_col, rules) for t, (id_col, rules) in DOMAIN_RULES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicate_summary(counts: DataFrame) -> DataFrame:
    cells = (counts.withColumn("key", disease_key("disease"))
             .groupBy("clinic_id", "year", "month_num", "key").agg(F.count("*").alias("n")))
    return cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
                     F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("failures")).select(
        F.lit("duplicate_key").alias("check_name"), "checked", "failures")


def _orphan_summaries(tables: dict[str, DataFrame], child: str) -> DataFrame:
    """Rows checked and orphaned for every reference of ``child``, from one scan of it."""
    relations = [rel for rel in RELATIONS if rel.child == child]
    rows = tables[child]
    for i, rel in enumerate(relations):
        keys = tables[rel.parent].select(F.col(rel.key).alias(f"_k{i}")).distinct()
        rows = rows.join(keys, F.col(rel.column) == F.col(f"_k{i}"), "left")
    orphans = [(F.expr(rel.where) if rel.where else F.lit(True)) & F.col(rel.column).isNotNull() & F.col(f"_k{i}").isNull()
               for i, rel in enumerate(relations)]
    counted = rows.agg(F.count("*").alias("checked"), *[F.count_if(orphan).alias(f"f{i}") for i, orphan in enumerate(orphans)])
    checks = F.array(*[F.struct(F.lit(f"orphan:{rel.name}").alias("check_name"), "checked", F.col(f"f{i}").alias("failures")) for i, rel in enumerate(relations)])
    return counted.select(F.inline(checks))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and failing for every key, reference and domain rule, zeros included."""
    tables = _tables(spark, data_dir)
    parts = [_duplicate_summary(tables["disease_counts"])]
    parts += [_orphan_summaries(tables, child) for child in dict.fromkeys(rel.child for rel in RELATIONS)]
    for t, (_, rules) in DOMAIN_RULES.items():
        parts.append(ig.domain_counts(tables[t], t, rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("checked").cast("long"), F.col("failures").cast("long"))


def run_integrity_audit(spark: SparkSession, data_dir: str, summary: str, quarantine: str) -> None:
    """Write failing rows of every check to a quarantine table, then the summary with its run time."""
    tables = _tables(spark, data_dir)
    failing = [ig.find_domain_violations(tables[t], t, c, r).select(
        F.concat(F.lit("domain:"), F.col("table_name"), F.lit("."), F.col("rule")).alias("check_name"),
        F.col("row_id").cast("string").alias("row_ref")) for t, (c, r) in DOMAIN_RULES.items()]
    for rel in RELATIONS:
        failing.append(ig.orphan_rows(tables[rel.child], tables[rel.parent], rel).select(
            F.lit(f"orphan:{rel.name}").alias("check_name"), F.col(tables[rel.child].columns[0]).cast("string").alias("row_ref")))
    failing.append(ig.find_duplicate_keys(tables["disease_counts"]).where(F.col("key").isNotNull()).select(
        F.lit("duplicate_key").alias("check_name"), F.explode(F.col("ids").cast("array<string>")).alias("row_ref")))
    rows = failing[0]
    for f in failing[1:]:
        rows = rows.unionByName(f)
    write_versioned(rows, quarantine)
    write_versioned(integrity_audit(spark, data_dir).withColumn("run_at", F.current_timestamp()), summary)


def cascade_delete(spark: SparkSession, data_dir: str, deleted_encounters: DataFrame,
                   deleted_doctors: DataFrame) -> DataFrame:
    """Notes removed by deleting the given encounters and doctors, with the cause."""
    return ig.cascade_delete(read_table(spark, data_dir, "doctor_notes"), deleted_encounters, deleted_doctors)


def nullify_references(spark: SparkSession, data_dir: str, deleted_clinics: DataFrame) -> DataFrame:
    """Encounters with the clinic reference cleared for the given deleted clinics."""
    return ig.nullify_references(read_table(spark, data_dir, "screening_data"), deleted_clinics)


def find_blocked_deletes(spark: SparkSession, data_dir: str, requested: DataFrame) -> DataFrame:
    """Requested doctor deletions that encounters still block."""
    return ig.find_blocked_deletes(requested, read_table(spark, data_dir, "screening_data"))


def cascade_key_update(spark: SparkSession, data_dir: str, mapping: DataFrame) -> DataFrame:
    """Encounters with patient references rewritten by the given renumbering."""
    return ig.cascade_key_update(read_table(spark, data_dir, "screening_data"), mapping)


def apply_defaults(spark: SparkSession, data_dir: str, load_time) -> DataFrame:
    """Logged note inserts as note rows, omitted columns filled with their defaults."""
    return ig.apply_defaults(read_table(spark, data_dir, "diagnosis_changes"), load_time)


def stamp_changed_rows(spark: SparkSession, data_dir: str, run_time) -> DataFrame:
    """Encounters with the reschedule log applied, stamped only where the time changed."""
    return ig.stamp_changed_rows(read_table(spark, data_dir, "screening_data"),
                                 read_table(spark, data_dir, "schedule_changes"), run_time)


def run_cascade_delete(spark: SparkSession, data_dir: str, deleted_encounters: DataFrame,
                       deleted_doctors: DataFrame, target: str) -> str:
    """Write the notes table without the notes of deleted encounters and doctors."""
    notes = read_table(spark, data_dir, "doctor_notes")
    return write_versioned(ig.remaining_notes(notes, deleted_encounters, deleted_doctors), target)
