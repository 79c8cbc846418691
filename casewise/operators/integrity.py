"""Key, reference and domain rules of the clinic tables, as set-based operators.

Files do not enforce keys, so the rules are checked as audits (grouped
counts and anti joins) and applied as set-based changes (joins that delete,
clear or rewrite references).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions import disease_key


def _shared(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Ids and spellings of the rows that share their ``keys`` with others; only those rows are collected."""
    repeated = counts.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(F.count("*").alias("n")).where("n > 1")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
    return counts.join(repeated, same).groupBy(*keys, "n").agg(
        F.array_sort(F.collect_list("id")).alias("ids"), F.array_sort(F.collect_set("disease")).alias("spellings"))


def find_duplicate_keys(counts: DataFrame) -> DataFrame:
    """Count cells held by two or more rows, plus id values used more than once.

    Cells compare the disease without case or trailing spaces.  Id rows have
    a null cell.
    """
    cell = ["clinic_id", "year", "month_num", "key"]
    rows = counts.select("id", "clinic_id", "year", "month_num", disease_key("disease").alias("key"), "disease")
    by_id = _shared(rows.select("disease", "id", F.col("id").alias("used")), ["used"]).drop("used")
    return _shared(rows, cell).select(*cell, "n", "ids", "spellings").unionByName(by_id, allowMissingColumns=True)


@dataclass(frozen=True)
class Relation:
    """A reference from ``child.column`` to ``parent.key``, optionally on a subset of child rows."""
    child: str
    column: str
    parent: str
    key: str
    where: str | None = None

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


def orphan_rows(child: DataFrame, parent: DataFrame, rel: Relation) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    rows = child.where(rel.where) if rel.where else child
    keys = parent.select(F.col(rel.key).alias("_k")).distinct()
    return (rows.where(F.col(rel.column).isNotNull())
            .join(keys, F.col(rel.column) == F.col("_k"), "left_anti"))


def find_orphans(tables: dict[str, DataFrame], relations: list[Relation]) -> DataFrame:
    """One row per relation and orphan value with the number of child rows holding it."""
    parts = []
    for rel in relations:
        bad = orphan_rows(tables[rel.child], tables[rel.parent], rel)
        parts.append(bad.groupBy(F.col(rel.column).cast("string").alias("value"))
                     .agg(F.count("*").alias("rows"))
                     .select(F.lit(rel.name).alias("relation"), "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Rule:
    """A domain rule on one column: 'enum', 'range', 'length' or 'not_null'."""
    table: str
    column: str
    kind: str
    values: tuple = ()
    low: int | None = None
    high: int | None = None
    max_length: int | None = None

    @property
    def name(self) -> str:
        return f"{self.column}:{self.kind}"

    def fails(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "enum":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.kind == "range":
            return c.isNotNull() & ~c.between(self.low, self.high)
        if self.kind == "length":
            return c.isNotNull() & (F.length(c) > self.max_length)
        raise ValueError(self.kind)


def find_domain_violations(df: DataFrame, table: str, id_column: str, rules: list[Rule]) -> DataFrame:
    """One row per row id and failed rule of ``table``."""
    failed = F.filter(F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.col(id_column).alias("row_id"),
                     F.explode(failed).alias("rule"))


def domain_counts(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Checked and failing row counts of every rule of one table, from one scan."""
    aggs = [F.count("*").alias("checked")] + [
        F.count(F.when(r.fails(), 1)).alias(f"f{i}") for i, r in enumerate(rules)]
    stats = df.agg(*aggs)
    checks = F.array(*[F.struct(F.lit(f"domain:{table}.{r.name}").alias("check_name"),
                                F.col(f"f{i}").alias("failures")) for i, r in enumerate(rules)])
    return stats.select("checked", F.explode(checks).alias("c")).select(
        "c.check_name", "checked", "c.failures")


def apply_defaults(inserts: DataFrame, load_time) -> DataFrame:
    """Turn logged note inserts into note rows, with declared defaults for omitted columns.

    One note per note_id (the insert with the smallest seq).  An explicit
    null diagnosis stays null; created_at is the load time; the other
    omitted columns are null.
    """
    first = (inserts.where(F.col("op") == "insert")
             .groupBy("note_id").agg(F.min(F.struct("seq", "screening_id", "new_diagnosis")).alias("r")))
    return first.select(
        F.col("note_id").alias("id"), F.col("r.screening_id").alias("screening_id"),
        F.lit(None).cast("timestamp_ntz").alias("schedule_time"), F.lit(None).cast("long").alias("doctor_id"),
        F.col("r.new_diagnosis").alias("diagnosis"), F.lit(load_time).cast("timestamp").alias("created_at"))


def cascade_delete(notes: DataFrame, deleted_encounters: DataFrame, deleted_doctors: DataFrame) -> DataFrame:
    """Notes removed because their encounter or doctor is deleted (one level), with the cause."""
    enc = deleted_encounters.select(F.col("id").alias("screening_id")).distinct().withColumn("enc_gone", F.lit(True))
    doc = deleted_doctors.select("doctor_id").distinct().withColumn("doc_gone", F.lit(True))
    n = notes.select(F.col("id").alias("note_id"), "screening_id", "doctor_id")
    marked = n.join(enc, "screening_id", "left").join(doc, "doctor_id", "left")
    return (marked.where(F.col("enc_gone").isNotNull() | F.col("doc_gone").isNotNull())
            .select("note_id", "screening_id", "doctor_id",
                    F.when(F.col("enc_gone").isNotNull(), F.lit("encounter")).otherwise(F.lit("doctor"))
                    .alias("cause")))


def remaining_notes(notes: DataFrame, deleted_encounters: DataFrame, deleted_doctors: DataFrame) -> DataFrame:
    """The notes table without the notes removed by ``cascade_delete``."""
    return (notes.join(deleted_encounters.select(F.col("id").alias("screening_id")), "screening_id", "left_anti")
            .join(deleted_doctors.select("doctor_id"), "doctor_id", "left_anti")
            .select(*notes.columns))


def nullify_references(encounters: DataFrame, deleted_clinics: DataFrame) -> DataFrame:
    """Encounters with the clinic cleared where the clinic is deleted."""
    gone = deleted_clinics.select("clinic_id").distinct().withColumn("gone", F.lit(True))
    e = encounters.select(F.col("id").alias("screening_id"), "clinic_id")
    j = e.join(gone, "clinic_id", "left")
    return j.select("screening_id", F.when(F.col("gone").isNull(), F.col("clinic_id")).alias("clinic_id"),
                    F.col("gone").isNotNull().alias("cleared"))


def find_blocked_deletes(requested: DataFrame, encounters: DataFrame) -> DataFrame:
    """Requested doctor deletions refused because encounters still refer to them."""
    req = requested.select("doctor_id").distinct()
    refs = encounters.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count("*").alias("encounters"))
    return refs.join(req, "doctor_id", "inner").select("doctor_id", "encounters")


def cascade_key_update(encounters: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rewrite patient references after renumbering; ``mapping`` has old_id and new_id."""
    m = mapping.select(F.col("old_id").alias("user_id"), "new_id")
    e = encounters.select(F.col("id").alias("screening_id"), "user_id")
    j = e.join(m, "user_id", "left")
    return j.select("screening_id", F.coalesce("new_id", "user_id").alias("user_id"),
                    (F.col("new_id").isNotNull() & (F.col("new_id") != F.col("user_id"))).alias("renumbered"))


def rescheduled(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Encounters with the time of their latest change (null included); ``previous_time`` is the one before."""
    latest = changes.groupBy(F.col("screening_id").alias("id")).agg(F.max(F.struct("seq", "new_time")).alias("last"))
    after = F.when(F.col("last").isNotNull(), F.col("last.new_time")).otherwise(F.col("schedule_time"))
    return encounters.join(latest, "id", "left").withColumns({"previous_time": F.col("schedule_time"), "schedule_time": after}).drop("last")


def stamp_changed_rows(encounters: DataFrame, changes: DataFrame, run_time) -> DataFrame:
    """Apply each encounter's latest change (null included) and stamp only changed rows."""
    changed = ~F.col("schedule_time").eqNullSafe(F.col("previous_time"))
    return rescheduled(encounters.select("id", "schedule_time"), changes).select(
        F.col("id").alias("screening_id"), "schedule_time", F.when(changed, F.lit(run_time).cast("timestamp")).alias("updated_at"))
