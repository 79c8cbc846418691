"""Jobs that find what is odd in the clinic tables: misspelt diseases, keys nobody declared, and lasting jumps in counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import disease_key, disease_of, strip_whitespace
from casewise.operators.keys import minimal_keys
from casewise.operators.levels import level_shifts
from casewise.operators.names import suggest_names
from casewise.sources.tables import read_table

# Tables whose keys are undeclared, or declared but not enforced.
UNKEYED = ["disease_counts", "staged_counts", "diagnosis_changes", "schedule_changes"]


def suggest_disease_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each disease name that may be mistyped, the most common name at most two edits away.

    Names come from notes, stored counts and exports, in lower case without
    surrounding whitespace.
    """
    found = [read_table(spark, data_dir, "doctor_notes").select(disease_of("diagnosis").alias("name")),
             read_table(spark, data_dir, "disease_counts").select(F.col("disease").alias("name")),
             read_table(spark, data_dir, "staged_counts").select(F.col("disease").alias("name"))]
    names = reduce(DataFrame.union, found).groupBy(strip_whitespace(F.lower("name")).alias("name")).agg(F.count("*").alias("uses"))
    return suggest_names(names.where("name <> ''")).select("name", "uses", "suggestion", "suggestion_uses", "distance")


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal set of columns that identifies a row of the exports, logs and count table."""
    found = []
    for name in UNKEYED:
        keys, rows, empty = minimal_keys(read_table(spark, data_dir, name))
        found += [(name, key, rows, bool(empty & set(key))) for key in keys]
    return spark.createDataFrame(found, "table_name string, key_columns array<string>, distinct_rows long, has_nulls boolean")


def find_level_shifts(spark: SparkSession, data_dir: str, least_months: int = 36) -> DataFrame:
    """Months from which a clinic's cases of a disease stayed at a new level, seasons aside.

    A disease missing from a month in which the clinic reported others had no cases.
    """
    counts = (read_table(spark, data_dir, "disease_counts").groupBy("clinic_id", disease_key("disease").alias("disease_key"), "year", "month_num")
              .agg(F.sum("cases").alias("cases")))
    reported = counts.groupBy("clinic_id").agg(F.array_sort(F.collect_set(F.struct("year", "month_num"))).alias("reported"))
    series = counts.groupBy("clinic_id", "disease_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("year", "month_num"), "cases"))).alias("by_month"))
    filled = F.transform("reported", lambda m: F.struct(
        m["year"].alias("year"), m["month_num"].alias("month_num"), F.coalesce(F.try_element_at("by_month", m), F.lit(0)).alias("cases")))
    long = reported.where(F.size("reported") >= least_months)
    return level_shifts(series.join(long, "clinic_id").select("clinic_id", "disease_key", filled.alias("months")), ["clinic_id", "disease_key"])
