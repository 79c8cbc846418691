"""Forecasts beyond one clinic's own series: with ranges, for young clinics, and for the whole service at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.functions import disease_key, month_name, period_index, three_seasons, two_seasons
from casewise.operators import forecast as fc
from casewise.operators import series as ser
from casewise.operators.model import fit_samples
from casewise.operators.quantiles import exact_quantiles
from casewise.operators.reconcile import reconcile
from casewise.plans.modelling import models_from, series_table
from casewise.session import cut_lineage
from casewise.sources.tables import read_table, write_versioned

CELL = ["clinic_id", "disease_key"]


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "disease_counts").groupBy("clinic_id", disease_key("disease").alias("disease_key"), "year", "month_num")
            .agg(F.sum("cases").alias("cases")))


def forecast_young_clinics(spark: SparkSession, data_dir: str, least_months: int = 24, ahead: int = 12) -> DataFrame:
    """Cases per disease for clinics with fewer than ``least_months`` months, from what established clinics see in a season.

    A young clinic's level is its cases so far against those an average
    established clinic has in the same calendar months.
    """
    cells = cut_lineage(_cells(spark, data_dir))
    months = cells.groupBy("clinic_id", "year", "month_num").agg(F.sum("cases").alias("cases"))
    clinics = months.groupBy("clinic_id").agg(F.count("*").cast("int").alias("history_months"), F.sum("cases").alias("total"),
                                              F.max(period_index("year", "month_num")).alias("last"))
    established = clinics.where(F.col("history_months") >= least_months).select("clinic_id")
    reported = months.join(established, "clinic_id").groupBy("month_num").agg(F.count("*").alias("clinic_months"))
    norms = (cells.join(established, "clinic_id").groupBy("disease_key", "month_num").agg(F.sum("cases").alias("cases")).join(reported, "month_num")
             .select("disease_key", "month_num", (F.col("cases") / F.col("clinic_months")).alias("norm")).where("norm > 0"))
    norms = cut_lineage(norms)
    usual = norms.groupBy("month_num").agg(F.sum("norm").alias("usual"))
    young = clinics.where(F.col("history_months") < least_months)
    levels = (months.join(young, "clinic_id", "left_semi").join(usual, "month_num").groupBy("clinic_id").agg(F.sum("usual").alias("usual"))
              .join(young, "clinic_id").withColumn("level", F.col("total") / F.col("usual")))
    at = F.explode(F.sequence(F.col("last") + 1, F.col("last") + ahead)).alias("at")
    return (levels.select("clinic_id", "history_months", "level", at).withColumn("month_num", (F.col("at") % 12 + 1).cast("int")).join(norms, "month_num")
            .select("clinic_id", F.floor(F.col("at") / 12).cast("int").alias("year"), "month_num", "disease_key", "history_months",
                    (F.col("level") * F.col("norm")).alias("expected_cases")))


def forecast_errors(monthly: DataFrame, origins: int = 36, ahead: int = 12, least_rows: int = 12) -> DataFrame:
    """Errors of forecasts made from earlier points of each clinic's series, by how many rows ahead they look.

    Every origin has its own model of the rows up to it.  ``error`` is the
    difference from the actual total over the root of the forecast (1 at least);
    ``recent`` marks the last ``ahead`` rows of a series.
    """
    clinic = ["clinic_id"]
    # Features look back only, so every origin's model shares those of its clinic; just the weather seen by then differs.
    base = F.array(*[F.col(n).cast("double") for n in ser.BASE_FEATURES]).alias("base")
    whole = (ser.feature_frame(monthly, clinic).groupBy(*clinic)
             .agg(F.sort_array(F.collect_list(F.struct("step", "year", "month", "month_num", "weather", "total_cases", base))).alias("rows")))
    # Little data, but dozens of models a clinic: a fixed number of partitions keeps it spread over all tasks.
    whole = whole.repartition(int(monthly.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    m = F.size("rows")
    starts = (whole.where(m > least_rows)
              .withColumn("origin", F.explode(F.sequence(F.greatest(F.lit(least_rows), m - origins), m - 1)))
              .withColumn("labels", F.array_sort(F.array_distinct(F.slice("rows.weather", F.lit(1), F.col("origin"))))))
    samples = F.transform(F.slice("rows", F.lit(ser.WARMUP + 1), F.col("origin") - ser.WARMUP), lambda r: F.concat(
        F.array(r["total_cases"].cast("double")), r["base"], ser.weather_flags(F.col("labels"), r["weather"])))
    tail = F.slice("rows.total_cases", F.greatest(F.col("origin") - fc.TAIL + 1, F.lit(1)), F.least("origin", F.lit(fc.TAIL)))
    grid = F.transform("held", lambda h: F.struct((h["step"] - F.col("origin")).alias("step"), h["year"].alias("year"), h["month"].alias("month"),
                                                  h["month_num"].alias("month_num"), three_seasons(h["month_num"]).alias("weather")))
    # Two uses of the samples keep them a column of their own, as Python functions cannot take a nested transform.
    made = cut_lineage(starts.withColumn("samples", samples).select(
        "origin", m.alias("size"), F.slice("rows", F.col("origin") + 1, F.lit(ahead)).alias("held"),
        tail.cast("array<double>").alias("tail"), ser.feature_names(F.col("labels")).alias("feature_names"),
        F.size("samples").alias("n_rows"), fit_samples(F.col("samples")).alias("model")))
    made = made.select("origin", "size", "held", "tail", "feature_names", "model.*")
    pairs = F.arrays_zip(fc.recursive_fold(F.col("tail"), grid).alias("made"), F.col("held").alias("held"))
    return (made.select("size", F.explode(pairs).alias("p"))
            .select(F.col("p.made.step").alias("lead"), (F.col("p.held.step") > F.col("size") - ahead).alias("recent"),
                    ((F.col("p.held.total_cases") - F.col("p.made.value")) / F.sqrt(F.greatest("p.made.value", F.lit(1.0)))).alias("error")))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's twelve-month forecast with a range for four of five cases, and how often such ranges held.

    Ranges come from the errors of earlier forecasts, the last year's aside,
    of all clinics together; ``coverage`` is measured on that last year.
    """
    monthly = series_table(read_table(spark, data_dir, "disease_counts").select("clinic_id", "year", "month", "month_num", "weather", "cases"), ["clinic_id"])
    errors = cut_lineage(forecast_errors(monthly))
    limits = cut_lineage(exact_quantiles(errors.where("not recent"), ["lead"], "error", {"q10": 10, "q90": 90}))
    held = errors.where("recent").join(limits, "lead").groupBy("lead").agg(F.avg(F.col("error").between(F.col("q10"), F.col("q90")).cast("double")).alias("coverage"))
    made = fc.recursive_forecast(models_from(monthly, ["clinic_id"]), monthly, ["clinic_id"], lambda y, m: fc.grid_next_months(y, m, 12))
    spread = F.sqrt(F.greatest("value", F.lit(1.0)))
    bound = lambda q: F.when(F.col(q).isNotNull(), F.greatest(F.col("value") + F.col(q) * spread, F.lit(0.0)))
    return (made.join(limits, F.col("step") == F.col("lead"), "left").drop("lead").join(held, F.col("step") == F.col("lead"), "left")
            .select("clinic_id", "step", "year", "month_num", "value", bound("q10").alias("low"), bound("q90").alias("high"), "coverage"))


def coherent_forecasts(spark: SparkSession, data_dir: str, ahead: int = 12, least_months: int = 12) -> DataFrame:
    """Forecasts of the whole service, clinics, diseases and each clinic's diseases that add up.

    ``base_value`` is a series' own forecast and ``value`` the reconciled one.
    Diseases that a clinic has recorded in fewer than ``least_months`` months, or not in the latest
    year, are left out throughout.  ``clinic_id`` is null for diseases, ``disease_key`` for clinics, both for the whole.
    """
    counts = cut_lineage(_cells(spark, data_dir).withColumn("at", period_index("year", "month_num")))
    latest = counts.agg(F.max("at")).first()[0] or 0
    lasting = counts.groupBy(*CELL).agg(F.count("*").alias("n"), F.max("at").alias("last")).where((F.col("n") >= least_months) & (F.col("last") > latest - 12))
    keys = ["level", *CELL]
    # Series keys must not be null; 0 and '' stand for all clinics and all diseases.
    level = lambda name, clinic, disease: F.struct(F.lit(name).alias("level"), clinic.alias("clinic_id"), disease.alias("disease_key"))
    clinic, disease, every, any_ = F.col("clinic_id"), F.col("disease_key"), F.lit(0).cast("long"), F.lit("")
    levels = F.array(level("cell", clinic, disease), level("clinic", clinic, any_), level("disease", every, disease), level("all", every, any_))
    series = (counts.join(lasting, CELL, "left_semi").select(F.inline(levels), "year", "month_num", "cases")
              .withColumns({"month": month_name("month_num"), "weather": two_seasons("month_num")}))
    monthly = series_table(series, keys)
    base = fc.recursive_forecast(models_from(monthly, keys), monthly, keys, lambda y, m: fc.month_range(period_index(y, m) + 1, F.lit(latest + ahead)))
    base = cut_lineage(base.withColumn("at", period_index("year", "month_num").cast("long")).where(F.col("at") > latest).select(*keys, "at", F.col("value").alias("own")))
    rows = (base.where("level = 'cell'").groupBy("at", "clinic_id").agg(F.collect_list(F.struct(F.col("disease_key").alias("column"), F.col("own").alias("base"))).alias("cells"))
            .join(base.where("level = 'clinic'").select("at", "clinic_id", "own"), ["at", "clinic_id"]))
    columns = base.where("level in ('disease', 'all')").select("at", F.when(F.col("level") == "disease", F.col("disease_key")).alias("column"), "own")
    cells = reconcile(cut_lineage(rows.select("at", "clinic_id", "own", "cells")), columns, "at").select("at", "clinic_id", F.inline("cells"))
    value = (cells.select(F.inline(F.array(*[F.struct(x["level"], x["clinic_id"], x["disease_key"]) for x in (
        level("cell", clinic, F.col("column")), level("clinic", clinic, any_), level("disease", every, F.col("column")), level("all", every, any_))])), "at", "value")
             .groupBy(*keys, "at").agg(F.sum("value").alias("value")))
    return base.join(value, [*keys, "at"]).select(
        F.when(F.col("level").isin("cell", "clinic"), clinic).alias("clinic_id"), F.when(F.col("level").isin("cell", "disease"), disease).alias("disease_key"),
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month_num"), F.col("own").alias("base_value"), "value")


def run_coherent_forecasts(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write the forecast table as a new version."""
    return write_versioned(coherent_forecasts(spark, data_dir), target)
