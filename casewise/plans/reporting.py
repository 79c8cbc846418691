"""Dashboard, share and label jobs over the stored count table and loose exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewise.functions import disease_key, period_label, strip_whitespace, title_case, two_seasons
from casewise.operators import shares as sh
from casewise.operators.series import SERIES_ORDER
from casewise.session import cut_lineage
from casewise.sources import staged as stg
from casewise.sources.sheets import read_month_sheets
from casewise.sources.tables import read_table, write_versioned

KEYS = ["clinic_id"]


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disease_counts")


def month_disease_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per clinic, calendar month and trimmed disease pooled over years."""
    return sh.month_disease_totals(_counts(spark, data_dir), KEYS)


def seasonal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each disease's share of a clinic's cases within a calendar month."""
    return sh.seasonal_shares(_counts(spark, data_dir), KEYS)


def global_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each disease's share of all of a clinic's cases."""
    return sh.global_shares(_counts(spark, data_dir), KEYS)


def uniform_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal shares over every disease a clinic has recorded."""
    return sh.uniform_shares(_counts(spark, data_dir), KEYS)


def resolve_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution used for each clinic and calendar month: the month's, else the clinic's."""
    return sh.resolve_shares(_counts(spark, data_dir), KEYS)


def rank_diseases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diseases of each clinic and calendar month ranked by pooled cases."""
    return sh.rank_diseases_by_month(_counts(spark, data_dir), KEYS)


def disease_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's disease names with the calendar months they appear in."""
    return sh.disease_vocabulary(_counts(spark, data_dir), KEYS)


def _yearly(counts: DataFrame) -> DataFrame:
    per = counts.groupBy("clinic_id", "year", "disease").agg(
        F.sum("cases").cast("long").alias("cases"), F.min("month_num").alias("first_month"))
    order = Window.partitionBy("clinic_id", "year").orderBy("first_month", "disease")
    return per.withColumn("position", F.row_number().over(order).cast("int"))


def yearly_disease_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per clinic, year and exact disease spelling, in order of first appearance."""
    return _yearly(_counts(spark, data_dir)).select("clinic_id", "year", "disease", "cases", "position")


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's latest year: cases per disease in order of first appearance."""
    counts = _counts(spark, data_dir)
    latest = counts.groupBy("clinic_id").agg(F.max("year").alias("year"))
    return _yearly(counts.join(latest, ["clinic_id", "year"], "left_semi")).select(
        "clinic_id", "year", "disease", "cases", "position")


def select_year(summary: DataFrame, year: int | None = None) -> DataFrame:
    """Keep one year of a yearly summary: ``year`` if given, else each clinic's latest."""
    if year is not None:
        return summary.where(F.col("year") == year)
    latest = summary.groupBy("clinic_id").agg(F.max("year").alias("year"))
    return summary.join(latest, ["clinic_id", "year"], "left_semi")


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years present per clinic, ascending, with the latest flagged."""
    years = _counts(spark, data_dir).select("clinic_id", "year").distinct()
    w = Window.partitionBy("clinic_id")
    return years.select("clinic_id", "year",
                        F.row_number().over(w.orderBy("year")).cast("int").alias("position"),
                        (F.col("year") == F.max("year").over(w)).alias("is_latest"))


def chronological_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored rows per clinic in calendar order with a stable position.

    Rows are numbered within a clinic's year and start after those of earlier
    years, so no task sorts a whole clinic.
    """
    counts = _counts(spark, data_dir)
    earlier = Window.partitionBy("of_clinic").orderBy("of_year").rowsBetween(Window.unboundedPreceding, -1)
    years = (counts.groupBy(F.col("clinic_id").alias("of_clinic"), F.col("year").alias("of_year")).agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    here = F.col("clinic_id").eqNullSafe(F.col("of_clinic")) & F.col("year").eqNullSafe(F.col("of_year"))
    order = Window.partitionBy("clinic_id", "year").orderBy("month_num", "disease", "id")
    return counts.withColumn("number", F.row_number().over(order)).join(years, here).select(
        "id", "clinic_id", "year", "month", "month_num", "weather", "disease", "cases", (F.col("before") + F.col("number")).cast("int").alias("position"))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic, aligned 'YYYY-MM' labels and monthly case totals for a line chart."""
    monthly = _counts(spark, data_dir).groupBy("clinic_id", "year", "month_num").agg(
        F.sum("cases").cast("long").alias("total"))
    points = monthly.groupBy("clinic_id").agg(
        F.array_sort(F.collect_list(F.struct("year", "month_num", "total"))).alias("p"))
    return points.select(
        "clinic_id",
        F.transform("p", lambda r: period_label(r["year"], r["month_num"])).alias("labels"),
        F.transform("p", lambda r: r["total"]).alias("values"))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'YYYY-MM' label of every clinic-month present."""
    months = _counts(spark, data_dir).select("clinic_id", "year", "month_num").distinct()
    return months.withColumn("label", period_label("year", "month_num"))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels normalised: disease trimmed, month and weather title-cased."""
    c = _counts(spark, data_dir)
    disease, month, weather = strip_whitespace("disease"), title_case("month"), title_case("weather")
    changed = ~(disease.eqNullSafe(F.col("disease")) & month.eqNullSafe(F.col("month"))
                & weather.eqNullSafe(F.col("weather")))
    return c.select("id", disease.alias("disease"), month.alias("month"), weather.alias("weather"),
                    changed.alias("changed"))


def label_two_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather checked against the two-season rule."""
    c = _counts(spark, data_dir)
    expected = two_seasons("month_num")
    return c.select("id", "month_num", "weather", expected.alias("expected"),
                    F.coalesce(F.col("weather") == expected, F.lit(False)).alias("matches"))


def profile_source(df: DataFrame) -> DataFrame:
    """One row per column: position, type, row count, non-null and distinct counts, emptiness.

    All counts come from a single aggregation over the table.
    """
    fields = df.schema.fields
    aggs = [F.count("*").alias("rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"nn{i}"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"nd{i}"))
    stats = df.agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                    F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                                    F.col(f"nn{i}").alias("non_null"), F.col(f"nd{i}").alias("distinct_values"))
                           for i, f in enumerate(fields)])
    return stats.select(F.col("rows").alias("row_count"), F.explode(per_column).alias("c")).select(
        "c.position", "c.column_name", "c.data_type", "row_count", "c.non_null", "c.distinct_values",
        (F.col("row_count") == 0).alias("is_empty"))


def health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the count table before forecasting."""
    return profile_source(_counts(spark, data_dir))


def preview_rows(df: DataFrame, order_by: list[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in a fixed order, so the preview is repeatable."""
    return df.orderBy(*order_by).limit(n)


def health_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three stored rows by year, month number, disease and id."""
    return preview_rows(_counts(spark, data_dir), ["year", "month_num", "disease", "id"], 3)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_counts")


def conform_staged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly counts from the loose text exports."""
    return stg.conform_staged_counts(_staged(spark, data_dir))


def run_conform_staged_counts(spark: SparkSession, data_dir: str, conformed: str, rejected: str) -> None:
    """Write the conformed table and quarantine the dropped rows with their reason."""
    staged = _staged(spark, data_dir)
    write_versioned(stg.rejected_staged_rows(staged), rejected)
    write_versioned(stg.conform_staged_counts(staged), conformed)


def staged_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per clinic code from the loose exports."""
    rows = stg.conform_staged_counts(_staged(spark, data_dir))
    totals = rows.groupBy("clinic_code", *SERIES_ORDER).agg(F.sum("cases").cast("long").alias("total_cases"))
    order = Window.partitionBy("clinic_code").orderBy(*SERIES_ORDER)
    return totals.select("clinic_code", "year", "month", "month_num", "weather", "total_cases",
                         F.row_number().over(order).cast("int").alias("step"))


def outbreak_alerts(spark: SparkSession, data_dir: str, least_months: int = 9, deviations: float = 2.0) -> DataFrame:
    """Months in which a clinic recorded far more cases of a disease than at the same season of earlier years.

    The baseline of a month is the same calendar month and its two neighbours
    in every earlier year, as far as the clinic reported anything then; a
    disease missing from a reported month had no cases.  Alerts exceed the
    baseline's mean by more than ``deviations`` population standard deviations.
    """
    counts = read_table(spark, data_dir, "disease_counts").select(
        "clinic_id", (F.col("year") * 12 + F.col("month_num")).alias("at"), disease_key("disease").alias("key"), "disease", "cases")
    monthly = counts.groupBy("clinic_id", "key", "at").agg(F.min("disease").alias("disease"), F.sum("cases").alias("cases"))
    # Each month counts towards the season around itself and around both its neighbours.
    season = F.explode(F.array(*[F.col("at") + i for i in (-1, 0, 1)])).alias("season")
    own = lambda c: F.when(F.col("at") == F.col("season"), F.col(c))

    def earlier(*group: str) -> Window:
        return (Window.partitionBy(*group, F.pmod("season", F.lit(12))).orderBy("season")
                .rowsBetween(Window.unboundedPreceding, -1))
    reported = (counts.select("clinic_id", "at").distinct().select("clinic_id", season)
                .groupBy("clinic_id", "season").agg(F.count("*").alias("n"))
                .select("clinic_id", "season", F.sum("n").over(earlier("clinic_id")).cast("int").alias("baseline_months"))
                .where(F.col("baseline_months") >= least_months))
    exact = F.col("cases").cast("decimal(19,0)")
    seasons = (monthly.select("clinic_id", "key", "at", "disease", "cases", season).groupBy("clinic_id", "key", "season")
               .agg(F.sum("cases").alias("sum"), F.sum(exact * exact).alias("squares"), F.max(own("cases")).alias("cases")))
    before = earlier("clinic_id", "key")
    rows = (seasons.withColumns({"sum": F.coalesce(F.sum("sum").over(before), F.lit(0)),
                                 "squares": F.coalesce(F.sum("squares").over(before), F.lit(0))})
            .where("cases > 0").join(reported, ["clinic_id", "season"]))
    n, total = F.col("baseline_months"), F.col("sum").cast("decimal(19,0)")
    rows = rows.withColumn("baseline_mean", F.col("sum") / n).withColumn(
        "threshold", F.col("baseline_mean") + deviations * F.sqrt((n * F.col("squares") - total * total).cast("double")) / n)
    names = monthly.groupBy(F.col("clinic_id").alias("of_clinic"), F.col("key").alias("of_key")).agg(F.min("disease").alias("disease"))
    same = (F.col("clinic_id") == F.col("of_clinic")) & F.col("key").eqNullSafe(F.col("of_key"))
    year = F.floor((F.col("season") - 1) / 12).cast("int")
    return (rows.where(F.col("cases") > F.col("threshold") + 0.000001).join(names, same)
            .select("clinic_id", "disease", year.alias("year"), (F.col("season") - 12 * year).cast("int").alias("month_num"),
                    "cases", "baseline_months", "baseline_mean", "threshold"))


def import_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts from clinics' own CSV files of varying layout, and the clinics whose file has no year.

    ``folder`` holds headed files under ``clinic_id=<id>/``.  A file's own
    weather is kept; without it the season of the month is used.
    """
    return _imported(*stg.read_count_files(spark, folder))


def _imported(staged: DataFrame, refused: DataFrame) -> DataFrame:
    cell = ["clinic_id", "year", "month_num", "weather", "disease"]
    counts = (stg.conform_staged_counts(staged).withColumn("clinic_id", F.col("clinic_code").cast("long"))
              .groupBy(*cell).agg(F.sum("cases").cast("long").alias("cases")).withColumn("status", F.lit("ok")))
    return counts.unionByName(refused.withColumn("status", F.lit("no_year")), True).select(
        "clinic_id", "status", "year", "month_num", "weather", "disease", "cases")


def run_import_count_files(spark: SparkSession, folder: str, counts: str, refused: str, dropped: str) -> None:
    """Write the imported counts, the clinics whose file was refused, and the dropped lines with the reason."""
    staged, no_year = stg.read_count_files(spark, folder)
    found = cut_lineage(_imported(staged, no_year))
    write_versioned(found.where(F.col("status") == "ok").drop("status"), counts)
    write_versioned(found.where(F.col("status") != "ok").select("clinic_id", "status"), refused)
    write_versioned(stg.rejected_staged_rows(staged), dropped)


def import_month_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts from sheets kept by hand, one line per disease and one column per month.

    ``folder`` holds the headed CSV sheets under ``clinic_id=<id>/``.
    """
    return read_month_sheets(spark, folder)[0]


def run_import_month_sheets(spark: SparkSession, folder: str, counts: str, unreadable: str) -> None:
    """Write the counts of the sheets, and the cells that hold no whole number with their sheet, line and column."""
    found, rest = read_month_sheets(spark, folder)
    write_versioned(found, counts)
    write_versioned(rest, unreadable)
