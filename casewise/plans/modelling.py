"""Feature, model and forecast jobs over the stored count table.

Every clinic is a series; all clinics are featurised, fitted, scored and
forecast together in one plan, so the work is spread over the cluster by
clinic and grows with the number of clinics, not with anything collected to
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewise.functions import disease_key, month_cos, month_sin, three_seasons, two_seasons
from casewise.operators import forecast as fc
from casewise.operators import model as mdl
from casewise.operators import series as ser
from casewise.operators import shares as sh
from casewise.operators.corrections import notes_after
from casewise.operators.counts import build_case_counts, uncountable_notes
from casewise.operators.integrity import rescheduled
from casewise.session import cut_lineage
from casewise.sources.payloads import forecast_document
from casewise.sources.tables import read_table, read_versioned, write_versioned

KEYS = ["clinic_id"]
SERIES_COLUMNS = ["year", "month", "month_num", "weather"]


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disease_counts").select(
        "id", "clinic_id", "year", "month", "month_num", "weather", "disease", "cases")


def _series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disease_counts").select(
        "clinic_id", "year", "month", "month_num", "weather", "cases")


# ---------------------------------------------------------------- series

def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly total series per clinic, the input of every forecast."""
    return ser.monthly_totals(_series_counts(spark, data_dir), KEYS)


def add_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic-month with the totals 1, 2, 3 and 6 rows earlier."""
    m = ser.monthly_totals(_series_counts(spark, data_dir), KEYS)
    return ser.add_lags(m, KEYS).select(*KEYS, *SERIES_COLUMNS, "total_cases", "lag_1", "lag_2", "lag_3", "lag_6")


def add_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic-month with trailing 3, 6 and 12 row means, current row included."""
    m = ser.monthly_totals(_series_counts(spark, data_dir), KEYS)
    return ser.add_rolling_means(m, KEYS).select(*KEYS, *SERIES_COLUMNS, "total_cases", "roll3", "roll6", "roll12")


def cyclical_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar position of each clinic-month on the unit circle."""
    months = _series_counts(spark, data_dir).select("clinic_id", "year", "month_num").distinct()
    return months.select("clinic_id", "year", "month_num",
                         month_sin("month_num").alias("m_sin"), month_cos("month_num").alias("m_cos"))


def one_hot_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather indicators per clinic-month over the clinic's own label list."""
    rows = _series_counts(spark, data_dir).select("clinic_id", "year", "month_num", "weather").distinct()
    labels = rows.groupBy("clinic_id").agg(F.array_sort(F.collect_set("weather")).alias("labels"))
    return rows.join(labels, "clinic_id").select(
        "clinic_id", "year", "month_num", "weather", "labels",
        ser.weather_flags(F.col("labels"), F.col("weather")).alias("flags"))


def _features(spark: SparkSession, data_dir: str, keys=KEYS, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else _series_counts(spark, data_dir)
    return ser.build_features(ser.monthly_totals(counts, keys), keys)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature rows per clinic, warm-up rows dropped."""
    return _features(spark, data_dir).select(
        *KEYS, *SERIES_COLUMNS, "total_cases", *ser.BASE_FEATURES, "weather_labels", "weather_flags")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of each clinic labelled 'train' (earlier 80%) or 'test'."""
    return ser.chronological_split(_features(spark, data_dir), KEYS).select(
        *KEYS, *SERIES_COLUMNS, "row", "part")


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each clinic's history is long enough to fit and score a model."""
    m = ser.monthly_totals(_series_counts(spark, data_dir), KEYS)
    return ser.series_eligibility(m, KEYS).select(*KEYS, "n_months", "n_features", "status")


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's last observed year and month and its number of months."""
    return ser.latest_period(_series_counts(spark, data_dir), KEYS)


# ---------------------------------------------------------------- models

def _eligible_features(features: DataFrame, keys: list[str]) -> DataFrame:
    n = F.count("*").over(Window.partitionBy(*keys))
    return ser.feature_vector(features.withColumn("n_feat", n).where(F.col("n_feat") >= ser.MIN_FEATURE_ROWS))


def _split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _eligible_features(_features(spark, data_dir), KEYS)
    return ser.chronological_split(feats, KEYS)


def series_table(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The monthly series of every key, partitioned by key and materialised once.

    Jobs that fit, score and forecast read it several times; the count table
    is scanned and aggregated once, and every later window, aggregation and
    join on the series key reuses its partitioning instead of shuffling.
    """
    return cut_lineage(ser.monthly_totals(counts, keys))


def models_from(monthly: DataFrame, keys: list[str], include_current: bool = True) -> DataFrame:
    """Ridge models fitted on all feature rows of every eligible series."""
    return mdl.fit_series(ser.training_samples(monthly, keys, include_current), keys)


def models_for(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Ridge models fitted on all feature rows of every eligible series."""
    return models_from(series_table(counts, keys), keys)


def fit_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ridge model per clinic fitted on all its feature rows: the model table."""
    return models_for(_series_counts(spark, data_dir), KEYS).select(*KEYS, *mdl.MODEL_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training median of every feature per clinic, the fill value for gaps."""
    train = _split_training(spark, data_dir).where(F.col("part") == "train")
    med = mdl.training_medians(train, KEYS)
    names = train.groupBy(*KEYS).agg(F.first("feature_names").alias("feature_names"))
    return (med.join(names, KEYS)
            .select(*KEYS, F.explode(F.arrays_zip(F.col("feature_names").alias("feature"),
                                                  F.col("medians").alias("median"))).alias("f"))
            .select(*KEYS, "f.feature", "f.median"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population-deviation scale of every feature per clinic."""
    train = _split_training(spark, data_dir).where(F.col("part") == "train")
    med = mdl.training_medians(train, KEYS)
    filled = train.join(med, KEYS).withColumn("xf", mdl.fill_missing(F.col("x"), F.col("medians")))
    scale = mdl.training_scaling(filled, KEYS)
    names = train.groupBy(*KEYS).agg(F.first("feature_names").alias("feature_names"))
    return (scale.join(names, KEYS)
            .select(*KEYS, F.explode(F.arrays_zip(F.col("feature_names").alias("feature"),
                                                  F.col("means").alias("mean"),
                                                  F.col("scales").alias("scale"))).alias("f"))
            .select(*KEYS, "f.feature", "f.mean", "f.scale"))


def holdout_metrics_for(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Fit on each series' first 80% of feature rows and score the rest."""
    return holdout_from(series_table(counts, keys), keys)


def holdout_from(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Holdout metrics of every eligible series of a monthly series table."""
    feats = _eligible_features(ser.build_features(monthly, keys), keys)
    split = ser.chronological_split(feats, keys)
    return score_holdout(split, mdl.fit_models(split.where(F.col("part") == "train"), keys), keys)


def score_holdout(split: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Metrics of every series' test rows under a model of its training rows."""
    test = split.where(F.col("part") == "test").select(*keys, "x", F.col("total_cases").cast("double").alias("y"))
    scored = test.join(models, keys).withColumn("prediction", mdl.linear_prediction(F.col("x")))
    metrics = mdl.regression_metrics(scored, keys).withColumnRenamed("n", "n_test")
    return models.select(*keys, F.col("n_rows").alias("n_train")).join(metrics, keys, "left").select(
        *keys, "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), "r2", "mae", "rmse")


def evaluated_models(monthly: DataFrame, keys: list[str], include_current: bool = True) -> tuple[DataFrame, DataFrame]:
    """Holdout metrics, and models of the whole history, of every eligible series.

    Training rows count towards two models, test rows towards one, so both
    kinds are fitted in the same pass and stored once for all that follows.
    """
    feats = _eligible_features(ser.build_features(monthly, keys, include_current), keys)
    split = ser.chronological_split(feats, keys)
    scopes = F.when(F.col("part") == "train", F.array(F.lit("train"), F.lit("all"))).otherwise(F.array(F.lit("all")))
    models = cut_lineage(mdl.fit_models(split.withColumn("scope", F.explode(scopes)), [*keys, "scope"]))
    train, full = (models.where(F.col("scope") == scope).drop("scope") for scope in ("train", "all"))
    return score_holdout(split, train, keys), full


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R2, MAE and RMSE of every clinic's model on its last fifth of months."""
    return holdout_metrics_for(_series_counts(spark, data_dir), KEYS)


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample prediction and residual of every feature row with the clinic's model."""
    monthly = series_table(_series_counts(spark, data_dir), KEYS)
    feats = ser.feature_vector(ser.build_features(monthly, KEYS))
    models = models_from(monthly, KEYS)
    scored = feats.join(models.drop("feature_names"), KEYS).withColumn(
        "prediction", mdl.linear_prediction(F.col("x")))
    return scored.select(*KEYS, *SERIES_COLUMNS, "total_cases", "prediction",
                         (F.col("total_cases") - F.col("prediction")).alias("residual"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R2, MAE and RMSE of each clinic's full-history model."""
    scored = score_features(spark, data_dir).withColumn("y", F.col("total_cases").cast("double"))
    return mdl.regression_metrics(scored, KEYS)


# ---------------------------------------------------------------- horizons

def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.latest_period(_series_counts(spark, data_dir), KEYS).select(
        *KEYS, F.col("year").alias("last_year"), F.col("month_num").alias("last_month_num"))


def resolve_horizon(spark: SparkSession, data_dir: str, year_to: int | None = None,
                    years_ahead: int | None = 1) -> DataFrame:
    """Each clinic's forecast end year; status 'error' when it lies before the last year."""
    latest = _latest(spark, data_dir)
    end_year = fc.resolve_end_year(F.col("last_year"), year_to, years_ahead)
    return latest.select(*KEYS, "last_year", "last_month_num", end_year.cast("int").alias("end_year")).withColumn(
        "status", F.when(F.col("end_year") < F.col("last_year"), F.lit("error")).otherwise(F.lit("ok")))


def grid_to_year_end(spark: SparkSession, data_dir: str, years_ahead: int | None = 1,
                     year_to: int | None = None) -> DataFrame:
    """Future months from the last observed month through December of the end year."""
    latest = _latest(spark, data_dir)
    end_year = fc.resolve_end_year(F.col("last_year"), year_to, years_ahead)
    grid = latest.withColumn("grid", fc.grid_to_year_end(F.col("last_year"), F.col("last_month_num"), end_year))
    return fc.explode_grid(grid, KEYS).select(*KEYS, "step", "year", "month", "month_num", "weather")


def grid_next_months(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The twelve months after each clinic's last observed month."""
    latest = _latest(spark, data_dir)
    grid = latest.withColumn("grid", fc.grid_next_months(F.col("last_year"), F.col("last_month_num"), n))
    return fc.explode_grid(grid, KEYS).select(*KEYS, "step", "year", "month", "month_num", "weather")


def grid_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """January to December of the year after each clinic's last observed year."""
    latest = _latest(spark, data_dir)
    grid = latest.withColumn("grid", fc.grid_calendar_year(F.col("last_year") + 1))
    return fc.explode_grid(grid, KEYS).select(*KEYS, "year", "month", "month_num", "weather")


def append_future(spark: SparkSession, data_dir: str, years_ahead: int | None = 1) -> DataFrame:
    """History rows followed by the future grid as one ordered series per clinic."""
    m = ser.monthly_totals(_series_counts(spark, data_dir), KEYS)
    history = m.select(*KEYS, F.lit("history").alias("phase"), F.lit(0).alias("step"), *SERIES_COLUMNS,
                       "total_cases", F.lit(0).alias("block"))
    future = grid_to_year_end(spark, data_dir, years_ahead).select(
        *KEYS, F.lit("future").alias("phase"), "step", *SERIES_COLUMNS,
        F.lit(None).cast("long").alias("total_cases"), F.lit(1).alias("block"))
    order = Window.partitionBy(*KEYS).orderBy("block", "step", "year", "month_num", "month", "weather")
    both = history.unionByName(future)
    return both.withColumn("position", F.row_number().over(order).cast("int")).select(
        *KEYS, "position", "phase", "step", "year", "month", "month_num", "weather", "total_cases")


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each clinic's first future month, computed from history alone."""
    m = ser.monthly_totals(_series_counts(spark, data_dir), KEYS)
    tails = ser.history_tail(m, KEYS, fc.TAIL)
    first = fc.grid_next_months(F.col("last_year"), F.col("last_month_num"), 1)[0]
    rows = tails.withColumn("g", first)
    feats = fc.step_features(F.col("tail"), F.col("g.month_num"))
    return rows.select(*KEYS, F.col("g.year").alias("year"), F.col("g.month_num").alias("month_num"),
                       *[c.alias(n) for n, c in feats.items()])


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first future row's features in each clinic model's order (missing weather as 0.0)."""
    counts = _series_counts(spark, data_dir)
    step = next_step_features(spark, data_dir).withColumn(
        "weather", F.concat(F.lit("weather_"), three_seasons(F.col("month_num"))))
    names = F.concat(F.array(*[F.lit(n) for n in ser.BASE_FEATURES]), F.array(F.col("weather")))
    values = F.concat(F.array(*[F.col(n) for n in ser.BASE_FEATURES]), F.array(F.lit(1.0)))
    row_map = F.map_from_arrays(names, values)
    models = models_for(counts, KEYS).select(*KEYS, "feature_names")
    aligned = F.transform("feature_names", lambda n: F.when(
        F.array_contains(F.map_keys(row_map), n), F.element_at(row_map, n)).otherwise(
        F.when(n.startswith("weather_"), F.lit(0.0))))
    return step.join(models, KEYS).select(*KEYS, "feature_names", aligned.alias("values"))


# ---------------------------------------------------------------- forecasts

def forecast_totals_for(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Recursive forecast of every eligible series to the end of its last observed year."""
    return forecast_to_year_end(series_table(counts, keys), keys)


def forecast_to_year_end(monthly: DataFrame, keys: list[str], year_to: int | None = None, years_ahead: int | None = None,
                         models: DataFrame | None = None, include_current: bool = True,
                         seasons: fc.Seasons = three_seasons) -> DataFrame:
    """Recursive forecast from a monthly series table through December of each series' end year.

    The end year is ``year_to``, else the last observed year plus
    ``years_ahead``, else the last observed year.  An end year before a
    series' last observed year is an error.  ``models`` are those of
    ``models_from`` with the same ``include_current``, if already fitted.
    ``seasons`` labels the weather of future months.
    """
    if year_to is not None or years_ahead is not None:
        latest = monthly.groupBy(*keys).agg(F.max("year").alias("last_year"))
        refused = latest.where(fc.resolve_end_year(F.col("last_year"), year_to, years_ahead) < F.col("last_year")).first()
        if refused:
            raise ValueError(f"the forecast would end before the last observed year of {refused.asDict()}")
    models = models if models is not None else models_from(monthly, keys, include_current)
    return fc.recursive_forecast(
        models, monthly, keys,
        lambda y, m: fc.grid_to_year_end(y, m, fc.resolve_end_year(y, year_to, years_ahead), seasons), include_current)


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's monthly totals forecast from its last observed month to year end."""
    out = forecast_totals_for(_series_counts(spark, data_dir), KEYS)
    return out.select(*KEYS, "step", "year", "month", "month_num", "value", "predicted_cases")


def recursive_forecast(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Each clinic's forecast for the twelve months after its last observed month."""
    monthly = series_table(_series_counts(spark, data_dir), KEYS)
    out = fc.recursive_forecast(models_from(monthly, KEYS), monthly, KEYS,
                                lambda y, m: fc.grid_next_months(y, m, n))
    return out.select(*KEYS, "step", "year", "month_num", "value", "predicted_cases")


def _report_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(*KEYS, F.bround(F.col("r2") * 100, 2).alias("r2_pct"),
                          F.bround("mae", 2).alias("mae"), F.bround("rmse", 2).alias("rmse"))


def forecast_report(spark: SparkSession, data_dir: str, year_to: int | None = None, years_ahead: int | None = None,
                    include_current: bool = True, seasons: fc.Seasons = three_seasons) -> DataFrame:
    """Flagship report: holdout metrics and a per-disease forecast to year end per clinic."""
    return forecast_report_for(_counts(spark, data_dir), year_to, years_ahead, include_current, seasons)


def report_totals(monthly: DataFrame, year_to: int | None = None, years_ahead: int | None = None,
                  include_current: bool = True, seasons: fc.Seasons = three_seasons) -> tuple[DataFrame, DataFrame]:
    """Rounded holdout metrics, and the forecast total of every month, per clinic."""
    metrics, models = evaluated_models(monthly, KEYS, include_current)
    totals = forecast_to_year_end(monthly, KEYS, year_to, years_ahead, models, include_current, seasons)
    return _report_metrics(metrics), totals.select(*KEYS, "step", "year", "month", "month_num", "predicted_cases")


def forecast_report_for(counts: DataFrame, year_to: int | None = None, years_ahead: int | None = None,
                        include_current: bool = True, seasons: fc.Seasons = three_seasons) -> DataFrame:
    """Holdout metrics and a per-disease forecast to year end for every clinic of a count table.

    ``year_to`` or ``years_ahead`` moves the end of the forecast to a later
    December (see ``forecast_to_year_end``).  ``include_current=False`` fits
    models whose rolling means leave out the month to be predicted, so the
    metrics measure forecast skill.

    Each forecast month's whole total is split over that calendar month's
    disease weights, else the clinic's all-month weights; a month with
    neither keeps one row with a null disease, and a clinic with no future
    months keeps one row with its metrics only.
    """
    metrics, totals = report_totals(series_table(counts, KEYS), year_to, years_ahead, include_current, seasons)
    weights = sh.weights_from_totals(cut_lineage(sh.month_disease_totals(counts, KEYS)), KEYS)
    split = sh.allocate_largest_remainder(totals, weights, group=KEYS + ["step"], on=KEYS + ["month_num"],
                                          total="predicted_cases")
    months = totals.join(split, KEYS + ["step"], "left")
    return metrics.join(months, KEYS, "left").select(
        *KEYS, "r2_pct", "mae", "rmse", "step", "year", "month", "month_num", "predicted_cases", "disease", "cases")


def forecast_report_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report with each month split by the diseases' own forecasts.

    A disease's weight is its own series' forecast for that month, in
    thousandths of a case; where all of a clinic's are zero, its recorded cases
    of all months.  The whole cases of a month add up to the clinic's total.
    """
    counts = _counts(spark, data_dir)
    metrics, totals = report_totals(series_table(counts, KEYS))
    totals = cut_lineage(totals)
    own = forecast_by_disease_series(spark, data_dir).select(*KEYS, "disease", "year", "month_num", F.col("value").alias("series_value"))
    diseases = (counts.groupBy(*KEYS, disease_key("disease").alias("key"))
                .agg(F.min("disease").alias("disease"), F.sum("cases").cast("long").alias("recorded")).drop("key"))
    month = Window.partitionBy(*KEYS, "step")
    weights = (totals.select(*KEYS, "step", "year", "month_num").join(diseases, KEYS)
               .join(own, [*KEYS, "disease", "year", "month_num"], "left")
               .withColumn("series_value", F.coalesce("series_value", F.lit(0.0)))
               .withColumn("weight", F.round(F.col("series_value") * 1000).cast("long"))
               .withColumn("weight", F.when(F.sum("weight").over(month) > 0, F.col("weight")).otherwise(F.col("recorded")))
               .withColumn("weight_sum", F.sum("weight").over(month)).where(F.col("weight_sum") > 0)
               .select(*KEYS, "step", "disease", "series_value", "weight", "weight_sum"))
    weights = cut_lineage(weights)
    split = sh.allocate_largest_remainder(totals.select(*KEYS, "step", "predicted_cases"), weights.drop("series_value"),
                                          group=KEYS + ["step"], on=KEYS + ["step"], total="predicted_cases")
    split = split.join(weights.select(*KEYS, "step", "disease", "series_value"), [*KEYS, "step", "disease"])
    return metrics.join(totals.join(split, KEYS + ["step"], "left"), KEYS, "left").select(
        *KEYS, "r2_pct", "mae", "rmse", "step", "year", "month", "month_num", "predicted_cases", "disease",
        "series_value", "cases")


def publish_forecasts(spark: SparkSession, data_dir: str, year_to: int | None = None,
                      years_ahead: int | None = None) -> DataFrame:
    """Every clinic's forecast up to the requested end year as one response document, or why it has none.

    ``status`` is 'no_history' without any counts, 'too_short' with too few
    months for a model, 'bad_horizon' when the end year lies before the last
    observed one, else 'ok'.  Only 'ok' rows carry metrics and months.
    """
    counts = _counts(spark, data_dir)
    monthly = series_table(counts, KEYS)
    end_year = fc.resolve_end_year(F.col("last_year"), year_to, years_ahead)
    status = (F.when(F.col("status") == "too_short", F.col("status"))
              .when(F.col("end_year") < F.col("last_year"), F.lit("bad_horizon")).otherwise(F.lit("ok")))
    known = (ser.series_eligibility(monthly, KEYS)
             .join(monthly.groupBy(*KEYS).agg(F.max("year").alias("last_year")), KEYS)
             .withColumn("end_year", end_year.cast("int")).select(*KEYS, "end_year", status.alias("status")))
    known = cut_lineage(known)
    ready = known.where(F.col("status") == "ok").select(*KEYS)
    report = forecast_report_for(counts.join(ready, KEYS, "left_semi"), year_to, years_ahead)
    listed = read_table(spark, data_dir, "clinics").select(*KEYS).union(known.select(*KEYS)).distinct()
    return (listed.join(known, KEYS, "left").join(forecast_document(cut_lineage(report), KEYS), KEYS, "left")
            .select(*KEYS, F.coalesce("status", F.lit("no_history")).alias("status"),
                    F.when(F.col("status") == "ok", F.col("end_year")).alias("end_year"),
                    "metrics.r2_accuracy", "metrics.mae", "metrics.rmse", "forecast"))


def run_publish_forecasts(spark: SparkSession, data_dir: str, documents: str, refused: str,
                          year_to: int | None = None, years_ahead: int | None = None) -> None:
    """Write one JSON response per forecast clinic, and the other clinics with their status."""
    found = cut_lineage(publish_forecasts(spark, data_dir, year_to, years_ahead))
    (found.where(F.col("status") == "ok").select(*KEYS, F.struct("r2_accuracy", "mae", "rmse").alias("metrics"), "forecast")
     .write.mode("errorifexists").json(documents))
    write_versioned(found.where(F.col("status") != "ok").select(*KEYS, "status"), refused)


def compare_forecast_setups(spark: SparkSession, data_dir: str, held_back: int = 12) -> DataFrame:
    """Which model setup forecasts each clinic's last year best, judged on months it has not seen.

    Setups are rolling means with the current total ('current') or without it
    ('previous'), and two or three season labels for the forecast months.
    Clinics with less than twice ``held_back`` months are left out.
    """
    monthly = ser.monthly_totals(_series_counts(spark, data_dir), KEYS)
    sized = monthly.withColumn("m", F.count("*").over(Window.partitionBy(*KEYS))).where(F.col("m") >= 2 * held_back)
    sized = cut_lineage(sized)
    history = sized.where(F.col("step") <= F.col("m") - held_back).drop("m")
    held = sized.where(F.col("step") > F.col("m") - held_back).groupBy(*KEYS).agg(
        F.array_sort(F.collect_list(F.struct("step", "year", "month", "month_num", "total_cases"))).alias("held"))
    series = cut_lineage(ser.history_tail(history, KEYS, fc.TAIL).join(held, KEYS))

    def scored(include_current: bool) -> DataFrame:
        rows = series.join(models_from(history, KEYS, include_current), KEYS)

        def errors(seasons: fc.Seasons):
            grid = F.transform("held", lambda h: F.struct(
                h["step"].alias("step"), h["year"].alias("year"), h["month"].alias("month"),
                h["month_num"].alias("month_num"), seasons(h["month_num"]).alias("weather")))
            return F.zip_with(fc.recursive_fold(F.col("tail"), grid, include_current), "held",
                              lambda f, h: F.abs(f["value"] - h["total_cases"]))
        setups = F.array(*[F.struct(F.lit(name).alias("seasons"), errors(seasons).alias("errors"))
                           for name, seasons in (("three", three_seasons), ("two", two_seasons))])
        return rows.select(*KEYS, F.lit("current" if include_current else "previous").alias("rolling"),
                           F.explode(setups).alias("s")).select(*KEYS, "rolling", "s.*")

    def mean(of) -> Column:
        return F.aggregate("errors", F.lit(0.0), lambda acc, e: acc + of(e)) / F.size("errors")
    measured = scored(True).unionByName(scored(False)).select(
        *KEYS, "rolling", "seasons", mean(lambda e: e).alias("mae"), F.sqrt(mean(lambda e: e * e)).alias("rmse"))
    order = Window.partitionBy(*KEYS).orderBy(F.round("mae", 6), "rolling", "seasons")
    return measured.withColumn("best", F.row_number().over(order) == 1)


def too_short_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinics left out of the reports because their history is too short."""
    return series_eligibility(spark, data_dir).where(F.col("status") == "too_short")


def next_year_report(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The twelve-month report: metrics, per-disease split of each month and horizon totals.

    When neither the month's nor the clinic-wide weights exist, every known
    disease gets weight 1.
    """
    counts = _counts(spark, data_dir)
    monthly = series_table(counts, KEYS)
    metrics, models = evaluated_models(monthly, KEYS)
    totals = fc.recursive_forecast(models, monthly, KEYS, lambda y, m: fc.grid_next_months(y, m, n)).select(
        *KEYS, "step", "year", "month_num", "predicted_cases")
    weights = sh.weights_from_totals(cut_lineage(sh.month_disease_totals(counts, KEYS)), KEYS, uniform=True)
    split = sh.allocate_largest_remainder(totals, weights, group=KEYS + ["step"], on=KEYS + ["month_num"],
                                       total="predicted_cases")
    horizon = split.groupBy(*KEYS, "disease").agg(F.sum("cases").cast("long").alias("horizon_cases"))
    horizon = horizon.withColumn("horizon_rank", F.row_number().over(
        Window.partitionBy(*KEYS).orderBy(F.desc("horizon_cases"), F.asc("disease"))).cast("int"))
    months = totals.join(split, KEYS + ["step"], "left").join(horizon, KEYS + ["disease"], "left")
    return _report_metrics(metrics).join(months, KEYS, "left").select(
        *KEYS, "r2_pct", "mae", "rmse", "step", "year", "month_num", "predicted_cases", "disease", "cases",
        "horizon_cases", "horizon_rank")


def forecast_by_disease_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every clinic and disease as its own series, all fitted in parallel."""
    raw = read_table(spark, data_dir, "disease_counts").select(
        "clinic_id", "year", "month", "month_num", "weather", "disease", "cases").withColumn(
        "key", disease_key("disease"))
    keys = ["clinic_id", "key"]
    names = raw.groupBy(*keys).agg(F.min("disease").alias("disease"))
    out = forecast_to_year_end(series_table(raw.drop("disease"), keys), keys)
    return out.join(names, keys).select("clinic_id", "disease", "step", "year", "month_num", "value",
                                        "predicted_cases")


def rolling_origin_backtest(spark: SparkSession, data_dir: str, origins: int = 6, include_current: bool = True) -> DataFrame:
    """True one-step skill: refit at each of the last six origins and predict the next month.

    Every (clinic, origin) pair is its own series of the history up to that
    origin, so all refits run as one grouped fit.
    """
    m = ser.monthly_totals(_series_counts(spark, data_dir), KEYS)
    sized = m.withColumn("m", F.count("*").over(Window.partitionBy(*KEYS)))
    offsets = F.sequence(F.greatest(F.col("m") - F.lit(origins), F.lit(1)), F.col("m") - F.lit(1))
    per_origin = (sized.where(F.col("m") >= 2)
                  .withColumn("origin", F.explode(offsets))
                  .where(F.col("step") <= F.col("origin")))
    keys = KEYS + ["origin"]
    history = per_origin.select(*keys, *SERIES_COLUMNS, "total_cases", "step")
    models = models_from(history, keys, include_current)
    tails = ser.history_tail(history, keys, fc.TAIL)
    targets = m.select(*KEYS, F.col("step").alias("origin_next"), F.col("year").alias("t_year"),
                       F.col("month_num").alias("t_month_num"), F.col("weather").alias("t_weather"),
                       F.col("total_cases").alias("actual"))
    rows = (models.join(tails, keys)
            .join(targets, (models["clinic_id"] == targets["clinic_id"]) &
                  (targets["origin_next"] == models["origin"] + 1))
            .drop(targets["clinic_id"]))
    x = fc.step_vector(F.col("tail"), F.col("t_month_num"), F.col("t_weather"),
                       fc.model_labels(F.col("feature_names")), include_current)
    value = F.greatest(mdl.linear_prediction(x), F.lit(0.0))
    return rows.select(*KEYS, F.col("origin").cast("int").alias("origin"), F.col("t_year").alias("year"),
                       F.col("t_month_num").alias("month_num"), "actual", value.alias("value")).withColumn(
        "abs_error", F.abs(F.col("value") - F.col("actual")))


def refreshed_notes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Notes and encounters brought up to date from the diagnosis and the schedule log."""
    notes = read_table(spark, data_dir, "doctor_notes")
    encounters = read_table(spark, data_dir, "screening_data").select("id", "clinic_id", "schedule_time")
    return (notes_after(notes, read_table(spark, data_dir, "diagnosis_changes")),
            rescheduled(encounters, read_table(spark, data_dir, "schedule_changes")))


def refresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run: apply both change logs, recount all cases and forecast every clinic per disease."""
    return forecast_report_for(cut_lineage(build_case_counts(*refreshed_notes(spark, data_dir))))


def run_refresh_forecasts(spark: SparkSession, data_dir: str, counts: str, uncountable: str, too_short: str, report: str) -> None:
    """Write the recounted table, the notes that could not be counted, the clinics left out and the report."""
    notes, encounters = refreshed_notes(spark, data_dir)
    write_versioned(build_case_counts(notes, encounters), counts)
    created = read_table(spark, data_dir, "doctor_notes").select("id", "created_at")
    write_versioned(uncountable_notes(notes.join(created, "id", "left"), encounters), uncountable)
    recounted = read_versioned(spark, counts)
    eligibility = ser.series_eligibility(ser.monthly_totals(recounted, KEYS), KEYS)
    write_versioned(eligibility.where(F.col("status") == "too_short"), too_short)
    write_versioned(forecast_report_for(recounted), report)


def run_forecast_report(spark: SparkSession, data_dir: str, report: str, too_short: str) -> None:
    """Write the flagship report and the clinics left out as too short, each as a new version."""
    write_versioned(too_short_clinics(spark, data_dir), too_short)
    write_versioned(forecast_report(spark, data_dir), report)


def run_next_year_report(spark: SparkSession, data_dir: str, report: str, too_short: str) -> None:
    """Write the twelve-month report and the clinics left out as too short."""
    write_versioned(too_short_clinics(spark, data_dir), too_short)
    write_versioned(next_year_report(spark, data_dir), report)


def run_fit_series_models(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write the model table, one row per clinic, for later forecasts."""
    return write_versioned(fit_series_models(spark, data_dir), target)
