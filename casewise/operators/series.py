"""Monthly series and model features.

A series is identified by ``keys`` (``["clinic_id"]`` by default; any list of
columns works, so every clinic, or every clinic and disease, is a series and
all of them are processed in one pass).  Rows are ordered by year, month
number, month spelling and weather, and offsets count rows, not calendar
months: a missing month is skipped, not filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewise.functions import month_cos, month_sin

SERIES_ORDER = ["year", "month_num", "month", "weather"]
LAGS = (1, 2, 3, 6)
ROLLS = (3, 6, 12)
BASE_FEATURES = ["m_sin", "m_cos"] + [f"lag_{n}" for n in LAGS] + [f"roll{k}" for k in ROLLS]
MIN_FEATURE_ROWS = 6
WARMUP = max(LAGS)


def series_window(keys: list[str]):
    return Window.partitionBy(*keys).orderBy(*SERIES_ORDER)


def monthly_totals(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sum cases per series, year, month, month number and weather into ``total_cases``.

    Month and weather are grouped as stored, so one month written in two
    spellings gives two rows.  ``step`` numbers each series' rows from 1.
    """
    keys = keys or ["clinic_id"]
    totals = counts.groupBy(*keys, *SERIES_ORDER).agg(F.sum("cases").alias("total_cases"))
    return totals.withColumn("step", F.row_number().over(series_window(keys)).cast("int")).select(
        *keys, "year", "month", "month_num", "weather", "total_cases", "step")


def lag_columns(keys: list[str], cast: str = "double") -> dict[str, Column]:
    w = series_window(keys)
    return {f"lag_{n}": F.lag("total_cases", n).over(w).cast(cast) for n in LAGS}


def rolling_columns(keys: list[str], include_current: bool = True) -> dict[str, Column]:
    """Trailing means over k rows ending at the current row, or (without it) the k rows before it.

    Including the current row puts the target into its own features, so
    holdout scores do not measure forecast skill; ``include_current=False``
    uses only earlier rows, as the forecast steps do.
    """
    w = series_window(keys)
    if include_current:
        return {f"roll{k}": F.avg("total_cases").over(w.rowsBetween(-(k - 1), 0)) for k in ROLLS}
    return {f"roll{k}": F.avg("total_cases").over(w.rowsBetween(-k, -1)) for k in ROLLS}


def add_lags(monthly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Totals 1, 2, 3 and 6 rows earlier in each series (null near the start)."""
    keys = keys or ["clinic_id"]
    return monthly.withColumns(lag_columns(keys, "long"))


def add_rolling_means(monthly: DataFrame, keys: list[str] | None = None,
                      include_current: bool = True) -> DataFrame:
    """Means of the up to 3, 6 and 12 rows ending at and including each row (or before it)."""
    keys = keys or ["clinic_id"]
    return monthly.withColumns(rolling_columns(keys, include_current))


def weather_labels(keys: list[str]) -> Column:
    """A series' distinct weather values in ascending binary order."""
    return F.array_sort(F.collect_set("weather").over(Window.partitionBy(*keys)))


def weather_flags(labels: Column, weather: Column) -> Column:
    """1.0 where the label equals the row's weather, else 0.0."""
    return F.transform(labels, lambda label: F.when(label == weather, F.lit(1.0)).otherwise(F.lit(0.0)))


def feature_frame(monthly: DataFrame, keys: list[str] | None = None, include_current: bool = True) -> DataFrame:
    """Every series row with all features, warm-up rows included (see ``rolling_columns`` for ``include_current``).

    Adds m_sin, m_cos, lag_*, roll*, weather_labels and weather_flags in one
    projection over a shared window, so Spark sorts each series once.
    """
    keys = keys or ["clinic_id"]
    cols = {"m_sin": month_sin("month_num"), "m_cos": month_cos("month_num")}
    cols.update(lag_columns(keys))
    cols.update(rolling_columns(keys, include_current))
    cols["weather_labels"] = weather_labels(keys)
    return monthly.withColumns(cols).withColumn(
        "weather_flags", weather_flags(F.col("weather_labels"), F.col("weather")))


def build_features(monthly: DataFrame, keys: list[str] | None = None, include_current: bool = True) -> DataFrame:
    """Feature rows of each series, from the seventh row on (all lags known)."""
    keys = keys or ["clinic_id"]
    return feature_frame(monthly, keys, include_current).where(F.col(f"lag_{WARMUP}").isNotNull())


def feature_names(labels: Column) -> Column:
    """Names of a model's features in order, given its weather labels."""
    return F.concat(F.array(*[F.lit(n) for n in BASE_FEATURES]), F.transform(labels, lambda label: F.concat(F.lit("weather_"), label)))


def feature_vector(df: DataFrame) -> DataFrame:
    """Add ``x`` (values) and ``feature_names`` in model order.

    Order: m_sin, m_cos, lag_1, lag_2, lag_3, lag_6, roll3, roll6, roll12,
    then weather_<label> per label of the series.
    """
    values = F.concat(F.array(*[F.col(n).cast("double") for n in BASE_FEATURES]), F.col("weather_flags"))
    return df.withColumns({"x": values, "feature_names": feature_names(F.col("weather_labels"))})


def _known_mean(values: Column) -> Column:
    """Mean of the values that are not null; null without any."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"))
    add = lambda acc, v: F.struct((acc["total"] + F.coalesce(v, F.lit(0.0))).alias("total"), (acc["n"] + v.isNotNull().cast("int")).alias("n"))
    return F.aggregate(values, start, add, lambda acc: F.when(acc["n"] > 0, acc["total"] / acc["n"]))


def training_samples(monthly: DataFrame, keys: list[str], include_current: bool = True,
                     min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """One row per series with at least ``min_rows`` feature rows: keys, ``feature_names`` and ``samples``.

    ``samples`` holds, for each row of ``build_features``, its total and then
    its features in model order.  Only months and totals are gathered, and the
    features made from them afterwards, so what is sorted and moved stays a
    fraction of the size of the feature rows.
    """
    gathered = monthly.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        "step", "month_num", "weather", F.col("total_cases").cast("double").alias("total")))).alias("months"))
    complete = F.filter(F.slice("months.total", F.lit(1), F.greatest(F.size("months") - WARMUP, F.lit(0))), lambda v: v.isNotNull())
    series = gathered.where(F.size(complete) >= max(min_rows, 1)).select(
        *keys, "months", F.col("months.total").alias("totals"), F.array_sort(F.array_distinct("months.weather")).alias("labels"))

    def sample(m: Column, i: Column) -> Column:
        """Total and features of month ``m``, which ``i`` months precede."""
        end = i + 1 if include_current else i
        lags = [F.get("totals", i - n) for n in LAGS]
        rolls = [_known_mean(F.slice("totals", F.greatest(end - k, F.lit(0)) + 1, F.least(end, F.lit(k)))) for k in ROLLS]
        return F.concat(F.array(m["total"], month_sin(m["month_num"]), month_cos(m["month_num"]), *lags, *rolls),
                        weather_flags(F.col("labels"), m["weather"]))
    samples = F.filter(F.transform("months", lambda m, i: F.when(F.get("totals", i - WARMUP).isNotNull(), sample(m, i))), lambda s: s.isNotNull())
    return series.select(*keys, feature_names(F.col("labels")).alias("feature_names"), samples.alias("samples"))


def chronological_split(features: DataFrame, keys: list[str] | None = None,
                        fraction: float = 0.8) -> DataFrame:
    """Number feature rows 1..n per series; the first max(1, floor(fraction*n)) train.

    Adds ``row``, ``n`` and ``part`` ('train' or 'test').  No shuffling of rows.
    """
    keys = keys or ["clinic_id"]
    w = series_window(keys)
    n = F.count("*").over(Window.partitionBy(*keys))
    return (features.withColumns({"row": F.row_number().over(w).cast("int"), "n": n.cast("int")})
            .withColumn("part", F.when(
                F.col("row") <= F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(fraction)).cast("int")),
                F.lit("train")).otherwise(F.lit("test"))))


def series_eligibility(monthly: DataFrame, keys: list[str] | None = None,
                       min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """Whether each series is long enough to fit and score a model.

    n_features counts rows left after the warm-up; 'eligible' needs at least
    ``min_rows`` of them, else 'too_short'.  Every series gives one row.
    """
    keys = keys or ["clinic_id"]
    return (monthly.groupBy(*keys).agg(F.count("*").cast("int").alias("n_months"))
            .withColumn("n_features", F.greatest(F.lit(0), F.col("n_months") - F.lit(WARMUP)).cast("int"))
            .withColumn("status", F.when(F.col("n_features") >= min_rows, F.lit("eligible"))
                        .otherwise(F.lit("too_short"))))


def latest_period(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each series' largest (year, month_num) and its number of distinct months."""
    keys = keys or ["clinic_id"]
    last = F.max(F.struct("year", "month_num"))
    return (counts.groupBy(*keys).agg(
        last.alias("last"),
        F.count_distinct("year", "month_num").cast("int").alias("n_months"))
        .select(*keys, F.col("last.year").alias("year"), F.col("last.month_num").alias("month_num"), "n_months"))


def history_tail(monthly: DataFrame, keys: list[str], n: int = 11) -> DataFrame:
    """Last ``n`` totals of each series in order, plus its last observed month.

    Enough history for every lag and rolling mean of the next step.  Series
    are bounded by the calendar, so their rows fit in one task.
    """
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in SERIES_ORDER],
                                                  F.col("total_cases").cast("double").alias("v"))))
    return (monthly.groupBy(*keys).agg(
        ordered.alias("hist"),
        F.max(F.struct("year", "month_num")).alias("last"))
        .select(*keys,
                F.transform(
                    F.when(F.size("hist") > n, F.slice("hist", F.size("hist") - F.lit(n - 1), F.lit(n)))
                    .otherwise(F.col("hist")),
                    lambda r: r["v"]).alias("tail"),
                F.col("last.year").alias("last_year"), F.col("last.month_num").alias("last_month_num")))
