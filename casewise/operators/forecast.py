"""Forecast horizons and the recursive month-by-month forecast.

A forecast step cannot be a window over its own output: each prediction is
floored at zero and fed back as history for the next step.  Each series is
therefore one row holding its model, the last 12 observed totals and the
horizon as an array, and the recursion is a single ``aggregate`` fold over
that array, evaluated in the JVM.  Its state is bounded (12 values plus the
outputs so far), so it never grows with the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.functions import month_cos, month_name, month_sin, period_index, three_seasons
from casewise.operators.model import linear_prediction
from casewise.operators.series import LAGS, ROLLS, history_tail

TAIL = max(*LAGS, *ROLLS)

#: Names the weather of a future month from its month number.
Seasons = Callable[[Column], Column]


def _grid_element(step: Column, index: Column, seasons: Seasons) -> Column:
    """One future month from its 1-based step and its month index (year*12 + month-1)."""
    month_num = (index % 12 + 1).cast("int")
    return F.struct(
        step.cast("int").alias("step"),
        F.floor(index / 12).cast("int").alias("year"),
        month_name(month_num).alias("month"),
        month_num.alias("month_num"),
        seasons(month_num).alias("weather"),
    )


def month_range(first: Column, last: Column, seasons: Seasons = three_seasons) -> Column:
    """Future months with month indices first..last as an array of steps; empty if last < first."""
    seq = F.sequence(first.cast("int"), F.greatest(first, last).cast("int"))
    steps = F.transform(seq, lambda idx, i: _grid_element(i + 1, idx, seasons))
    empty = F.filter(steps, lambda _: F.lit(False))
    return F.when(first <= last, steps).otherwise(empty)


def grid_to_year_end(last_year: Column, last_month_num: Column, end_year: Column,
                     seasons: Seasons = three_seasons) -> Column:
    """From the last observed month itself through December of ``end_year``.

    When the last observed month is December the grid starts at January of
    the next year instead, so a series ending in December with the default
    end year has no future months.
    """
    start = F.when(last_month_num == 12, period_index(last_year + 1, F.lit(1))).otherwise(
        period_index(last_year, last_month_num))
    return month_range(start, period_index(end_year, F.lit(12)), seasons)


def grid_next_months(last_year: Column, last_month_num: Column, n: int = 12) -> Column:
    """The ``n`` months after the last observed one, crossing year ends."""
    last = period_index(last_year, last_month_num)
    return month_range(last + 1, last + n)


def grid_calendar_year(year: Column) -> Column:
    """January to December of ``year``."""
    return month_range(period_index(year, F.lit(1)), period_index(year, F.lit(12)))


def explode_grid(df: DataFrame, keys: list[str], grid: str = "grid") -> DataFrame:
    return df.select(*keys, F.explode(grid).alias("g")).select(*keys, "g.*")


def resolve_end_year(last_year: Column, year_to: int | None, years_ahead: int | None) -> Column:
    """``year_to`` if given, else the last year plus ``years_ahead``, else the last year."""
    if year_to is not None:
        return F.lit(int(year_to))
    if years_ahead is not None:
        return last_year + F.lit(int(years_ahead))
    return last_year


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values))


def _tail(values: Column, n: int) -> Column:
    return F.when(F.size(values) > n, F.slice(values, F.size(values) - F.lit(n - 1), F.lit(n))).otherwise(values)


def step_features(values: Column, month_num: Column, include_current: bool = True) -> dict[str, Column]:
    """Base features of a step whose own total is unknown.

    lag_L is the L-th value from the end of ``values``; roll_k is the mean of
    the last k-1 values, or of all of them if there are fewer.  For a model
    trained with ``include_current=False`` it is the mean of the last k.
    """
    cols = {"m_sin": month_sin(month_num), "m_cos": month_cos(month_num)}
    for n in LAGS:
        cols[f"lag_{n}"] = F.try_element_at(values, F.lit(-n))
    for k in ROLLS:
        cols[f"roll{k}"] = _mean(_tail(values, k - 1 if include_current else k))
    return cols


def model_labels(feature_names: Column) -> Column:
    """Weather labels a model was trained with, from its weather_<label> feature names."""
    weather = F.filter(feature_names, lambda n: n.startswith("weather_"))
    return F.transform(weather, lambda n: F.substring(n, 9, 1 << 20))


def step_vector(values: Column, month_num: Column, weather: Column, labels: Column,
                include_current: bool = True) -> Column:
    """A step's feature values in model order; an unseen weather label gives all zeros."""
    base = step_features(values, month_num, include_current)
    flags = F.transform(labels, lambda label: F.when(label == weather, F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.concat(F.array(*base.values()), flags)


def recursive_fold(tail: Column, grid: Column, include_current: bool = True) -> Column:
    """Fold the horizon: predict, floor at 0, append the unrounded value to the history.

    Model columns (feature_names, medians, means, scales, coefficients,
    intercept) are read from the same row.
    """
    labels = model_labels(F.col("feature_names"))
    out_type = "array<struct<step:int,year:int,month:string,month_num:int,weather:string,value:double>>"
    empty = F.filter(F.array(F.struct(
        F.lit(0).alias("step"), F.lit(0).alias("year"), F.lit("").alias("month"), F.lit(0).alias("month_num"),
        F.lit("").alias("weather"), F.lit(0.0).alias("value"))), lambda _: F.lit(False)).cast(out_type)
    start = F.struct(tail.alias("vals"), empty.alias("out"))

    def step(acc: Column, g: Column) -> Column:
        x = step_vector(acc["vals"], g["month_num"], g["weather"], labels, include_current)
        value = F.greatest(linear_prediction(x), F.lit(0.0))
        row = F.struct(g["step"].alias("step"), g["year"].alias("year"), g["month"].alias("month"),
                       g["month_num"].alias("month_num"), g["weather"].alias("weather"), value.alias("value"))
        return F.struct(_tail(F.concat(acc["vals"], F.array(value)), TAIL).alias("vals"),
                        F.concat(acc["out"], F.array(row)).alias("out"))

    return F.aggregate(grid, start, step, lambda acc: acc["out"])


def recursive_forecast(models: DataFrame, monthly: DataFrame, keys: list[str], grid_of,
                       include_current: bool = True) -> DataFrame:
    """Forecast every series with a model over the grid that ``grid_of`` builds.

    ``grid_of(last_year, last_month_num)`` returns the horizon array.  Output:
    keys, step, year, month, month_num, weather, value (floored, unrounded)
    and predicted_cases (see ``clamp_and_round``).
    """
    tails = history_tail(monthly, keys, TAIL)
    series = models.join(tails, keys, "inner").withColumn(
        "grid", grid_of(F.col("last_year"), F.col("last_month_num")))
    folded = series.select(*keys, F.explode(recursive_fold(F.col("tail"), F.col("grid"), include_current)).alias("f"))
    return folded.select(*keys, "f.step", "f.year", "f.month", "f.month_num", "f.weather", "f.value",
                         clamp_and_round(F.col("f.value")).alias("predicted_cases"))


def clamp_and_round(raw: Column) -> Column:
    """Whole reportable cases: floor at zero, then round half to even.

    A model of a short, steeply rising history can grow without bound over a
    long horizon; what no long can hold counts as the largest long.
    """
    return F.bround(F.least(F.greatest(raw.cast("double"), F.lit(0.0)), F.lit(2.0 ** 63)), 0).cast("long")
