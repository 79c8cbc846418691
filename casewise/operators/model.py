"""One ridge regression per series, all fitted in one pass.

For a series with training rows X (n x p) and target y, the model fills
missing values with the training median, standardises each feature by its
training mean and population deviation (a constant column has scale 1), and
solves (Z'Z + alpha*I) b = Z'(y - mean(y)) with an unpenalised intercept
mean(y).  Spark brings the rows of each series together, once, and every
series is solved for itself, many in each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_COLUMNS = ["n_rows", "feature_names", "medians", "means", "scales", "coefficients", "intercept"]


def _per_feature(rows: DataFrame, keys: list[str], value: str, aggs: dict[str, Column]) -> DataFrame:
    """Aggregate each position of the array ``value`` per series; one array per statistic."""
    long = rows.select(*keys, F.posexplode(value).alias("i", "v"))
    stats = long.groupBy(*keys, "i").agg(*[a.alias(n) for n, a in aggs.items()])
    packed = stats.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("i", *aggs.keys()))).alias("s"))

    def field(name: str) -> Column:
        return F.transform("s", lambda r: r[name]).alias(name)
    return packed.select(*keys, *[field(n) for n in aggs])


def training_medians(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Median of every feature over a series' rows (nulls skipped; even counts average)."""
    return _per_feature(rows, keys, "x", {"medians": F.median("v")})


def fill_missing(x: Column, medians: Column) -> Column:
    return F.zip_with(x, medians, lambda v, m: F.coalesce(v, m))


def training_scaling(filled: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and population deviation of every filled feature; scale 1 for a constant column."""
    stats = _per_feature(filled, keys, "xf", {
        "means": F.avg("v"),
        "sd": F.stddev_pop("v"),
        "lo": F.min("v"),
        "hi": F.max("v"),
    })
    scales = F.zip_with(F.arrays_zip("lo", "hi"), "sd",
                        lambda r, s: F.when(r["lo"] == r["hi"], F.lit(1.0)).otherwise(s))
    return stats.select(*keys, "means", scales.alias("scales"))


def standardized(xf: Column, means: Column, scales: Column) -> Column:
    return F.zip_with(F.zip_with(xf, means, lambda v, m: v - m), scales, lambda d, s: d / s)


def fit_samples(samples: Column, alpha: float = 1.0) -> Column:
    """Ridge model of the series in each row, as a struct.

    ``samples`` is an array with one array per training row: the target, then
    the features in model order.  Series are short, so each is solved at once.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive: the weather indicators sum to one")
    arrays = ["medians", "means", "scales", "coefficients"]

    def ridge(samples: np.ndarray) -> dict:
        """Model of one series from its rows: the target, then the features (NaN where missing)."""
        y, x, n = samples[:, 0], samples[:, 1:], len(samples)
        gaps = np.isnan(x)
        if gaps.any():
            medians = np.array([np.median(v[~g]) if not g.all() else np.nan for v, g in zip(x.T, gaps.T)])
            x = np.where(gaps, medians, x)
        else:
            ordered = np.sort(x, axis=0)
            medians = (ordered[(n - 1) // 2] + ordered[n // 2]) / 2
        means = x.sum(axis=0) / n
        z = x - means
        scales = np.where((x == x[0]).all(axis=0), 1.0, np.sqrt((z * z).sum(axis=0) / n))
        z /= scales
        z[np.isnan(z)] = 0
        known = ~np.isnan(y)
        gram, intercept = z.T @ z, y[known].mean() if known.any() else np.nan
        gram.flat[::len(gram) + 1] += alpha
        return {"medians": medians, "means": means, "scales": scales, "coefficients": np.linalg.solve(gram, z.T @ (np.where(known, y, 0) - intercept)), "intercept": intercept}

    @F.arrow_udf(f"struct<{', '.join(f'{name}: array<double>' for name in arrays)}, intercept: double>")
    def fit(series: pa.Array) -> pa.Array:
        ends = series.offsets.to_numpy()
        rows = series.values
        cuts = rows.offsets.to_numpy()
        values = rows.values.to_numpy(zero_copy_only=False)
        models = [ridge(values[cuts[a]:cuts[b]].reshape(b - a, -1)) for a, b in zip(ends, ends[1:])]
        sizes = np.cumsum([0, *[len(m["means"]) for m in models]])
        found = []
        for name in arrays:
            flat = np.concatenate([m[name] for m in models]) if models else np.zeros(0)
            found.append(pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(flat, pa.float64(), from_pandas=True)))
        return pa.StructArray.from_arrays([*found, pa.array([m["intercept"] for m in models], pa.float64())], [*arrays, "intercept"])
    # Models are used many times over; this keeps Spark from fitting again in each place.  The second use of
    # the samples keeps them a column of their own, as Python functions cannot take a nested transform.
    return F.when(F.size(samples) > 0, fit.asNondeterministic()(samples))


def fit_models(rows: DataFrame, keys: list[str], alpha: float = 1.0) -> DataFrame:
    """Fit one ridge model per series on ``rows``.

    ``rows`` holds ``keys``, ``x`` (feature values), ``feature_names`` and
    ``total_cases``.  Returns keys plus n_rows, feature_names, medians, means,
    scales, coefficients and intercept.

    A series' rows are gathered once, so rows that are already partitioned by
    series are fitted without a shuffle.
    """
    sample = F.concat(F.array(F.col("total_cases").cast("double")), "x")
    return fit_series(rows.groupBy(*keys).agg(F.first("feature_names").alias("feature_names"), F.collect_list(sample).alias("samples")), keys, alpha)


def fit_series(series: DataFrame, keys: list[str], alpha: float = 1.0) -> DataFrame:
    """``fit_models`` for series whose ``samples`` (see ``fit_samples``) are gathered in one row each."""
    return series.withColumn("model", fit_samples(F.col("samples"), alpha)).select(
        *keys, F.size("samples").alias("n_rows"), "feature_names", "model.*")


def linear_prediction(x: Column, model_prefix: str = "") -> Column:
    """intercept + sum(coef * (fill(x, median) - mean) / scale) using the model's columns."""
    def m(name: str) -> Column:
        return F.col(f"{model_prefix}{name}")
    z = standardized(fill_missing(x, m("medians")), m("means"), m("scales"))
    terms = F.zip_with(m("coefficients"), z, lambda c, v: c * v)
    return m("intercept") + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def regression_metrics(scored: DataFrame, keys: list[str], actual: str = "y",
                       predicted: str = "prediction") -> DataFrame:
    """R2, MAE and RMSE per series.

    R2 = 1 - SSE/SST with SST about the mean of the actuals; when SST is 0, R2
    is 1 for a perfect fit and 0 otherwise.
    """
    err = F.col(actual) - F.col(predicted)
    agg = scored.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(actual).cast("double")) * F.count("*")).alias("sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
    r2 = (F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst")))
    return agg.select(*keys, "n", r2.alias("r2"), "mae", "rmse")
