"""Lasting changes in the level of monthly series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_RUN = 6
SHIFT = [("year", pa.int32()), ("month_num", pa.int32()), ("level_before", pa.float64()), ("level_after", pa.float64())]


def without_season(cases: np.ndarray, month: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Series as rows, each value less its calendar month's mean plus the series' mean; zero beyond ``size``."""
    inside = np.arange(cases.shape[1]) < size[:, None]
    level = cases.copy()
    for m in range(1, 13):
        chosen = inside & (month == m)
        level -= chosen * ((cases * chosen).sum(axis=1) / np.maximum(chosen.sum(axis=1), 1))[:, None]
    return np.where(inside, level + ((cases * inside).sum(axis=1) / size)[:, None], 0)


def cheapest_runs(x: np.ndarray, size: np.ndarray) -> list[list[int]]:
    """Where the runs of every series begin, so that squared distances from the runs' means plus a price per run are least.

    All series are cut at once: the best cut before month i extends the best
    one of an earlier month by one run.  Differences below a millionth count
    as none, and then fewer runs win.
    """
    rows, months = x.shape
    steps = np.diff(x, axis=1) ** 2 * (np.arange(1, months) < size[:, None])
    price = (3 * np.log(size) * steps.sum(axis=1) / (size - 1) / 2)[:, None]
    centred = x - (x.sum(axis=1) / size)[:, None]
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(v, axis=1)], axis=1) for v in (centred, centred * centred))
    cost, runs = np.full((rows, months + 1), np.inf), np.zeros((rows, months + 1))
    begin = np.zeros((rows, months + 1), dtype=int)
    cost[:, 0] = 0
    every = np.arange(rows)
    for i in range(LEAST_RUN, months + 1):
        j = np.arange(i - LEAST_RUN + 1)
        total = cost[:, j] + squares[:, [i]] - squares[:, j] - (sums[:, [i]] - sums[:, j]) ** 2 / (i - j) + price
        above = total - total.min(axis=1, keepdims=True)
        best = np.where(above < 1e-6, runs[:, j] + above * 1e5, np.inf).argmin(axis=1)
        cost[:, i], runs[:, i], begin[:, i] = total[every, best], runs[every, best] + 1, best
    cuts = []
    for row, end in zip(begin, size):
        found = [int(end)]
        while found[-1]:
            found.append(int(row[found[-1]]))
        cuts.append(found[::-1])
    return cuts


def level_shifts(series: DataFrame, keys: list[str]) -> DataFrame:
    """The first month of every run but the first, with the levels before and from then on.

    ``series`` has ``keys`` and ``months``, an array of (year, month_num, cases)
    in order.  Series are independent, so each batch of rows is cut where it lies.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            months = batch["months"]
            size = months.value_lengths().to_numpy().astype(int)
            if not len(size):
                continue
            flat = months.flatten()
            year, month, cases = (np.zeros((len(size), size.max())) for _ in range(3))
            for table, name in ((year, "year"), (month, "month_num"), (cases, "cases")):
                table[np.arange(size.max()) < size[:, None]] = flat.field(name).to_numpy(zero_copy_only=False)
            x = without_season(cases, month, size)
            found = []
            for i, cuts in enumerate(cheapest_runs(x, size)):
                levels = [x[i, a:b].mean() for a, b in zip(cuts, cuts[1:])]
                found += [(i, year[i, at], month[i, at], before, after) for at, before, after in zip(cuts[1:], levels, levels[1:])]
            rows, *values = zip(*found) if found else [()] * (len(SHIFT) + 1)
            taken = batch.select(keys).take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*taken.columns, *[pa.array(np.array(v), kind) for v, (_, kind) in zip(values, SHIFT)]],
                                  names=[*keys, *[name for name, _ in SHIFT]])
    schema = series.select(*keys, F.lit(0).alias("year"), F.lit(0).alias("month_num"), F.lit(0.0).alias("level_before"), F.lit(0.0).alias("level_after")).schema
    return series.select(*keys, "months").mapInArrow(work, schema)
