"""A plain NumPy version of the per-series model, used only to check the Spark jobs.

It follows the written rules directly, one series at a time: monthly
totals in series order, lag and rolling features, median fill, population
standardisation, ridge with alpha 1 and an unpenalised intercept, and the
recursive forecast that feeds floored predictions back as history.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def series_of(counts: pd.DataFrame) -> pd.DataFrame:
    g = counts.groupby(["year", "month", "month_num", "weather"], as_index=False)["cases"].sum()
    g = g.rename(columns={"cases": "total_cases"})
    return g.sort_values(["year", "month_num", "month", "weather"], key=lambda s: s if s.dtype != object
                         else s.map(lambda x: x.encode("utf-8"))).reset_index(drop=True)


def three_seasons(m: int) -> str:
    return "Hot" if 3 <= m <= 5 else ("Rainy" if 6 <= m <= 11 else "Cold")


def base_features(values: list[float], month_num: int, current: float | None, previous: bool = False) -> list[float | None]:
    """Features of a row whose earlier totals are ``values``; ``current`` joins the rolling means unless ``previous``."""
    ang = 2 * math.pi * (month_num - 1) / 12
    out = [math.sin(ang), math.cos(ang)]
    for lag in (1, 2, 3, 6):
        out.append(values[-lag] if len(values) >= lag else None)
    for k in (3, 6, 12):
        if previous:
            window = values[-k:]
        elif current is None:
            window = values[-(k - 1):]
        else:
            window = (values + [current])[-k:]
        out.append(sum(window) / len(window) if window else None)
    return out


def feature_matrix(s: pd.DataFrame, previous: bool = False):
    labels = sorted(set(s["weather"]), key=lambda x: x.encode("utf-8"))
    totals = [float(v) for v in s["total_cases"]]
    rows, ys = [], []
    for i in range(len(s)):
        if i < 6:
            continue
        f = base_features(totals[:i], int(s["month_num"].iloc[i]), totals[i], previous)
        f += [1.0 if s["weather"].iloc[i] == lab else 0.0 for lab in labels]
        rows.append(f)
        ys.append(totals[i])
    return labels, np.array(rows, dtype=float), np.array(ys, dtype=float)


def fit(X: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> dict:
    med = np.nanmedian(X, axis=0)
    Xf = np.where(np.isnan(X), med, X)
    mean = Xf.mean(axis=0)
    sd = Xf.std(axis=0)
    scale = np.where(Xf.max(axis=0) == Xf.min(axis=0), 1.0, sd)
    Z = (Xf - mean) / scale
    ybar = y.mean()
    b = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ (y - ybar))
    return {"medians": med, "means": mean, "scales": scale, "coefficients": b, "intercept": ybar}


def predict(model: dict, X: np.ndarray) -> np.ndarray:
    Xf = np.where(np.isnan(X), model["medians"], X)
    return model["intercept"] + ((Xf - model["means"]) / model["scales"]) @ model["coefficients"]


def holdout(X, y):
    n = len(y)
    n_train = max(1, int(math.floor(0.8 * n)))
    m = fit(X[:n_train], y[:n_train])
    yt = y[n_train:]
    p = predict(m, X[n_train:])
    sse = float(((yt - p) ** 2).sum())
    sst = float(((yt - yt.mean()) ** 2).sum())
    r2 = (1.0 if sse == 0 else 0.0) if sst == 0 else 1 - sse / sst
    return n_train, n - n_train, r2, float(np.abs(yt - p).mean()), math.sqrt(float(((yt - p) ** 2).mean()))


def recursive(model: dict, labels: list[str], totals: list[float], grid: list[tuple[int, int]], previous: bool = False,
              season=three_seasons):
    values = list(totals)
    out = []
    for year, month_num in grid:
        f = base_features(values, month_num, None, previous)
        w = season(month_num)
        f += [1.0 if w == lab else 0.0 for lab in labels]
        x = np.array([np.nan if v is None else v for v in f], dtype=float)[None, :]
        value = max(0.0, float(predict(model, x)[0]))
        values.append(value)
        out.append((year, month_num, value, int(round(value))))
    return out


def grid_to_year_end(last_year: int, last_month: int, end_year: int):
    start = (last_year + 1) * 12 if last_month == 12 else last_year * 12 + last_month - 1
    return [(i // 12, i % 12 + 1) for i in range(start, end_year * 12 + 12)]


def grid_next(last_year: int, last_month: int, n: int = 12):
    last = last_year * 12 + last_month - 1
    return [(i // 12, i % 12 + 1) for i in range(last + 1, last + 1 + n)]


_EDGE_SPACE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def trimmed(name: str) -> str:
    return _EDGE_SPACE.sub("", name)


def allocate(total: int, weights: dict[str, int]) -> dict[str, int]:
    """Largest-remainder split of a whole total by integer weights, ties by name in binary order."""
    s = sum(weights.values())
    base = {d: (total * w) // s for d, w in weights.items()}
    rem = {d: (total * w) % s for d, w in weights.items()}
    left = total - sum(base.values())
    for d in sorted(weights, key=lambda d: (-rem[d], d.encode("utf-8")))[:left]:
        base[d] += 1
    return base


def month_weights(c: pd.DataFrame, month_num: int, uniform: bool = False) -> dict[str, int] | None:
    """The weights that split a month's total: the month's, else all months', else (optionally) uniform."""
    names = c["disease"].map(trimmed)
    month = c[c["month_num"] == month_num].groupby(names[c["month_num"] == month_num])["cases"].sum()
    if month.sum() > 0:
        return {k: int(v) for k, v in month.items()}
    overall = c.groupby(names)["cases"].sum()
    if overall.sum() > 0:
        return {k: int(v) for k, v in overall.items()}
    if uniform:
        return {k: 1 for k in set(names)}
    return None
