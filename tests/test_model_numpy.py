"""The Spark model and forecast jobs agree with a plain NumPy version, clinic by clinic."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casewise.plans import modelling
from casewise.sources.schemas import TABLES
from tests import numpy_model as ref


@pytest.fixture(scope="module")
def counts(sf001):
    return pd.read_parquet(f"{sf001}/disease_counts.parquet")


def per_clinic(counts):
    for clinic, c in counts.groupby("clinic_id"):
        s = ref.series_of(c)
        labels, X, y = ref.feature_matrix(s)
        yield clinic, s, labels, X, y


def close(a, b, tol=1e-6):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_fit_series_models_matches_numpy(spark, sf001, counts):
    got = {r["clinic_id"]: r for r in modelling.fit_series_models(spark, sf001).collect()}
    expected = 0
    for clinic, s, labels, X, y in per_clinic(counts):
        if len(y) < 6:
            assert clinic not in got
            continue
        expected += 1
        m = ref.fit(X, y)
        r = got[clinic]
        assert r["feature_names"][-len(labels):] == [f"weather_{x}" for x in labels]
        assert r["n_rows"] == len(y)
        for key in ("medians", "means", "scales", "coefficients"):
            assert all(close(a, b) for a, b in zip(r[key], m[key])), (clinic, key)
        assert close(r["intercept"], m["intercept"])
    assert len(got) == expected


def test_holdout_metrics_match_numpy(spark, sf001, counts):
    got = {r["clinic_id"]: r for r in modelling.holdout_metrics(spark, sf001).collect()}
    for clinic, s, labels, X, y in per_clinic(counts):
        if len(y) < 6:
            assert clinic not in got
            continue
        n_train, n_test, r2, mae, rmse = ref.holdout(X, y)
        r = got[clinic]
        assert (r["n_train"], r["n_test"]) == (n_train, n_test)
        assert close(r["r2"], r2) and close(r["mae"], mae) and close(r["rmse"], rmse)


def test_forecast_totals_match_numpy(spark, sf001, counts):
    rows = modelling.forecast_totals(spark, sf001).collect()
    got = {}
    for r in rows:
        got.setdefault(r["clinic_id"], []).append(r)
    for clinic, s, labels, X, y in per_clinic(counts):
        if len(y) < 6:
            assert clinic not in got
            continue
        m = ref.fit(X, y)
        last = max(zip(s["year"], s["month_num"]))
        grid = ref.grid_to_year_end(last[0], last[1], last[0])
        want = ref.recursive(m, labels, [float(v) for v in s["total_cases"]], grid)
        mine = sorted(got.get(clinic, []), key=lambda r: r["step"])
        assert len(mine) == len(want)
        for r, (year, month_num, value, rounded) in zip(mine, want):
            assert (r["year"], r["month_num"]) == (year, month_num)
            assert close(r["value"], value)
            assert r["predicted_cases"] == rounded


def test_recursive_forecast_twelve_months(spark, sf001, counts):
    rows = modelling.recursive_forecast(spark, sf001).collect()
    got = {}
    for r in rows:
        got.setdefault(r["clinic_id"], []).append(r)
    for clinic, s, labels, X, y in per_clinic(counts):
        if len(y) < 6:
            continue
        m = ref.fit(X, y)
        last = max(zip(s["year"], s["month_num"]))
        want = ref.recursive(m, labels, [float(v) for v in s["total_cases"]], ref.grid_next(*last))
        mine = sorted(got[clinic], key=lambda r: r["step"])
        assert [(r["year"], r["month_num"]) for r in mine] == [(a, b) for a, b, _, _ in want]
        assert all(close(r["value"], w[2]) for r, w in zip(mine, want))


def test_rolling_origin_backtest_matches_numpy(spark, sf001, counts):
    got = {(r["clinic_id"], r["origin"]): r for r in modelling.rolling_origin_backtest(spark, sf001).collect()}
    n_expected = 0
    for clinic, c in counts.groupby("clinic_id"):
        s = ref.series_of(c)
        m_rows = len(s)
        for o in range(max(1, m_rows - 6), m_rows):
            hist = s.iloc[:o].reset_index(drop=True)
            labels, X, y = ref.feature_matrix(hist)
            if len(y) < 6:
                assert (clinic, o) not in got
                continue
            n_expected += 1
            model = ref.fit(X, y)
            target = s.iloc[o]
            f = ref.base_features([float(v) for v in hist["total_cases"]], int(target["month_num"]), None)
            f += [1.0 if target["weather"] == lab else 0.0 for lab in labels]
            x = np.array([np.nan if v is None else v for v in f], dtype=float)[None, :]
            value = max(0.0, float(ref.predict(model, x)[0]))
            r = got[(clinic, o)]
            assert r["actual"] == int(target["total_cases"])
            assert close(r["value"], value)
            assert close(r["abs_error"], abs(value - target["total_cases"]))
    assert len(got) == n_expected


def test_forecast_report_splits_sum_to_totals(spark, sf001):
    report = modelling.forecast_report(spark, sf001)
    totals = {(r["clinic_id"], r["step"]): r["predicted_cases"] for r in modelling.forecast_totals(spark, sf001).collect()}
    sums = {}
    for r in report.collect():
        if r["step"] is None or r["disease"] is None:
            continue
        sums[(r["clinic_id"], r["step"])] = sums.get((r["clinic_id"], r["step"]), 0) + r["cases"]
        assert r["cases"] >= 0
    assert sums and all(sums[k] == totals[k] for k in sums)
    assert not math.isnan(sum(sums.values()))


def bround2(x):
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_forecast_report_rows_match_numpy(spark, sf001, counts):
    got = {}
    for r in modelling.forecast_report(spark, sf001).collect():
        got.setdefault(r["clinic_id"], []).append(r)
    for clinic, s, labels, X, y in per_clinic(counts):
        if len(y) < 6:
            assert clinic not in got
            continue
        _, _, r2, mae, rmse = ref.holdout(X, y)
        rows = got[clinic]
        assert all(abs(r["r2_pct"] - bround2(r2 * 100)) <= 0.011 for r in rows)
        assert all(abs(r["mae"] - bround2(mae)) <= 0.011 and abs(r["rmse"] - bround2(rmse)) <= 0.011 for r in rows)
        m = ref.fit(X, y)
        last = max(zip(s["year"], s["month_num"]))
        months = ref.recursive(m, labels, [float(v) for v in s["total_cases"]],
                               ref.grid_to_year_end(last[0], last[1], last[0]))
        c = counts[counts["clinic_id"] == clinic]
        want = set()
        for step, (year, month_num, _, total) in enumerate(months, start=1):
            w = ref.month_weights(c, month_num)
            if w is None:
                want.add((step, year, month_num, total, None, None))
            else:
                want |= {(step, year, month_num, total, d, n) for d, n in ref.allocate(total, w).items()}
        if not months:
            want.add((None, None, None, None, None, None))
        mine = {(r["step"], r["year"], r["month_num"], r["predicted_cases"], r["disease"], r["cases"]) for r in rows}
        assert mine == want, clinic


def test_next_year_report_rows_match_numpy(spark, sf001, counts):
    got = {}
    for r in modelling.next_year_report(spark, sf001).collect():
        got.setdefault(r["clinic_id"], []).append(r)
    for clinic, s, labels, X, y in per_clinic(counts):
        if len(y) < 6:
            continue
        m = ref.fit(X, y)
        last = max(zip(s["year"], s["month_num"]))
        months = ref.recursive(m, labels, [float(v) for v in s["total_cases"]], ref.grid_next(*last))
        c = counts[counts["clinic_id"] == clinic]
        split = {}
        for step, (year, month_num, _, total) in enumerate(months, start=1):
            split[step] = ref.allocate(total, ref.month_weights(c, month_num, uniform=True))
        horizon = {}
        for parts in split.values():
            for d, n in parts.items():
                horizon[d] = horizon.get(d, 0) + n
        ranks = {d: i + 1 for i, d in enumerate(sorted(horizon, key=lambda d: (-horizon[d], d.encode("utf-8"))))}
        want = {(step, d, n, horizon[d], ranks[d]) for step, parts in split.items() for d, n in parts.items()}
        mine = {(r["step"], r["disease"], r["cases"], r["horizon_cases"], r["horizon_rank"]) for r in got[clinic]}
        assert mine == want, clinic


def test_forecast_by_disease_series_matches_numpy(spark, sf001, counts):
    got = {}
    for r in modelling.forecast_by_disease_series(spark, sf001).collect():
        got.setdefault((r["clinic_id"], r["disease"]), []).append(r)
    keyed = counts.assign(key=counts["disease"].str.lower().str.rstrip(" "))
    n_series = 0
    for (clinic, key), c in keyed.groupby(["clinic_id", "key"]):
        s = ref.series_of(c)
        labels, X, y = ref.feature_matrix(s)
        name = min(c["disease"], key=lambda d: d.encode("utf-8"))
        if len(y) < 6:
            assert (clinic, name) not in got
            continue
        m = ref.fit(X, y)
        last = max(zip(s["year"], s["month_num"]))
        want = ref.recursive(m, labels, [float(v) for v in s["total_cases"]],
                             ref.grid_to_year_end(last[0], last[1], last[0]))
        mine = sorted(got.get((clinic, name), []), key=lambda r: r["step"])
        n_series += bool(want)
        assert [(r["year"], r["month_num"], r["predicted_cases"]) for r in mine] == [(a, b, d) for a, b, _, d in want]
        assert all(close(r["value"], w[2]) for r, w in zip(mine, want))
    assert n_series > 0


def test_training_statistics_and_scores_match_numpy(spark, sf001, counts):
    med = {(r["clinic_id"], r["feature"]): r["median"] for r in modelling.impute_median(spark, sf001).collect()}
    std = {(r["clinic_id"], r["feature"]): (r["mean"], r["scale"])
           for r in modelling.standardize_features(spark, sf001).collect()}
    scores = {}
    for r in modelling.score_features(spark, sf001).collect():
        scores.setdefault(r["clinic_id"], []).append(r)
    metrics = {r["clinic_id"]: r for r in modelling.regression_metrics(spark, sf001).collect()}
    for clinic, s, labels, X, y in per_clinic(counts):
        if len(y) < 6:
            continue
        names = ["m_sin", "m_cos", "lag_1", "lag_2", "lag_3", "lag_6", "roll3", "roll6", "roll12"] + \
            [f"weather_{x}" for x in labels]
        n_train = max(1, int(math.floor(0.8 * len(y))))
        train = ref.fit(X[:n_train], y[:n_train])
        for j, name in enumerate(names):
            assert close(med[(clinic, name)], train["medians"][j])
            assert close(std[(clinic, name)][0], train["means"][j]) and close(std[(clinic, name)][1], train["scales"][j])
        full = ref.fit(X, y)
        p = ref.predict(full, X)
        mine = sorted(scores[clinic], key=lambda r: (r["year"], r["month_num"], r["month"].encode(), r["weather"].encode()))
        assert all(close(r["prediction"], q) for r, q in zip(mine, p))
        sse = float(((y - p) ** 2).sum())
        sst = float(((y - y.mean()) ** 2).sum())
        assert close(metrics[clinic]["r2"], 1 - sse / sst) and metrics[clinic]["n"] == len(y)


def test_setups_match_numpy(spark, sf001, counts):
    got = {(r["clinic_id"], r["rolling"], r["seasons"]): r for r in modelling.compare_forecast_setups(spark, sf001).collect()}
    seasons = {"three": ref.three_seasons, "two": lambda m: "Rainy" if 6 <= m <= 11 else "Sunny"}
    want = 0
    for clinic, s, _, _, _ in per_clinic(counts):
        if len(s) < 24:
            continue
        past, held = s.iloc[:-12].reset_index(drop=True), s.iloc[-12:]
        errors = {}
        for rolling in ("current", "previous"):
            labels, X, y = ref.feature_matrix(past, rolling == "previous")
            for name, season in seasons.items():
                values = ref.recursive(ref.fit(X, y), labels, [float(v) for v in past["total_cases"]],
                                       list(zip(held["year"], held["month_num"])), rolling == "previous", season)
                errors[rolling, name] = np.array([v[2] for v in values]) - held["total_cases"].to_numpy()
        best = min(errors, key=lambda k: (round(np.abs(errors[k]).mean(), 6), k))
        for setup, e in errors.items():
            r = got[(clinic, *setup)]
            assert close(r["mae"], np.abs(e).mean()) and close(r["rmse"], math.sqrt((e * e).mean()))
            assert r["best"] == (setup == best)
            want += 1
    assert want and len(got) == want


def test_report_by_disease_follows_the_diseases_own_forecasts(spark, sf001, counts):
    usual = {(r["clinic_id"], r["step"]): r for r in modelling.forecast_report(spark, sf001).collect()}
    own = {(r["clinic_id"], r["disease"], r["year"], r["month_num"]): r["value"]
           for r in modelling.forecast_by_disease_series(spark, sf001).collect()}
    recorded = {}
    for (clinic, _), c in counts.assign(key=counts["disease"].str.lower().str.rstrip(" ")).groupby(["clinic_id", "key"]):
        recorded.setdefault(clinic, {})[min(c["disease"], key=lambda d: d.encode())] = int(c["cases"].sum())
    got = {}
    for r in modelling.forecast_report_by_disease(spark, sf001).collect():
        got.setdefault((r["clinic_id"], r["step"]), []).append(r)
    assert set(got) == set(usual)
    for (clinic, step), rows in got.items():
        month = usual[clinic, step]
        for column in ("r2_pct", "mae", "rmse", "year", "month", "month_num", "predicted_cases"):
            assert all(r[column] == month[column] for r in rows)
        if step is None:
            continue
        values = {d: own.get((clinic, d, month["year"], month["month_num"]), 0.0) for d in recorded[clinic]}
        weights = {d: int(v * 1000 + 0.5) for d, v in values.items()}
        if not sum(weights.values()):
            weights = recorded[clinic]
        assert {r["disease"]: r["cases"] for r in rows} == ref.allocate(month["predicted_cases"], weights)
        assert all(close(r["series_value"], values[r["disease"]]) for r in rows)


def test_published_documents_carry_the_report(spark, sf001, counts):
    published = {r["clinic_id"]: r for r in modelling.publish_forecasts(spark, sf001, year_to=2026).collect()}
    months = {}
    for r in modelling.forecast_report(spark, sf001, year_to=2026).collect():
        months.setdefault(r["clinic_id"], {}).setdefault(r["step"], []).append(r)
    assert set(published) >= set(counts["clinic_id"])
    assert {c for c, r in published.items() if r["status"] == "ok"} == set(months)
    for clinic, steps in months.items():
        forecast = published[clinic]["forecast"]
        assert len(forecast) == len(steps)
        for element, (_, rows) in zip(forecast, sorted(steps.items())):
            assert (element["year"], element["monthnum"], element["predicted_cases"]) == (rows[0]["year"], rows[0]["month_num"], rows[0]["predicted_cases"])
            listed = sorted(((r["disease"], r["cases"]) for r in rows if r["disease"] is not None), key=lambda d: (-d[1], d[0].encode()))
            assert [tuple(d) for d in element["diseases"]] == listed
    early = modelling.publish_forecasts(spark, sf001, year_to=2017)
    assert {r["status"] for r in early.collect()} <= {"no_history", "too_short", "bad_horizon"}


def test_forecasts_that_grow_beyond_a_long_are_published(spark, tmp_path):
    # Made-up counts: an outbreak that doubles every month until the clinic stops reporting.
    months = [(2018 + i // 12, ref.MONTHS[i % 12], i % 12 + 1, "Rainy" if 6 <= i % 12 + 1 <= 11 else "Sunny", i) for i in range(14)]
    counts = pd.DataFrame([(1, *month, disease, share * 2 ** i) for *month, i in months for disease, share in (("flu", 1), ("measles", 2))],
                          columns=["clinic_id", "year", "month", "month_num", "weather", "disease", "cases"])
    spark.createDataFrame(counts.assign(id=counts.index)).select(TABLES["disease_counts"].names).withColumns(
        {c: F.col(c).cast("int") for c in ("year", "month_num")}).write.parquet(f"{tmp_path}/disease_counts.parquet")
    spark.createDataFrame([], TABLES["clinics"]).write.parquet(f"{tmp_path}/clinics.parquet")
    series = ref.series_of(counts)
    labels, X, y = ref.feature_matrix(series)
    want = ref.recursive(ref.fit(X, y), labels, [float(v) for v in series["total_cases"]], ref.grid_to_year_end(2019, 2, 2026))
    [published] = modelling.publish_forecasts(spark, str(tmp_path), year_to=2026).collect()
    assert published["status"] == "ok" and len(published["forecast"]) == len(want)
    for got, (year, month_num, value, _) in zip(published["forecast"], want):
        assert (got["year"], got["monthnum"]) == (year, month_num)
        assert close(got["predicted_cases"], min(value, 2 ** 63 - 1), 1e-4)
        assert {d["name"]: d["cases"] for d in got["diseases"]} == ref.allocate(got["predicted_cases"], ref.month_weights(counts, month_num))
    assert published["forecast"][-1]["predicted_cases"] == 2 ** 63 - 1
