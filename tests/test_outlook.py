"""Forecast ranges and coherent forecasts against plain versions of the model and the rules."""

import math
from collections import defaultdict

import numpy as np
import pytest

from casewise.operators.quantiles import exact_quantiles
from casewise.operators.reconcile import reconcile
from casewise.plans import outlook
from casewise.sources.tables import read_table
from tests import numpy_model as ref


def made(history, grid):
    labels, X, y = ref.feature_matrix(history)
    return [value for _, _, value, _ in ref.recursive(ref.fit(X, y), labels, [float(v) for v in history["total_cases"]], grid)]


def test_forecast_ranges_against_refits(spark, sf001):
    counts = read_table(spark, sf001, "disease_counts").toPandas()
    early, late, forecasts = defaultdict(list), defaultdict(list), {}
    for clinic, rows in counts.groupby("clinic_id"):
        s = ref.series_of(rows)
        m = len(s)
        for o in range(max(12, m - 36), m):
            target = s.iloc[o:o + 12]
            values = made(s.iloc[:o].reset_index(drop=True), list(zip(target["year"], target["month_num"])))
            for lead, (actual, value) in enumerate(zip(target["total_cases"], values), 1):
                (early if o + lead <= m - 12 else late)[lead].append((actual - value) / math.sqrt(max(value, 1)))
        if m >= 12:
            forecasts[clinic] = made(s, ref.grid_next(int(s["year"].iloc[-1]), int(s["month_num"].iloc[-1])))
    got = {(r["clinic_id"], r["step"]): r for r in outlook.forecast_ranges(spark, sf001).collect()}
    assert len(got) == 12 * len(forecasts)
    for (clinic, step), r in got.items():
        value, errors = forecasts[clinic][step - 1], sorted(early[step])
        low, high = (errors[math.ceil(len(errors) * share / 100) - 1] for share in (10, 90))
        spread = math.sqrt(max(value, 1))
        inside = [low - 1e-9 <= e <= high + 1e-9 for e in late[step]]
        assert tuple(r)[4:] == pytest.approx((value, max(value + low * spread, 0), max(value + high * spread, 0), sum(inside) / len(inside)))


def test_exact_quantiles_of_ties_and_outliers(spark):
    # Made-up values: mostly equal, some far out, and a group of one.
    values = {1: [0.0] * 70 + [-1e6, 5.0, 5.1, 1e9] * 7 + [0.01, 0.02], 2: [3.5]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k int, v double")
    got = {tuple(r) for r in exact_quantiles(rows, ["k"], "v", {"low": 7, "mid": 50, "high": 93}).collect()}
    assert got == {(k, *(sorted(vs)[math.ceil(len(vs) * s / 100) - 1] for s in (7, 50, 93))) for k, vs in values.items()}


def check_best(cells: dict, own_rows: dict, own_columns: dict, own_all: float, values: dict):
    """No cell can move without making the weighted squares larger, which proves the only best solution."""
    over = lambda total, own: (total - own) / max(own, 1)
    rows, columns = defaultdict(float), defaultdict(float)
    for (r, c), v in values.items():
        rows[r] += v
        columns[c] += v
    for (r, c), v in values.items():
        slope = over(v, cells[r, c]) + over(rows[r], own_rows[r]) + over(columns[c], own_columns[c]) + over(sum(rows.values()), own_all)
        assert v >= 0 and slope >= -1e-4 and (v < 1e-9 or abs(slope) < 1e-4)


@pytest.mark.parametrize("seed", range(3))
def test_reconciled_cells_are_the_best(spark, seed):
    # Made-up forecasts that contradict each other, with zeros and totals far below their parts.
    draw = np.random.default_rng(seed)
    cells = {(r, c): float(draw.choice([0, 1, 50]) * draw.random()) for r in range(30) for c in "abcdefg" if draw.random() < 0.7}
    own_rows = {r: float(draw.choice([0, 30, 200]) * draw.random()) for r in range(30)}
    own_columns, own_all = {c: float(draw.choice([0, 500]) * draw.random()) for c in "abcdefg"}, float(seed * 300)
    rows = [(1, r, own_rows[r], [(c, cells[r, c]) for c in "abcdefg" if (r, c) in cells]) for r in own_rows]
    table = spark.createDataFrame(rows, "t long, r long, own double, cells array<struct<column:string,base:double>>").repartition(3)
    columns = spark.createDataFrame([(1, c, v) for c, v in own_columns.items()] + [(1, None, own_all)], "t long, column string, own double")
    values = {(r["r"], c["column"]): c["value"] for r in reconcile(table, columns, "t").collect() for c in r["cells"]}
    assert values.keys() == cells.keys()
    check_best(cells, own_rows, own_columns, own_all, values)


def test_coherent_forecasts(spark, sf001):
    counts = read_table(spark, sf001, "disease_counts").toPandas()
    counts["key"] = counts["disease"].str.lower().str.rstrip(" ")
    counts["at"] = counts["year"] * 12 + counts["month_num"] - 1
    latest = counts["at"].max()
    kept = counts.groupby(["clinic_id", "key"]).filter(lambda c: c["at"].nunique() >= 12 and c["at"].max() > latest - 12).copy()
    kept["weather"] = np.where(kept["month_num"].between(6, 11), "Rainy", "Sunny")
    kept["month"] = kept["month_num"].astype(str)
    got = {(r["clinic_id"], r["disease_key"], r["year"] * 12 + r["month_num"] - 1): (r["base_value"], r["value"]) for r in outlook.coherent_forecasts(spark, sf001).collect()}
    groups = [((clinic, key), c) for (clinic, key), c in kept.groupby(["clinic_id", "key"])] + [((clinic, None), c) for clinic, c in kept.groupby("clinic_id")]
    groups += [((None, key), c) for key, c in kept.groupby("key")] + [((None, None), kept)]
    assert len(got) == 12 * len(groups)
    for name, c in groups:
        s = ref.series_of(c)
        grid = [(i // 12, i % 12 + 1) for i in range(int(c["at"].max()) + 1, latest + 13)]
        assert [got[*name, y * 12 + m - 1][0] for y, m in grid[-12:]] == pytest.approx(made(s, grid)[-12:])
    for at in (latest + 1, latest + 12):
        here = {(r, c): v for (r, c, t), v in got.items() if t == at}
        part = lambda test, i: {(k if test is None else k[test]): v[i] for k, v in here.items() if (k[0] is not None, k[1] is not None) == {None: (True, True), 0: (True, False), 1: (False, True)}[test]}
        values = part(None, 1)
        check_best(part(None, 0), part(0, 0), part(1, 0), here[None, None][0], values)
        assert here[None, None][1] == pytest.approx(sum(values.values()))
        assert all(v == pytest.approx(sum(x for (r, _), x in values.items() if r == clinic)) for clinic, v in part(0, 1).items())
        assert all(v == pytest.approx(sum(x for (_, c), x in values.items() if c == key)) for key, v in part(1, 1).items())
