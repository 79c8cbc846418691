"""Worked small cases and properties of the operators, on rows the tests build."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewise.functions import code_of, disease_key, disease_of, month_number
from casewise.operators import corrections as cor
from casewise.operators import counts as cnt
from casewise.operators import forecast as fc
from casewise.operators import model as mdl
from casewise.operators.shares import allocate_largest_remainder


def allocate(spark, total, weights):
    totals = spark.createDataFrame([(1, total)], "g int, total long")
    w = spark.createDataFrame([(1, d, x, sum(weights.values())) for d, x in weights.items()],
                              "g int, disease string, weight long, weight_sum long")
    rows = allocate_largest_remainder(totals, w, group=["g"], on=["g"]).collect()
    return {r["disease"]: r["cases"] for r in rows}


def test_largest_remainder_examples(spark):
    assert allocate(spark, 283, {"a": 1, "b": 2, "c": 7}) == {"a": 28, "b": 57, "c": 198}
    assert allocate(spark, 10, {"a": 1, "b": 1, "c": 1}) == {"a": 4, "b": 3, "c": 3}
    assert allocate(spark, 0, {"a": 1, "b": 2}) == {"a": 0, "b": 0}


def test_large_weights_do_not_overflow(spark):
    big = 4_000_000_000_000_000
    out = allocate(spark, 1_000_003, {"a": big, "b": big + 1, "c": 7})
    assert sum(out.values()) == 1_000_003 and out["c"] == 0


def test_clamp_and_round_half_even(spark):
    df = spark.createDataFrame([(-3.2,), (2.5,), (3.5,), (0.5,)], "raw double")
    assert [r[0] for r in df.select(fc.clamp_and_round(F.col("raw"))).collect()] == [0, 2, 4, 0]


def test_clamp_and_round_beyond_a_long(spark):
    df = spark.createDataFrame([(2.0 ** 62,), (2.0 ** 63,), (1e30,), (math.inf,), (math.nan,)], "raw double")
    assert [r[0] for r in df.select(fc.clamp_and_round(F.col("raw"))).collect()] == [2 ** 62] + 4 * [2 ** 63 - 1]


def test_counts_and_ids_of_odd_notes(spark):
    # Made up for the test: a repeated note, codes, spellings, an empty name, and notes that don't count.
    notes = spark.createDataFrame(
        [(1, 10, "flu|J1"), (1, 10, "flu|J1"), (2, 10, "Flu |x"), (3, 11, ""), (4, 11, None), (5, 12, "flu"), (6, 99, "flu"),
         (7, 13, "|J1"), (8, None, "flu")], "id long, screening_id long, diagnosis string")
    encounters = spark.createDataFrame(
        [(10, 1, dt.datetime(2020, 1, 31, 23, 59, 59)), (11, 1, dt.datetime(2020, 2, 1)), (12, 1, None), (13, None, dt.datetime(1969, 2, 28))],
        "id long, clinic_id long, schedule_time timestamp_ntz")
    counts = cnt.build_case_counts(notes, encounters, keyed=True)
    assert sorted(counts.select("year", "month_num", "disease", "key", "cases", "clinic_id").collect()) == [
        (1969, 2, "", "", 1, None), (2020, 1, "Flu ", "flu", 3, 1), (2020, 2, "", "", 1, 1)]
    assert "key" not in cnt.build_case_counts(notes, encounters).columns
    stored = spark.createDataFrame([(7, 1, 2020, 2, " ")], "id long, clinic_id long, year int, month_num int, disease string")
    new = cnt.new_cells_with_ids(stored, counts.where("clinic_id = 1"))
    assert new.collect() == [(8, 1, 2020, "January", 1, "Sunny", "Flu ", 3)]


def test_replay_audit_of_odd_rows(spark):
    # Made up for the test: a cell stored twice, a row without a clinic, a change delivered twice, and one from a cell that isn't stored.
    counts = spark.createDataFrame(
        [(i, c, 2020, "January", 1, "Sunny", d, n) for i, c, d, n in [(1, 1, "flu", 0), (2, 1, "Flu ", 5), (3, None, "flu", 4)]],
        "id long, clinic_id long, year int, month string, month_num int, weather string, disease string, cases long")
    notes = spark.createDataFrame([(1, 10, "flu"), (2, 10, "cold"), (3, 10, "Mumps |B26"), (4, 10, "mumps")], "id long, screening_id long, diagnosis string")
    changes = spark.createDataFrame(
        [(1, "update", 1, 10, "flu", "gout")] * 2 + [(2, "update", 2, 10, "mumps", "gout")],
        "seq long, op string, note_id long, screening_id long, old_diagnosis string, new_diagnosis string")
    encounters = spark.createDataFrame([(10, 1, dt.datetime(2020, 1, 2))], "id long, clinic_id long, schedule_time timestamp_ntz")
    found = cor.replay_audit(counts, notes, changes, encounters)
    assert found.columns[3:] == ["disease_key", "replayed_cases", "recounted_cases", "floored", "gap"]
    assert {(r[0], *r[3:]) for r in found.collect()} == {
        (1, "flu", 5, 0, 1, 5), (1, "gout", 2, 2, 0, 0), (1, "mumps", 0, 2, 1, -2), (None, "flu", 4, 0, 0, 4)}


def test_month_names_any_case_not_abbreviated(spark):
    df = spark.createDataFrame([("march",), ("MARCH",), ("Mar",), (" June ",), (None,)], "m string")
    assert [r[0] for r in df.select(month_number("m")).collect()] == [3, 3, None, 6, None]


def test_disease_and_code(spark):
    # Diagnosis strings made up for the test.
    rows = [("Dengue",), ("dengue|A90",), ("|A90",), ("Flu|J10|extra",), (None,), (" Dengue \t",)]
    df = spark.createDataFrame(rows, "d string").select(
        disease_of("d").alias("disease"), code_of("d").alias("code"), disease_key(disease_of("d")).alias("key"))
    got = [tuple(r) for r in df.collect()]
    assert got == [("Dengue", None, "dengue"), ("dengue", "A90", "dengue"), ("", "A90", ""),
                   ("Flu", "J10", "flu"), (None, None, None), (" Dengue \t", None, " dengue \t")]


def test_median_fill_and_metrics(spark):
    rows = spark.createDataFrame([(1, [v], ["f"], 0) for v in (1.0, 2.0, 3.0, 4.0, None)],
                                 "k int, x array<double>, feature_names array<string>, total_cases long")
    assert mdl.training_medians(rows, ["k"]).collect()[0]["medians"] == [2.5]
    scored = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 5.0)], "k int, y double, prediction double")
    m = mdl.regression_metrics(scored, ["k"]).collect()[0]
    assert math.isclose(m["r2"], -1.0) and math.isclose(m["mae"], 2 / 3) and math.isclose(m["rmse"], math.sqrt(4 / 3))
    flat = spark.createDataFrame([(1, 2.0, 2.0), (1, 2.0, 2.0), (2, 2.0, 2.0), (2, 2.0, 3.0)],
                                 "k int, y double, prediction double")
    assert {r["k"]: r["r2"] for r in mdl.regression_metrics(flat, ["k"]).collect()} == {1: 1.0, 2: 0.0}


def _grid(spark, expr_of):
    df = spark.createDataFrame([(2025, 10), (2024, 12)], "y int, m int")
    out = df.select("y", "m", F.explode_outer(expr_of(F.col("y"), F.col("m"))).alias("g")).collect()
    res = {}
    for r in out:
        res.setdefault((r["y"], r["m"]), [])
        if r["g"] is not None:
            res[(r["y"], r["m"])].append((r["g"]["year"], r["g"]["month_num"], r["g"]["step"]))
    return res


def test_horizon_grids(spark):
    default = _grid(spark, lambda y, m: fc.grid_to_year_end(y, m, y))
    assert default[(2025, 10)] == [(2025, 10, 1), (2025, 11, 2), (2025, 12, 3)]
    assert default[(2024, 12)] == []
    ahead = _grid(spark, lambda y, m: fc.grid_to_year_end(y, m, y + 1))
    assert len(ahead[(2025, 10)]) == 15 and ahead[(2025, 10)][-1][:2] == (2026, 12)
    assert ahead[(2024, 12)][0][:2] == (2025, 1)
    nxt = _grid(spark, lambda y, m: fc.grid_next_months(y, m, 12))
    assert nxt[(2025, 10)][0][:2] == (2025, 11) and nxt[(2025, 10)][-1][:2] == (2026, 10)


COUNTS = "id long, clinic_id long, year int, month string, month_num int, weather string, disease string, cases long"
ENC = "id long, clinic_id long, schedule_time timestamp_ntz"
CHANGES = ("seq long, op string, note_id long, screening_id long, old_diagnosis string, new_diagnosis string, "
           "changed_at timestamp")


def test_merge_keeps_stored_spelling(spark):
    counts = spark.createDataFrame([(1, 1, 2024, "January", 1, "Sunny", "Flu", 2)], COUNTS)
    inc = spark.createDataFrame([(1, 2024, 1, "flu ", 1), (1, 2024, 1, "Cough", 2)],
                                "clinic_id long, year int, month_num int, disease string, cases long")
    rows = {(r["id"], r["disease"]): r["cases"] for r in cnt.merge_increments(counts, inc).collect()}
    assert rows == {(1, "Flu"): 3, (None, "Cough"): 2}


def test_corrections_floor_per_step_and_month(spark):
    t = dt.datetime(2024, 1, 5)
    counts = spark.createDataFrame([
        (1, 1, 2024, "January", 1, "Sunny", "a", 5), (2, 1, 2024, "February", 2, "Sunny", "a", 5),
        (3, 1, 2024, "January", 1, "Sunny", "z", 0)], COUNTS)
    enc = spark.createDataFrame([(10, 1, t), (11, 1, None)], ENC)
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame([
        (1, "update", 100, 10, "a", "b|X1", now),      # moves one case from a to b in January
        (2, "update", 100, 10, "b|X1", "b|X2", now),   # code only: nothing
        (3, "update", 101, 10, "z", "y", now),         # z is at 0: floor keeps it at 0
        (4, "update", 101, 10, "y", "z", now),         # then +1: z ends at 1, not 0
        (4, "update", 101, 10, "y", "z", now),         # a redelivered copy
        (5, "update", 102, 10, None, "a", now),        # from null: nothing
        (6, "insert", 103, 11, None, "a", now),        # encounter without time: nothing
    ], CHANGES)
    out = {(r["month_num"], r["disease"]): r["cases"]
           for r in cor.correct_case_counts(counts, changes, enc).collect()}
    assert out == {(1, "a"): 4, (2, "a"): 5, (1, "z"): 1, (1, "b"): 1, (1, "y"): 0}


@settings(max_examples=25, deadline=None)
@given(start=st.integers(0, 3), deltas=st.lists(st.sampled_from([-1, 1]), min_size=1, max_size=30),
       chunk=st.integers(1, 7))
def test_floored_scan_equals_sequential_replay(spark, start, deltas, chunk):
    x, floored = start, 0
    for d in deltas:
        floored += x + d < 0
        x = max(0, x + d)
    cell = (1, 2024, 1, "k")
    events = spark.createDataFrame([(*cell, i * 3 + 1, d, "K") for i, d in enumerate(deltas)],
                                   "clinic_id long, year int, month_num int, key string, seq long, delta int, disease string")
    starts = spark.createDataFrame([(*cell, start)], "clinic_id long, year int, month_num int, key string, x0 long")
    got = cor.floored_totals(cor.slice_summaries(events, chunk), starts).first()
    assert (got["cases"], got["floored"]) == (x, floored)


def test_reschedule_from_null_is_ignored(spark):
    notes = spark.createDataFrame([(1, 10, dt.datetime(2024, 1, 1))], "id long, screening_id long, schedule_time timestamp_ntz")
    changes = spark.createDataFrame([
        (1, 10, None, dt.datetime(2024, 3, 1)), (2, 10, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1))],
        "seq long, screening_id long, old_time timestamp_ntz, new_time timestamp_ntz")
    r = cnt.propagate_reschedules(notes, changes).collect()[0]
    assert r["schedule_time"] == dt.datetime(2024, 1, 1) and r["moved"] is False


def test_year_scope_lowers_every_month_of_the_year(spark):
    t = dt.datetime(2024, 1, 5)
    counts = spark.createDataFrame([
        (1, 1, 2024, "January", 1, "Sunny", "a", 5), (2, 1, 2024, "February", 2, "Sunny", "a", 5),
        (3, 1, 2023, "February", 2, "Sunny", "a", 5)], COUNTS)
    enc = spark.createDataFrame([(10, 1, t)], ENC)
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame([(1, "update", 100, 10, "a", "b", now)], CHANGES)
    by_month = {(r["year"], r["month_num"], r["disease"]): r["cases"]
                for r in cor.correct_case_counts(counts, changes, enc).collect()}
    by_year = {(r["year"], r["month_num"], r["disease"]): r["cases"]
               for r in cor.correct_case_counts(counts, changes, enc, scope="year").collect()}
    assert by_month == {(2024, 1, "a"): 4, (2024, 2, "a"): 5, (2023, 2, "a"): 5, (2024, 1, "b"): 1}
    assert by_year == {(2024, 1, "a"): 4, (2024, 2, "a"): 4, (2023, 2, "a"): 5, (2024, 1, "b"): 1}


def test_preview_has_the_first_rows_in_order(spark):
    from casewise.plans.reporting import preview_rows
    rows = spark.createDataFrame([(3, "c"), (1, "b"), (2, "a"), (1, "a")], "n int, t string").repartition(3)
    assert [tuple(r) for r in preview_rows(rows, ["n", "t"], 3).collect()] == [(1, "a"), (1, "b"), (2, "a")]
