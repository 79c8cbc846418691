"""Plans whose work for a row must not grow with the table or with a fixed worst case."""

import re
from casewise.operators import series as ser
from casewise.operators.model import fit_models
from casewise.plans import counting, modelling, outlook, reporting


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_alerts_carry_no_lists_of_months(spark, sf001):
    assert "collect_" not in plan(reporting.outbreak_alerts(spark, sf001))


def test_models_are_fitted_from_whole_rows(spark):
    rows = spark.createDataFrame([(1, 2, [1.0, None], ["a", "b"]), (1, 4, [3.0, None], ["a", "b"])],
                                 "c long, total_cases long, x array<double>, feature_names array<string>")
    fitted = fit_models(rows, ["c"])
    assert not re.search("explode|Window", plan(fitted))
    row = fitted.first()
    assert (row["n_rows"], row["means"], row["intercept"]) == (2, [2.0, None], 3.0)
    # Standardised to -1 and 1, so 2 / (2 + alpha); a feature without any value has no say.
    assert [round(c, 9) for c in row["coefficients"]] == [round(2 / 3, 9), 0.0]


def test_earlier_origins_share_their_clinics_features(spark, sf001):
    monthly = outlook.series_table(outlook.read_table(spark, sf001, "disease_counts"), ["clinic_id"])
    errors = outlook.forecast_errors(monthly)
    assert errors.select("lead").distinct().count() == 12 and "Join" not in plan(errors)


def test_only_months_and_totals_are_gathered_for_models(spark, sf001):
    monthly = modelling.series_table(modelling.read_table(spark, sf001, "disease_counts"), ["clinic_id"])
    for current in (True, False):
        made = ser.training_samples(monthly, ["clinic_id"], current)
        assert "Window" not in plan(modelling.models_from(monthly, ["clinic_id"], current))
        rows = ser.feature_vector(ser.build_features(monthly, ["clinic_id"], current)).orderBy("clinic_id", "step").collect()
        want = {}
        for r in rows:
            want.setdefault((r["clinic_id"], *r["feature_names"]), []).append([float(r["total_cases"]), *r["x"]])
        assert {(r["clinic_id"], *r["feature_names"]): r["samples"] for r in made.collect()} == {k: v for k, v in want.items() if len(v) >= 6}


def test_models_are_fitted_when_only_part_of_them_is_used(spark, sf001):
    monthly = modelling.series_table(modelling.read_table(spark, sf001, "disease_counts"), ["clinic_id"])
    for _ in range(2):
        fitted = modelling.models_from(monthly, ["clinic_id"])
        assert "ArrowEvalPython" in plan(fitted.select("coefficients"))
        assert all(r["coefficients"] for r in fitted.select("coefficients").collect())


def test_notes_are_counted_once_for_new_ids(spark, sf001):
    assert "diagnosis" not in plan(counting.assign_ids(spark, sf001))


def test_a_replay_finds_its_totals_once(spark, sf001):
    assert "min_by" not in plan(counting.correction_replay_audit(spark, sf001))
