"""Approximate distinct patients stay within the promised error of the exact count."""

import duckdb

from casewise.plans.counting import approx_patients_per_month


def test_patients_within_five_percent(spark, sf001):
    got = {(r["clinic_id"], r["year"], r["month_num"]): (r["patients"], r["encounters"])
           for r in approx_patients_per_month(spark, sf001).collect()}
    exact = duckdb.sql(f"""
        SELECT clinic_id, year(schedule_time), month(schedule_time), count(DISTINCT user_id), count(*)
        FROM read_parquet('{sf001}/screening_data.parquet')
        WHERE schedule_time IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for clinic, year, month, distinct, n in exact:
        patients, encounters = got[(clinic, year, month)]
        assert encounters == n
        if distinct < 20:
            assert abs(patients - distinct) <= 1
        else:
            assert abs(patients - distinct) <= 0.05 * distinct
