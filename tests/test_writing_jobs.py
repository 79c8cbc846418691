"""Jobs that write tables: what they publish can be read back and is complete."""

import json

import pytest

from casewise.__main__ import main
from casewise.operators.shares import allocate_largest_remainder
from casewise.plans import counting, modelling, reporting
from casewise.sources.tables import read_versioned
from tests.compare import normalized


def test_audit_writes_every_failing_row(spark, data_root, tmp_path):
    odd = str(data_root / "odd")
    main(["run_integrity_audit", "--data", odd, "--out", str(tmp_path / "summary"), str(tmp_path / "rows")])
    summary = {r["check_name"]: r["failures"] for r in read_versioned(spark, str(tmp_path / "summary")).collect()}
    rows = {r["check_name"]: r["count"] for r in read_versioned(spark, str(tmp_path / "rows")).groupBy("check_name").count().collect()}
    orphans = {k: v for k, v in summary.items() if k.startswith("orphan:") and v}
    assert orphans and all(rows[k] == v for k, v in orphans.items())


@pytest.mark.parametrize("weights,total", [
    ([4999999, 2500000, 2500001], 2), ([10**12, 1, 10**12 - 7], 12345), ([333333333333, 333333333334, 1], 999999)])
def test_split_is_exact_for_large_weights(spark, weights, total):
    w = sum(weights)
    parts = [total * x // w for x in weights]
    order = sorted(range(len(weights)), key=lambda i: (-(total * weights[i] % w), i))
    for i in order[:total - sum(parts)]:
        parts[i] += 1
    rows = spark.createDataFrame([(1, str(i), x, w) for i, x in enumerate(weights)], "c long, disease string, weight long, weight_sum long")
    got = allocate_largest_remainder(spark.createDataFrame([(1, total)], "c long, total long"), rows, ["c"], ["c"])
    assert [r["cases"] for r in got.orderBy("disease").collect()] == parts


def test_report_reaches_the_requested_year(spark, data_root):
    sf = str(data_root / "sf0.001")
    usual = modelling.forecast_report(spark, sf)
    longer = modelling.forecast_report(spark, sf, year_to=2026)
    assert longer.agg({"year": "max"}).first()[0] == 2026
    assert set(normalized(usual.where("step is not null").collect())) <= set(normalized(longer.collect()))
    with pytest.raises(ValueError):
        modelling.forecast_report(spark, sf, year_to=2017)


@pytest.mark.parametrize("run,job", [
    (counting.run_build_case_counts, counting.build_case_counts), (counting.run_correct_case_counts, counting.correct_case_counts)])
def test_published_counts_are_the_job_result(spark, data_root, tmp_path, run, job):
    sf = str(data_root / "sf0.001")
    run(spark, sf, str(tmp_path / "counts"))
    want = job(spark, sf)
    assert normalized(read_versioned(spark, str(tmp_path / "counts")).select(want.columns).collect()) == normalized(want.collect())


def test_nightly_run_accounts_for_every_note(spark, data_root, tmp_path):
    sf = str(data_root / "sf0.001")
    counts, uncountable, too_short, report = (str(tmp_path / n) for n in ("counts", "uncountable", "too_short", "report"))
    modelling.run_refresh_forecasts(spark, sf, counts, uncountable, too_short, report)
    notes, _ = modelling.refreshed_notes(spark, sf)
    counted = read_versioned(spark, counts).agg({"cases": "sum"}).first()[0]
    assert counted + read_versioned(spark, uncountable).count() == notes.count()
    assert normalized(read_versioned(spark, report).collect()) == normalized(modelling.refresh_forecasts(spark, sf).collect())


def test_published_documents_are_one_json_object_each(spark, data_root, tmp_path):
    sf = str(data_root / "sf0.001")
    modelling.run_publish_forecasts(spark, sf, str(tmp_path / "documents"), str(tmp_path / "refused"), year_to=2026)
    documents = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "documents")).collect()]
    assert documents and all(d["metrics"] and d["forecast"] for d in documents)
    assert not {d["clinic_id"] for d in documents} & {r["clinic_id"] for r in read_versioned(spark, str(tmp_path / "refused")).collect()}


def test_import_reads_each_file_by_its_own_header(spark, tmp_path):
    # Made-up exports: own weather and a line break in a name; a date column; no year at all.
    files = {1: 'Year, month_num ,weather,disease,cases\n2020,3,RAINY,"a ""b"",\nc",2\n2020,3,rainy,"a ""b"",\nc",3\nx,3,Hot,d,1\n',
             2: "diagnosis,date,MonthNum\nflu,2021-12-01,12\n", 3: "month,disease,cases\nMarch,flu,3\n"}
    for clinic, text in files.items():
        folder = tmp_path / "files" / f"clinic_id={clinic}"
        folder.mkdir(parents=True)
        (folder / "export.csv").write_text(text)
    counts, refused, dropped = (str(tmp_path / n) for n in ("counts", "refused", "dropped"))
    reporting.run_import_count_files(spark, str(tmp_path / "files"), counts, refused, dropped)
    assert {tuple(r) for r in read_versioned(spark, counts).collect()} == {
        (1, 2020, 3, "Rainy", 'a "b",\nc', 5), (2, 2021, 12, "Cold", "flu", 1)}
    assert [tuple(r) for r in read_versioned(spark, refused).collect()] == [(3, "no_year")]
    assert [(r["year"], r["reason"]) for r in read_versioned(spark, dropped).collect()] == [("x", "unusable_year")]
