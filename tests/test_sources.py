"""Loose CSV exports, forecast documents and column-choosing scans."""

import json

from casewise.operators import series as ser
from casewise.plans.reporting import import_count_files, run_import_month_sheets, select_year
from casewise.sources.tables import read_counts, read_versioned


def test_read_counts_picks_columns(spark, sf001):
    df = read_counts(spark, sf001, ["year", "month_num", "disease", "cases"])
    assert df.columns == ["year", "monthnum", "disease", "cases"]
    assert "month_num" in df._jdf.queryExecution().executedPlan().toString()


def test_select_year_and_rolling_without_current(spark, sf001):
    summary = spark.createDataFrame([(1, 2023, "a", 1), (1, 2024, "a", 2), (2, 2022, "b", 3)],
                                    "clinic_id long, year int, disease string, cases long")
    assert {tuple(r)[:2] for r in select_year(summary).collect()} == {(1, 2024), (2, 2022)}
    assert {tuple(r)[:2] for r in select_year(summary, 2023).collect()} == {(1, 2023)}
    m = spark.createDataFrame([(1, 2024, "M", i, "S", v, i) for i, v in enumerate([3, 6, 9, 12], start=1)],
                              "clinic_id long, year int, month string, month_num int, weather string, "
                              "total_cases long, step int")
    rolled = ser.add_rolling_means(m, ["clinic_id"], include_current=False).orderBy("month_num").collect()
    assert [r["roll3"] for r in rolled] == [None, 3.0, 4.5, 6.0]


def sheet(tmp_path, clinic: int, text: str) -> str:
    folder = tmp_path / "files" / f"clinic_id={clinic}"
    folder.mkdir(parents=True)
    (folder / "sheet.csv").write_text(text)
    return str(tmp_path / "files")


def test_count_files_of_any_width(spark, tmp_path):
    # Made-up exports: the year in column 33 of 35, and disease and cases in the last of 3000 columns.
    names = [f"x{i}" for i in range(32)] + ["Year", "month", "cases"]
    sheet(tmp_path, 1, ",".join(names) + "\n" + ",".join(["0"] * 32 + ["2021", "May", "7"]) + "\n")
    names = ["year", "month"] + [f"x{i}" for i in range(2996)] + ["Disease", "cases"]
    folder = sheet(tmp_path, 2, ",".join(names) + "\n" + ",".join(["2021", "May"] + [""] * 2996 + ["flu", "7"]) + "\n")
    got = import_count_files(spark, folder).select("clinic_id", "status", "year", "month_num", "disease", "cases").collect()
    assert {tuple(r) for r in got} == {(1, "ok", 2021, 5, None, 7), (2, "ok", 2021, 5, "flu", 7)}


def test_month_sheets_keep_names_and_report_bad_cells(spark, tmp_path):
    # Made-up sheets: a name with quotes and a line break, a name without letters, text, fractions and a column that is no month.
    sheet(tmp_path, 1, 'disease,2020-01,2020-12,total\n" a ""b"",\nÉ ",3,,9\n"",0,x,\nflu,2.5,4.0,\n')
    folder = sheet(tmp_path, 2, "disease,2021-13\nflu,1\n")
    run_import_month_sheets(spark, folder, str(tmp_path / "counts"), str(tmp_path / "rest"))
    counts = read_versioned(spark, str(tmp_path / "counts")).select("clinic_id", "disease", "year", "month", "weather", "cases").collect()
    assert {tuple(r) for r in counts} == {
        (1, ' a "b",\nÉ ', 2020, "January", "Cold", 3), (1, "", 2020, "January", "Cold", 0), (1, "flu", 2020, "December", "Cold", 4)}
    rest = read_versioned(spark, str(tmp_path / "rest")).select("clinic_id", "line", "column", "header", "text").collect()
    assert {tuple(r) for r in rest} == {(1, 2, 4, "total", "9"), (1, 3, 3, "2020-12", "x"), (1, 4, 2, "2020-01", "2.5"), (2, 2, 2, "2021-13", "1")}
