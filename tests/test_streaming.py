"""Streaming jobs equal their batch counterparts across batches, late rows, replays and a restart."""

import pyarrow.parquet as pq
import pytest

from casewise.operators import corrections as cor
from casewise.operators import counts as cnt
from casewise.sources.tables import read_table
from casewise.streaming import jobs
from tests.compare import normalized


def split_files(src, dest, order_by, parts, repeat_last_rows=0, reverse_within=False):
    """Write ``src`` as ``parts`` files in ``order_by`` order; optionally repeat rows and shuffle order."""
    table = pq.read_table(src).sort_by(order_by)
    n = table.num_rows
    size = -(-n // parts)
    dest.mkdir(parents=True, exist_ok=True)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if reverse_within:
        chunks = chunks[::-1]
    for i, chunk in enumerate(chunks[:-1]):
        pq.write_table(chunk, dest / f"part-{i:03d}.parquet")
    last = chunks[-1]
    if repeat_last_rows:
        from pyarrow import concat_tables
        last = concat_tables([last, table.slice(0, repeat_last_rows)])
    return chunks, last


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_stream_case_counts_equals_batch_after_restart(spark, sf, tmp_path):
    src = f"{sf}/doctor_notes.parquet"
    inbox = tmp_path / "notes"
    # Newest notes first, oldest last: the final file holds the latest-arriving old months,
    # plus a redelivery of notes already counted.
    chunks, last = split_files(src, inbox, [("created_at", "descending")], 4, repeat_last_rows=50)
    root = str(tmp_path / "job")
    first = jobs.stream_case_counts(spark, sf, notes_path=str(inbox), root=root)
    assert first.count() > 0
    pq.write_table(last, inbox / "part-999.parquet")
    final = jobs.stream_case_counts(spark, sf, notes_path=str(inbox), root=root)
    batch = cnt.build_case_counts(read_table(spark, sf, "doctor_notes"), read_table(spark, sf, "screening_data"))
    assert normalized(final.collect()) == normalized(batch.collect())


def test_stream_monthly_totals_equals_batch(spark, sf, tmp_path):
    inbox = tmp_path / "notes"
    chunks, last = split_files(f"{sf}/doctor_notes.parquet", inbox, [("id", "ascending")], 3)
    pq.write_table(last, inbox / "part-999.parquet")
    got = jobs.stream_monthly_totals(spark, sf, notes_path=str(inbox), root=str(tmp_path / "job"))
    batch = (cnt.build_case_counts(read_table(spark, sf, "doctor_notes"), read_table(spark, sf, "screening_data"))
             .groupBy("clinic_id", "year", "month", "month_num", "weather").sum("cases"))
    assert normalized(got.collect()) == normalized(batch.collect())


def test_stream_corrected_counts_equals_batch_out_of_order(spark, sf, tmp_path):
    inbox = tmp_path / "changes"
    # Later changes arrive first, and one file is delivered again.
    chunks, last = split_files(f"{sf}/diagnosis_changes.parquet", inbox, [("seq", "ascending")], 4,
                               repeat_last_rows=20, reverse_within=True)
    root = str(tmp_path / "job")
    jobs.stream_corrected_counts(spark, sf, changes_path=str(inbox), root=root)
    pq.write_table(last, inbox / "part-999.parquet")
    got = jobs.stream_corrected_counts(spark, sf, changes_path=str(inbox), root=root)
    batch = cor.correct_case_counts(read_table(spark, sf, "disease_counts"),
                                    read_table(spark, sf, "diagnosis_changes"), read_table(spark, sf, "screening_data"))
    assert normalized(got.collect()) == normalized(batch.collect())


def test_stream_reschedules_equals_batch(spark, sf, tmp_path):
    inbox = tmp_path / "changes"
    chunks, last = split_files(f"{sf}/schedule_changes.parquet", inbox, [("seq", "descending")], 3,
                               repeat_last_rows=10)
    root = str(tmp_path / "job")
    jobs.stream_reschedules(spark, sf, changes_path=str(inbox), root=root)
    pq.write_table(last, inbox / "part-999.parquet")
    got = jobs.stream_reschedules(spark, sf, changes_path=str(inbox), root=root)
    batch = cnt.propagate_reschedules(read_table(spark, sf, "doctor_notes"), read_table(spark, sf, "schedule_changes"))
    assert normalized(got.collect()) == normalized(batch.collect())


STREAMS = {
    "doctor_notes": [(jobs.stream_case_counts, "notes_path"), (jobs.stream_monthly_totals, "notes_path")],
    "diagnosis_changes": [(jobs.stream_corrected_counts, "changes_path")],
    "schedule_changes": [(jobs.stream_reschedules, "changes_path")],
    "forecast_payloads": [(jobs.stream_forecast_documents, "payloads_path")],
}


@pytest.mark.parametrize("table,job,option", [(t, *j) for t, js in STREAMS.items() for j in js])
def test_streams_go_on_after_a_batch_without_rows(spark, data_root, tmp_path, table, job, option):
    small = str(data_root / "sf0.001")
    rows = pq.read_table(f"{small}/{table}.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(rows.slice(0, 0), inbox / "part-0.parquet")
    job(spark, small, root=str(tmp_path / "job"), **{option: str(inbox)}).count()
    pq.write_table(rows, inbox / "part-1.parquet")
    got = job(spark, small, root=str(tmp_path / "job"), **{option: str(inbox)})
    assert normalized(got.collect()) == normalized(job(spark, small).collect())
