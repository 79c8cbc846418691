"""Tables kept by micro-batches: merges, repeated batches and restarts; and live counts from three streams."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from casewise.operators.counts import build_case_counts
from casewise.plans.modelling import refreshed_notes
from casewise.streaming.live import live_case_counts
from casewise.streaming.store import KeyedTable
from tests.compare import normalized


def table(spark, path):
    return KeyedTable(spark, str(path), StructType.fromDDL("k long, v long"), ["k"], merge_every=3)


def test_reads_stay_bounded_and_batches_can_be_repeated(spark, tmp_path):
    # Made-up batches that overwrite each other's keys.
    kept, want = table(spark, tmp_path), {}
    rows = lambda values: spark.createDataFrame(list(values.items()), "k long, v long")
    for batch in range(9):
        before = dict(want)
        for attempt in range(2 if batch % 4 == 1 else 1):
            assert {tuple(r) for r in kept.rows(batch).collect()} == set(before.items())
            assert normalized(kept.write(rows({batch: batch, batch % 3: -batch}), batch).collect()) == normalized({batch: batch, batch % 3: -batch}.items())
        want |= {batch: batch, batch % 3: -batch}
        assert len(kept._needed(None)) <= 4
    assert {tuple(r) for r in kept.rows().collect()} == set(want.items()) and kept.superseded()


def test_a_merge_that_was_cut_short_is_made_up_for(spark, tmp_path, monkeypatch):
    kept = table(spark, tmp_path)
    write = KeyedTable._write

    def failing(self, rows, kind, batch):
        if kind == "full":
            (tmp_path / f"kind=full/batch={batch}/attempt=0").mkdir(parents=True)
            raise OSError("made up for the test")
        return write(self, rows, kind, batch)
    monkeypatch.setattr(KeyedTable, "_write", failing)
    for batch in range(3):
        kept.write(spark.createDataFrame([(batch, 1)], "k long, v long"), batch)
    with pytest.raises(OSError):
        kept.write(spark.createDataFrame([(3, 1)], "k long, v long"), 3)
    monkeypatch.setattr(KeyedTable, "_write", write)
    kept.write(spark.createDataFrame([(3, 1)], "k long, v long"), 3)
    assert len(kept._needed(None)) == 1 and sorted(tuple(r) for r in kept.rows().collect()) == [(i, 1) for i in range(4)]


def test_live_counts_in_any_order_with_restarts(spark, data_root, tmp_path, monkeypatch):
    small, draw = str(data_root / "sf0.001"), random.Random(4)
    parts = []
    for name in ("doctor_notes", "diagnosis_changes", "schedule_changes"):
        rows = pq.read_table(f"{small}/{name}.parquet")
        order = draw.sample(range(rows.num_rows), rows.num_rows)
        cuts = [0, rows.num_rows // 5, rows.num_rows // 2, rows.num_rows]
        parts.append((name, [rows.take(order[max(a - 9, 0):b]) for a, b in zip(cuts, cuts[1:])]))
        (tmp_path / "inbox" / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(rows.slice(0, 0), tmp_path / "inbox" / f"{name}.parquet" / "none.parquet")
    run = lambda: live_case_counts(spark, small, str(tmp_path / "inbox"), str(tmp_path / "live"), merge_every=2)
    # The changes of a note may arrive long before it.
    for step, (which, part) in enumerate([(1, 0), (0, 0), (2, 1), (1, 2), (0, 2), (2, 0), (1, 1), (0, 1), (2, 2)]):
        name, pieces = parts[which]
        pq.write_table(pieces[part], tmp_path / "inbox" / f"{name}.parquet" / f"{step}.parquet")
        if step == 4:
            with monkeypatch.context() as patch:
                write = KeyedTable.write

                def failing(self, rows, batch):
                    if self.path.endswith("spellings"):
                        raise OSError("made up for the test")
                    return write(self, rows, batch)
                patch.setattr(KeyedTable, "write", failing)
                with pytest.raises(Exception):
                    run()
        if step % 2 == 0:
            got = run()
    assert normalized(got.collect()) == normalized(build_case_counts(*refreshed_notes(spark, small)).collect())
