"""Archives are read back whole, by this reader and by a plain decoder, and damage is found."""

import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from casewise.llm.warc_records import dictionary_frame, frame_end, frames, page_record, parse_record
from casewise.llm.web_archives import page_archives_report, read_archives, write_archives

COLUMNS = "page_id long, url string, html string"


def test_archives_are_read_back(spark, tmp_path):
    # Made-up pages: copies above and below the size for revisits, nulls, a repeated row, a header break in an address, and long text.
    long = "<p>é</p>\r\n\r\n" * 100
    rows = [(i, f"http://a.example/{i}", f"<html>page {i} {'word ' * (i % 50)}</html>") for i in range(200)]
    rows += [(300, "http://a.example/", long), (301, None, long), (302, "x y\r\nWARC-Type: z", long), (303, "u", "short"), (304, "u", "short"),
             (305, "u", None), (None, "u", ""), (306, "u", "z" * 3_000_000), (306, "u", "z" * 3_000_000)]
    write_archives(spark.createDataFrame(rows, COLUMNS).withColumn("digest", F.lit("clash")), str(tmp_path / "warc"))
    got = read_archives(spark, str(tmp_path / "warc")).drop("file", "frame_offset").collect()
    assert len(got) == len(rows) and all(r["problem"] is None for r in got)
    payloads = {(r["record_id"], bytes(r["payload"])) for r in got if r["record_type"] == "response"}
    assert payloads == {(f"urn:page:{i}", (html or "").encode()) for i, _, html in rows if i not in (300, 301)}
    revisits = {(r["record_id"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in got if r["record_type"] == "revisit"}
    assert revisits == {(f"urn:page:{i}", "urn:page:302", len(long.encode()), hashlib.sha1(long.encode()).hexdigest()) for i in (300, 301)}


def test_pages_report(spark, data_root):
    for folder in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()
        largest = {}
        for r in pages:
            largest[r["html"] or ""] = max(largest.get(r["html"] or "", -1), r["page_id"])
        want = []
        for r in pages:
            payload = (r["html"] or "").encode()
            original = largest[r["html"] or ""] if len(payload) >= 1000 else r["page_id"]
            want.append((r["page_id"], len(payload), hashlib.sha1(payload).hexdigest(), "response" if original == r["page_id"] else "revisit",
                         None if original == r["page_id"] else original, None))
        assert sorted(tuple(r) for r in page_archives_report(spark, str(data_root / folder)).collect()) == sorted(want)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], COLUMNS), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).isEmpty()


@pytest.fixture(scope="module")
def record():
    return page_record(7, "http://a.example/", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")


@pytest.mark.parametrize("old,new,problem", [
    (b"payload\r\n\r\n", b"payl0ad\r\n\r\n", "wrong payload digest"), (b"payload\r\n\r\n", b"payloads\r\n\r\n", "wrong record length"),
    (b"WARC/1.1", b"WARC/9.9", "no WARC header"), (b"WARC-Date", b"WARC-Data", "no warc-date"), (b"Length: 7", b"Length: 8", "wrong payload length")])
def test_damaged_records_are_named(record, old, new, problem):
    assert parse_record(record)["problem"] is None
    assert parse_record(record.replace(old, new))["problem"] == problem


@pytest.mark.parametrize("size", [0, 1, 300, 70_000, 400_000])
def test_frames_end_where_the_next_one_starts(record, size):
    for options in ({}, {"write_checksum": True}, {"write_content_size": False}):
        for content in (b"a" * size, hashlib.shake_256(b"x").digest(size)):
            frame = zstandard.ZstdCompressor(**options).compress(content)
            assert frame_end(memoryview(frame + b"rest"), 0) == len(frame)
            archive = dictionary_frame(zstandard.compress(b"words" * 9)) * 0 + frame + frame[:-1]
            found = list(frames(memoryview(archive)))
            assert found[0] == (0, content) and found[1:] == [(len(frame), None)]
