"""Web archives: pages written as WARC records in Zstandard frames, and read back with all lengths and digests checked."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.warc_records import dictionary_frame, frames, page_record, parse_record
from casewise.session import work_dir

ARCHIVE_BYTES = 16 << 20
# The text writer needs a line end; an empty frame that decoders skip serves as one.
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little").decode() + "\0\0\0\0"
RECORD = ("record_id string, record_type string, warc_date string, target_uri string, payload binary, payload_bytes long, "
          "payload_digest string, refers_to string, problem string")


def train_dictionary(pages: DataFrame, most_pages: int = 500, most_characters: int = 1 << 14) -> bytes:
    """A compression dictionary from the start of some pages; empty if they are too few.  It changes sizes only."""
    some = pages.where("html <> ''").select(F.left("html", F.lit(most_characters))).limit(most_pages).collect()
    try:
        return zstandard.train_dictionary(1 << 16, [r[0].encode() for r in some]).as_bytes() if len(some) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None, least_revisit: int = 1000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as new archives of about 16 MB in ``folder``.

    A payload of ``least_revisit`` bytes or more that several pages have is
    stored once, with the largest page id; the other pages revisit it.  Null
    html is an empty payload.  Every archive starts with the dictionary, so each can be
    read alone.  Spark names the files; they are ordinary .warc.zst archives.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    words = train_dictionary(pages)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (hashed.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original")).alias("original"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(words) if words else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        parts, size = [], 0
        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                parts.append(compressor.compress(page_record(*page, stamp)))
                size += len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch({"archive": [b"".join([dictionary_frame(words), *parts])]})
                    parts, size = [], 0
        if parts:
            yield pa.record_batch({"archive": [b"".join([dictionary_frame(words), *parts])]})
    (rows.mapInArrow(work, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, with its file and offset.

    ``problem`` names the first rule that a record breaks: an unreadable
    frame (which ends its archive), a missing header field, or a length or digest
    that does not fit.  It is null for sound records.  A revisit has the size
    and digest of the payload that it refers to.  ``payloads=False`` leaves the
    payloads out after checking them.
    """
    fields = [f for f in RECORD.split(", ") if payloads or f != "payload binary"]
    schema = ", ".join(["file string", "frame_offset long", *fields])
    names = [f.split()[0] for f in fields]
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    arrow = pa.schema([("file", pa.string()), ("frame_offset", pa.int64()), *[(n, kinds.get(n, pa.string())) for n in names]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for at, record in frames(memoryview(content.as_buffer())):
                    found = parse_record(record)
                    rows.append({"file": path, "frame_offset": at} | {name: found[name] for name in names})
                    size += len(record or b"") if payloads else 100
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(work, schema)


def page_archives_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and list what the archives hold of each."""
    folder = f"{work_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"), folder)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")
