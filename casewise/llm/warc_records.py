"""WARC records in Zstandard frames: one frame per record, with a shared dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import zstandard

# Frames with these first four bytes are skipped by decoders; the last of them holds the dictionary.
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY = 0x184D2A5D
FRAME = 0xFD2FB528
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def dictionary_frame(dictionary: bytes) -> bytes:
    return DICTIONARY.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary if dictionary else b""


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """A page as an HTTP response, or as a revisit of page ``original``, whose payload is the same."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if original is None:
        block += payload
    else:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{original}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends; beyond the data if it is cut off."""
    if at + 5 > len(data):
        return len(data) + 1
    flags = data[at + 4]
    whole = flags >> 5 & 1
    end = at + 5 + (1 - whole) + (0, 1, 2, 4)[flags & 3] + (whole, 2, 4, 8)[flags >> 6]
    last = 0
    while not last:
        head = int.from_bytes(data[end:end + 3], "little")
        if end + 3 > len(data):
            return len(data) + 1
        last = head & 1
        end += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)
    return end + 4 * (flags >> 2 & 1)


def frames(data: memoryview) -> Iterator[tuple[int, bytes | None]]:
    """Offset and content of every record frame of an archive; None, and the end, where it can't be decoded."""
    at, decoder = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic in SKIPPABLE:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if magic == DICTIONARY and at == 0:
                words = bytes(data[8:end])
                if words[:4] == FRAME.to_bytes(4, "little"):
                    words = decoder.decompressobj().decompress(words)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
        else:
            end, record = frame_end(data, at) if magic == FRAME else len(data) + 1, None
            if end <= len(data):
                try:
                    record = decoder.decompressobj().decompress(data[at:end])
                except zstandard.ZstdError:
                    pass
            yield at, record
        at = end


def parse_record(record: bytes | None) -> dict:
    """Fields and payload of a record, and as ``problem`` the first rule that it breaks."""
    found = dict.fromkeys(("record_id", "record_type", "warc_date", "target_uri", "payload", "payload_bytes", "payload_digest", "refers_to", "problem"))
    if record is None:
        return found | {"problem": "unreadable frame"}
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    try:
        digest = base64.b32decode(digest).hex() or None
    except ValueError:
        digest = None
    address = lambda name: fields[name].strip("<>") if name in fields else None
    found |= {"record_id": address("warc-record-id"), "record_type": fields.get("warc-type"), "warc_date": fields.get("warc-date"),
              "target_uri": address("warc-target-uri"), "payload_digest": digest, "refers_to": address("warc-refers-to")}
    missing = [name for name in NEEDED if not fields.get(name)]
    if not blank or version not in ("WARC/1.0", "WARC/1.1") or missing:
        return found | {"problem": f"no {missing[0]}" if missing else "no WARC header"}
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return found | {"problem": "wrong record length"}
    if not fields.get("content-type", "").startswith("application/http"):
        return found
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    sizes = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    size = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    if found["record_type"] == "revisit":
        return found | {"payload_bytes": size}
    problem = "wrong payload length" if size not in (None, len(payload)) else None
    if digest and hashlib.sha1(payload).hexdigest() != digest:
        problem = "wrong payload digest"
    return found | {"payload": payload, "payload_bytes": len(payload), "problem": problem}
