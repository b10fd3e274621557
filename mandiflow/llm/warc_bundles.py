"""Web archives as seekable Zstandard bundles.

A bundle holds WARC records in independent compressed frames, with the seek
table of the Zstandard seekable format at its end. An index maps each record
to its bundle, frame and place inside the frame, so one record costs one
small read. Payloads that occur again are written as revisits of the page
with the smallest id.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from time import gmtime, strftime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.files import read_part, write_new
from mandiflow.llm.tables import read, stored
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.session import run_dir, ship_package

#: Uncompressed bytes after which a frame, and a bundle, is closed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
#: Shorter payloads are always written in full.
LEAST_REVISIT_BYTES = 100

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists each frame's compressed and plain size."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(uri: str) -> list[tuple[int, int]]:
    """``(start, size)`` of each frame in a bundle."""
    count, _, magic = struct.unpack("<IBI", read_part(uri, -9))
    if magic != _SEEKABLE:
        raise ValueError(f"{uri} has no seek table")
    table, frames, at = read_part(uri, -9 - 8 * count, 8 * count), [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        frames.append((at, packed))
        at += packed
    return frames


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""), f"WARC-Payload-Digest: sha256:{digest}"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(frame: bytes) -> Iterator[dict]:
    """The records of a plain frame: page, full payload size and digest, type, and the page a revisit refers to."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in frame[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        payload = frame.index(b"\r\n\r\n", body, end) + 4
        page = lambda name: int(head[name][len("<urn:page:") : -1]) if name in head else None
        full = head["WARC-Type"] == "response"
        yield {
            "page_id": page("WARC-Record-ID"),
            "payload_bytes": end - payload if full else int(re.search(rb"Content-Length: (\d+)", frame[body:payload])[1]),
            "payload_digest": hashlib.sha256(frame[payload:end]).hexdigest() if full else head["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": head["WARC-Type"],
            "refers_to": page("WARC-Refers-To"),
        }
        at = end + 4


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        frames, sizes, index, frame, plain = [], [], [], [], 0

        def close_frame() -> None:
            nonlocal frame, plain
            packed = packer.compress(b"".join(r for _, r in frame))
            start, at = sum(s for s, _ in sizes), 0
            for page_id, record in frame:
                index.append((page_id, None, len(sizes), start, len(packed), at, len(record)))
                at += len(record)
            frames.append(packed)
            sizes.append((len(packed), at))
            frame, plain = [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal frames, sizes, index
            name = write_new(folder, ".warc.zst", b"".join(frames) + seek_table(sizes))
            columns = list(zip(*index, strict=True))
            columns[1] = [name] * len(index)
            frames, sizes, index = [], [], []
            types = [pa.int64(), pa.string(), pa.int32()] + 4 * [pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              names=[c.split()[0] for c in INDEX.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    record = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"], date)
                    frame.append((row["page_id"], record))
                    plain += len(record)
                    if plain >= FRAME_BYTES:
                        close_frame()
                        if sum(n for _, n in sizes) >= BUNDLE_BYTES:
                            yield close_bundle()
        if frame:
            close_frame()
        if frames:
            yield close_bundle()

    return write


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to bundles below ``folder`` and return their stored index.

    A null page counts as empty. Rows without a ``page_id`` are left out, since
    a record needs a name; repeated rows are written as often; other columns
    are ignored.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    named = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), "url", "html", F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).alias("size"))
    again = stored(named.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"), "warc")
    marked = named.join(bounded_broadcast(again), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("refers_to"))
    return stored(marked.mapInArrow(_writer(folder, strftime("%Y-%m-%dT%H:%M:%SZ", gmtime())), INDEX), "warc")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, frame by frame."""
    ship_package(index.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle in batch.column(0).to_pylist():
                for start, size in read_seek_table(bundle):
                    rows = list(records(unpacker.decompress(read_part(bundle, start, size))))
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())]))

    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(scan, RECORDS)


def read_record(bundle: str, frame_start: int, frame_bytes: int, record_start: int, record_bytes: int) -> bytes:
    """One record, found by its row of the index: reads its frame alone."""
    frame = zstandard.ZstdDecompressor().decompress(read_part(bundle, frame_start, frame_bytes))
    return frame[record_start : record_start + record_bytes]


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, and list the records as read back from them."""
    return read_bundles(write_bundles(read(spark, tables_dir, "pages"), run_dir(spark, "warc_bundles")))
