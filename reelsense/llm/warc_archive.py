"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one file of independent Zstandard frames, each holding whole WARC
records, so that any Zstandard tool unpacks it to a plain WARC file.  Two
skippable frames end it: an index that maps the identifier of every record to its
frame and its place within the unpacked frame, and the seek table of the
Zstandard seekable format, which gives the sizes of all frames.  A reader finds a
record from the end of the file and unpacks one frame.

Pages whose payloads are equal and long enough are stored once: the page with the largest id
is a ``response``, the others are ``revisit`` records that refer to it and carry
only the HTTP header.

Defined results: a null payload counts as empty, a null url gives a record without a
target, control characters and spaces of a url are percent-encoded.  Rows that
repeat an id give records that repeat its identifier, and all those of the largest id
are responses.  A page without an id never counts as the largest of several.  An
empty table gives no bundle.  Columns other than the three named are not read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks
from reelsense.llm.text import once, text_or_empty
from reelsense.session import new_run_dir
from reelsense.sources.tables import read_table

ship_with_tasks(__name__)

SHARED_PAYLOAD_BYTES = 1000  # shorter payloads are stored again each time
FRAME_BYTES = 1 << 18  # of records before compression; a longer record has a frame of its own
BUNDLE_BYTES = 1 << 25  # of compressed frames
ARCHIVE_DATE = "1970-01-01T00:00:00Z"  # for pages whose fetch time is not known

# Numbers of the Zstandard seekable format; the last four bytes of a file tell that it has a seek table.
INDEX_FRAME, SEEK_TABLE_FRAME, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, b"\xb1\xea\x92\x8f"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string"


def with_originals(pages: DataFrame, folder: str, least_bytes: int = SHARED_PAYLOAD_BYTES) -> DataFrame:
    """``page_id, url, payload, digest, original_id`` of every page.

    ``original_id`` is the id of the page that stores an equal payload, null where the
    page stores its own.  Only digests are grouped; the groups of more than one page are
    written to ``folder``, so that their size decides how they are joined, and a payload
    that a third of all pages share is split over tasks.
    """
    payload = F.encode(text_or_empty("html"), "UTF-8")
    read = pages.select("page_id", "url", "html")
    content = F.when(F.octet_length(text_or_empty("html")) >= least_bytes, F.sha2(payload, 256))
    (read.select("page_id", content.alias("content")).where("content IS NOT NULL")
     .groupBy("content").agg(F.max("page_id").alias("original_id"), F.count(F.lit(1)).alias("n"))
     .where("n > 1").select(F.col("content").alias("shared"), "original_id").write.parquet(folder))
    shared = pages.sparkSession.read.schema("shared string, original_id long").parquet(folder)
    keyed = once(read, content=content)
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original_id")), F.col("original_id"))
    return (keyed.join(shared, keyed.content == shared.shared, "left")
            .select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                    original.alias("original_id")))


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                date: str = ARCHIVE_DATE) -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = re.sub(r"[\x00-\x20\x7f-\x9f\u2028\u2029]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url or "")
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A bundle under construction."""

    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []  # of each frame: compressed and plain
        self.places: dict[str, list[tuple[int, int]]] = {}
        self.open = bytearray()
        self.bytes = 0

    def add(self, record_id: str, record: bytes) -> None:
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._close_frame()
        self.places.setdefault(record_id, []).append((len(self.frames), len(self.open)))
        self.open += record

    def _close_frame(self) -> None:
        self._append(zstandard.ZstdCompressor().compress(bytes(self.open)), len(self.open))
        self.open = bytearray()

    def _append(self, frame: bytes, plain: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), plain))
        self.bytes += len(frame)

    def finish(self) -> bytes:
        if self.open:
            self._close_frame()
        index = zstandard.ZstdCompressor().compress(json.dumps(self.places).encode())
        self._append(struct.pack("<II", INDEX_FRAME, len(index)) + index, 0)
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        table += SEEKABLE_MAGIC
        return b"".join(self.frames) + struct.pack("<II", SEEK_TABLE_FRAME, len(table)) + table


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame before the seek table, from the table at the end of the file."""
    if bundle[-4:] != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    count = struct.unpack("<I", bundle[-9:-5])[0]
    sizes = struct.unpack(f"<{2 * count}I", bundle[-9 - 8 * count:-9])[::2]
    start, places = 0, []
    for size in sizes:
        places.append((start, start + size))
        start += size
    return places


def find_records(bundle: bytes, record_id: str) -> list[dict]:
    """The records with an identifier; unpacks the index and one frame for each record."""
    *frames, (start, end) = frame_places(bundle)
    index = json.loads(zstandard.ZstdDecompressor().decompress(bundle[start + 8:end]))
    found = []
    for frame, offset in index.get(record_id, []):
        plain = zstandard.ZstdDecompressor().decompress(bundle[slice(*frames[frame])])
        found.append(parse_record(plain, offset)[0])
    return found


def parse_record(plain: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and where the next one starts; ``payload`` is None in a revisit."""
    body = plain.index(b"\r\n\r\n", at) + 4
    fields = dict(line.split(": ", 1) for line in plain[at:body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    content = plain.index(b"\r\n\r\n", body, end) + 4
    length = int(re.search(rb"\r\nContent-Length: (\d+)", plain[body:content])[1])
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = None if revisit else plain[content:end]
    if payload is not None and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "record_type": fields["WARC-Type"],
        "url": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"][1:-1] if revisit else None,
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }, end + 4


def write_archives(pages: DataFrame, folder: str, bundle_bytes: int = BUNDLE_BYTES, date: str = ARCHIVE_DATE) -> None:
    """Writes the pages that ``with_originals`` gives as bundles into a new ``folder``.

    Each task fills bundles one after the other and holds one at a time.  Spark's text
    writer puts them on any file system and commits whole files: one row to a file, with
    the last four bytes of the seek table as the line end that the writer adds to a row.
    """

    def bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = Bundle()
        for batch in batches:
            for record_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                bundle.add(record_id, warc_record(record_id, url, payload, digest, refers_to, date))
                if bundle.bytes >= bundle_bytes:
                    yield pd.DataFrame({"bundle": [bundle.finish().removesuffix(SEEKABLE_MAGIC)]})
                    bundle = Bundle()
        if bundle.places:
            yield pd.DataFrame({"bundle": [bundle.finish().removesuffix(SEEKABLE_MAGIC)]})

    def name(column: str) -> F.Column:
        return F.concat(F.lit("page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))

    records = pages.select(name("page_id"), "url", "payload", "digest",
                           F.when(F.col("original_id").isNotNull(), name("original_id")))
    (records.mapInPandas(bundles, "bundle binary").select(F.col("bundle").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEKABLE_MAGIC.decode("latin-1")).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the bundles in ``folder``; payloads are checked against their digests and left out."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle in batch["content"]:
                for start, end in frame_places(bundle)[:-1]:
                    plain, at, rows = zstandard.ZstdDecompressor().decompress(bundle[start:end]), 0, []
                    while at < len(plain):
                        row, at = parse_record(plain, at)
                        del row["payload"]
                        rows.append(row)
                    yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(records, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all web pages and reads the archives back: one row for each page."""
    folder = new_run_dir(spark, "warc_archive")
    write_archives(with_originals(read_table(spark, data_dir, "pages"), folder + "/shared_payloads"), folder + "/bundles")

    def page_id(column: str) -> F.Column:
        return F.expr(f"try_cast(substring({column}, 6) AS bigint)")

    return read_archives(spark, folder + "/bundles").select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "url")
