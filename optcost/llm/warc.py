"""Web archives as seekable Zstandard bundles: WARC records in independent frames, with a seek table at the end."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost.session import shared_folder, stage

# Magic numbers of the seekable format: the skippable frame that holds the table, and the file's last four bytes.
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_NAMES = ["record_id", "bundle", "frame", "offset", "length"]
INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
RECORD_NAMES = ["record_id", "record_type", "refers_to", "digest", "payload"]
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, digest string, payload binary"


def warc_record(record_id: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    body = b"" if refers_to else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    lines.append(f"Content-Length: {len(http) + len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[str, str, str | None, str, bytes]:
    """Record id, type, the id it refers to, the payload's digest as stated, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    refers_to = fields.get("WARC-Refers-To")
    refers_to = refers_to and refers_to[1:-1]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], refers_to, digest, block.partition(b"\r\n\r\n")[2]


class BundleWriter:
    """Appends records to a stream; each frame can be decompressed without the others."""

    def __init__(self, out, frame_bytes: int):
        self.out, self.frame_bytes = out, frame_bytes
        self.pending, self.size, self.frames = [], 0, []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame number and its offset in the decompressed frame."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self.flush()
        at = len(self.frames), self.size
        self.pending.append(record)
        self.size += len(record)
        return at

    def flush(self) -> None:
        if self.pending:
            frame = self.compressor.compress(b"".join(self.pending))
            self.out.write(frame)
            self.frames.append((len(frame), self.size))
            self.pending, self.size = [], 0

    def finish(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC:
            raise ValueError("not a seekable bundle")
        self.frames, start = [], 0
        for packed, full in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
            self.frames.append((start, packed, full))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=full)


def write_bundles(
    records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", frame_bytes: int = 1 << 20
) -> DataFrame:
    """Write ``records`` (record_id, url, payload, digest, refers_to) as bundles in ``folder``, one per task.

    Returns the index: ``record_id``, ``bundle`` (file name), ``frame``,
    ``offset`` and ``length`` in the decompressed frame.  ``folder`` may be on
    any store that pyarrow can reach by URI and must be shared.  Each attempt
    of a task writes a file of its own, so a lost executor never damages a
    finished one; files that the index does not name are leftovers of lost
    attempts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = BundleWriter(out, frame_bytes)
            while first is not None:
                rows = []
                for r in first.to_pylist():
                    record = warc_record(r["record_id"], r["url"], date, (r["payload"] or "").encode(), r["digest"], r["refers_to"])
                    rows.append((r["record_id"], name, *writer.add(record), len(record)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], INDEX_NAMES)
                first = next((b for b in batches if b.num_rows), None)
            writer.finish()

    return stage(records.select("record_id", "url", "payload", "digest", "refers_to").mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names (any part of what :func:`write_bundles` returned).

    Returns ``record_id``, ``record_type``, ``refers_to``, ``digest`` (as the
    record states it) and ``payload``, empty for revisits.  Only the frames that hold wanted records are read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        bundle, opened, number, frame = None, None, None, b""
        for batch in batches:
            rows, size = [], 0
            for r in batch.to_pylist():
                if r["bundle"] != bundle:
                    bundle, number = r["bundle"], None
                    opened = BundleReader(store.open_input_file(f"{path}/{bundle}"))
                if r["frame"] != number:
                    number = r["frame"]
                    frame = opened.frame(number)
                rows.append(parse_record(frame[r["offset"] : r["offset"] + r["length"]]))
                size += r["length"]
                if size > 16 << 20:
                    yield _records(rows)
                    rows, size = [], 0
            if rows:
                yield _records(rows)

    def _records(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], RECORD_NAMES)

    in_order = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return in_order.mapInArrow(read, RECORD_SCHEMA)


def record_id(page_id) -> F.Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))


def archive_pages(pages: DataFrame, folder: str | None = None, least_revisit: int = 100) -> tuple[DataFrame, str]:
    """Archive ``pages`` (page_id, url, html) in bundles; returns their index and folder.

    Of pages with equal html of at least ``least_revisit`` bytes, those with
    the smallest page_id are written in full and the others as revisits of
    it.  Null html is an empty payload.  Null ids share one record id and never
    are what a revisit refers to.
    """
    folder = folder or shared_folder(pages.sparkSession, "warc")
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    shared = keyed.where(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(
        F.count("*").alias("n"), F.min("page_id").alias("first")
    )
    shared = stage(shared.where("n > 1 AND first IS NOT NULL").select("digest", "first"), "repeated-payloads")
    refers_to = F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")), record_id(F.col("first")))
    records = keyed.join(shared, "digest", "left").select(
        record_id(F.col("page_id")).alias("record_id"), "url", "payload", "digest", refers_to.alias("refers_to")
    )
    return write_bundles(records, folder), folder


def describe_records(records: DataFrame) -> DataFrame:
    """Size and digest of each record's full payload: ``record_id``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest``, taken for a revisit from the response it refers to."""
    size, digest = F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    read = stage(records.select("record_id", "record_type", "refers_to", "digest", size, digest), "warc-records")
    revisited = read.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("target"), F.col("digest").alias("stated")).distinct()
    same = (F.col("record_id") == F.col("target")) & (F.col("payload_digest") == F.col("stated"))
    responses = read.where("record_type = 'response'").join(revisited, same).groupBy("target", "stated").agg(
        F.max("payload_bytes").alias("full_bytes")
    )
    revisits = (F.col("refers_to") == F.col("target")) & (F.col("digest") == F.col("stated"))
    return read.join(responses, revisits, "left").select(
        "record_id",
        "record_type",
        "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(F.col("full_bytes")).alias("payload_bytes"),
        F.when(F.col("refers_to").isNull(), F.col("payload_digest")).otherwise(F.col("stated")).alias("payload_digest"),
    )
