"""Web archives in seekable Zstandard bundles.

Records are WARC 1.1 text. A bundle groups them into independent Zstandard frames of
about ``FRAME_BYTES`` and ends with the format's seek table, so any Zstandard tool reads
the whole file and this module reads single frames. An index row maps each record to its
bundle, its frame and its place inside the uncompressed frame.

A payload that several pages share is stored once, in the record of the page with the
largest id; the other pages get ``revisit`` records that refer to it.

Tasks write each bundle under a name of its own, and only bundles named in the written
index count. So a task that runs twice leaves an unused file, never a wrong record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.session import write_step

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20

#: Numbers of the seekable format: skippable frame, seek table footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id long, bundle string, frame long, at long, size long"
RECORD = "record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def record(page: int, url: str | None, payload: bytes, size: int, digest: str, first: int, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` without the payload if another page's record holds it."""
    revisit = first != page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target or 'about:blank'}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record, as ``read_records`` returns them.

    Raises if a response's payload hasn't the length and digest that its headers name.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][len("<urn:page:"):-1])
    revisit = fields["WARC-Type"] == "revisit"
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
    if not revisit:
        named, digest, size = (digest, size), base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        if named != (digest, size):
            raise ValueError(f"The payload of record {fields['WARC-Record-ID']} is damaged: {size} bytes with digest {digest}, not {named}")
    return {
        "record_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To") if revisit else None,
        "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload,
    }


class Bundle:
    """A bundle being written: full frames go out at once, the seek table at the end."""

    def __init__(self, folder: str):
        system, path = open_folder(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames, self.held, self.size, self.written = [], [], 0, 0
        self.pack = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame number and place of the record in it."""
        place = len(self.frames), self.size
        self.held.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.flush()
        return place

    def flush(self) -> None:
        if self.held:
            packed = self.pack.compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.held, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()


def frame_offsets(file) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the seek table at the file's end."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("The file has no seek table")
    file.seek(end - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    offsets, at = [], 0
    for size in sizes:
        offsets.append((at, size))
        at += size
    return offsets


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page, url, payload, size, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or Bundle(folder)
                data = record(page, url, payload, size, base64.b32encode(bytes.fromhex(digest)).decode(), first, date)
                rows.append((page, bundle.name, *bundle.add(data), len(data)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*rows, strict=True)], ["record_id", "bundle", "frame", "at", "size"])
        if bundle:
            bundle.close()
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record for each page into bundles under ``folder``; returns the index, written there too.

    Null payloads count as empty. Payloads under ``least_bytes`` are never revisits. Rows
    without an id are left out. Of rows that share the largest id, each has its response.
    """
    system, path = open_folder(f"{folder}/bundles")
    system.create_dir(path, recursive=True)
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "utf-8")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"),
    ).withColumns({"bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    first = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page").alias("first"))
    stored = rows.join(first, "digest", "left").withColumn("first", F.coalesce("first", "page"))
    kept = F.when(F.col("first") == F.col("page"), F.col("payload")).alias("payload")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = stored.select("page", "url", kept, "bytes", "digest", "first").mapInArrow(_write(f"{folder}/bundles", date), INDEX)
    return write_step(index, folder, "index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        names = [f.split()[0] for f in RECORD.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(n, kinds[f.split()[1]]) for n, f in zip(names, RECORD.split(", "), strict=True)])
        unpack, name, number, file, data = zstandard.ZstdDecompressor(), None, None, None, b""
        for batch in batches:
            records, held = [], 0
            for bundle, frame, at, size in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "at", "size")), strict=True):
                if bundle != name:
                    file = system.open_input_file(f"{path}/{bundle}")
                    offsets, name, number = frame_offsets(file), bundle, None
                if frame != number:
                    file.seek(offsets[frame][0])
                    data, number = unpack.decompress(file.read(offsets[frame][1])), frame
                records.append(parse(data[at:at + size]))
                held += size
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, held = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)
    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The indexed records, read frame by frame; ``payload`` is null for revisits.

    The index is small and the bundles are not, so the number of tasks is set here
    rather than by the size of the index.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(tasks, "bundle").sortWithinPartitions("bundle", "frame", "at").mapInArrow(_read(f"{folder}/bundles"), RECORD)
