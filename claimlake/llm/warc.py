"""Web archives in seekable Zstandard files.

Records are grouped into frames that decompress on their own. A seek table at
the end of each file gives the frames' sizes, and an index gives each record's
file, frame and offset in the decompressed frame, so one record is read without
the rest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.tables import written

FRAME_BYTES, FILE_BYTES = 1 << 20, 64 << 20
#: Frames that one task reads.
FRAMES = 64
#: Marks of the seekable format: a skippable frame, and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, record_id string, file string, frame int, frame_start long, frame_size long, offset long"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if local := re.match(r"(?:file:)?/+", path):
        return fs.LocalFileSystem(), "/" + path[local.end():]
    return fs.FileSystem.from_uri(path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that names the record with the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes one archive file frame by frame."""

    def __init__(self, folder: str):
        self.file = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = storage(self.file)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.frames, self.size = system.open_output_stream(path, compression=None), [], 0
        self.held, self.held_bytes = [], 0

    def add(self, key: tuple, data: bytes) -> list[tuple]:
        """Add a record; returns the index rows of a frame that this fills."""
        self.held.append((key, data))
        self.held_bytes += len(data)
        return self.end_frame() if self.held_bytes >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        if not self.held:
            return []
        data = b"".join(d for _, d in self.held)
        packed = zstandard.compress(data)
        rows, offset = [], 0
        for key, d in self.held:
            rows.append((*key, self.file, len(self.frames), self.size, len(packed), offset))
            offset += len(d)
        self.out.write(packed)
        self.frames.append((len(packed), len(data)))
        self.size, self.held, self.held_bytes = self.size + len(packed), [], 0
        return rows

    def close(self) -> list[tuple]:
        """End the last frame and append the seek table."""
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive every page (page_id, url, html) under ``folder``; returns the index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest page_id holds the payload and the others refer to it. NULL
    html is an empty payload and a NULL url an empty one. A page without an id
    is stored, under a random record id. Files of lost or repeated tasks stay
    behind unlisted: only what the index names belongs to the archive.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    hashes = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "sha1")
    first = written(hashes.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = hashes.join(first, "sha1").where("page_id > first").distinct()
    joined = pages.join(written(again), ["page_id", "sha1"], "left").drop("sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("file", pa.string()), ("frame", pa.int32()),
                            ("frame_start", pa.int64()), ("frame_size", pa.int64()), ("offset", pa.int64())])
        as_batch = lambda rows: pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        archive = None
        for batch in batches:
            for page_id, url, html, refers in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first"))):
                archive = archive or ArchiveWriter(folder)
                page_id, refers = page_id.as_py(), refers.as_py()
                name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
                data = record(name, url.as_py() or "", html.as_py().encode("utf-8", "replace"), None if refers is None else f"urn:page:{refers}", date)
                if rows := archive.add((page_id, name), data):
                    yield as_batch(rows)
                if archive.size >= FILE_BYTES:
                    yield as_batch(archive.close())
                    archive = None
        if archive:
            yield as_batch(archive.close())

    return written(joined.mapInArrow(write, INDEX))


def frames(file: str) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the file's seek table."""
    system, path = storage(file)
    with system.open_input_file(path) as f:
        end = f.size()
        count, _, mark = struct.unpack("<IBI", f.read_at(9, end - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{file} has no seek table")
        sizes = [x for x, _ in struct.iter_unpack("<II", f.read_at(8 * count, end - 9 - 8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def read_frame(file: str, start: int, size: int) -> bytes:
    system, path = storage(file)
    with system.open_input_file(path) as f:
        return zstandard.decompress(f.read_at(size, start))


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` as a row of RECORDS, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block = data[end + 4:(after := end + 4 + int(fields["Content-Length"]))]
    head, _, payload = block.partition(b"\r\n\r\n")
    refers = fields.get("WARC-Refers-To")
    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    return {"record_id": fields["WARC-Record-ID"][1:-1], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": refers and refers[1:-1], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if refers else digest(payload),
            "payload": None if refers else payload}, after + 4


def read_archive(index: DataFrame) -> DataFrame:
    """Every record of the frames that ``index`` names, with its payload.

    Frames are read on their own, dealt out over as many tasks as keep all cores
    busy, FRAMES to a task if there are more. A response's size and
    digest are those of the payload as read; a revisit gives the size and
    digest of the payload it refers to, and no payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.string()) for c in ("record_id", "url", "record_type", "refers_to")] + [
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for file, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                data, at, rows = read_frame(file, start, size), 0, []
                while at < len(data):
                    row, at = parse_record(data, at)
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)

    frame = index.select("file", "frame_start", "frame_size").distinct()
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, frame.count() // FRAMES)
    return frame.repartition(tasks).mapInArrow(read, RECORDS)
