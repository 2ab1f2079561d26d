"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent frames, each with some whole records, and ends
with the seek table of the public seekable format: a skippable frame that gives
every frame's compressed and plain size.  Any Zstandard reader can read it from
start to end; with the index, one record costs one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from salesforge.llm.tables import stored
from salesforge.session import new_run_dir

#: Plain bytes of a frame and compressed bytes of a bundle after which a new one begins.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Frames that one task reads, until there are as many tasks as this.
TASK_FRAMES = 16
MOST_TASKS = 20_000

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id long, bundle string, frame int, record_offset long, record_bytes long"
RECORD = "record_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(
    pages: DataFrame, date: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write one record per row of ``pages`` and return the index of all records.

    ``date`` is the records' ``WARC-Date``, such as ``2024-05-01T00:00:00Z``.  Of the
    rows with equal payloads of at least ``least_bytes``, the one with the largest id
    becomes a response and the others revisits of it, without a payload of their own.
    All other rows, and rows without an id, are responses.  A null payload is empty.
    If an id is used for several payloads, a revisit of it means the one with its own digest.

    Bundles are written below the session's shared folder.  Only those of tasks that
    ended well are in the index, which is stored once; a task that is run again
    writes new bundles.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "warc")
    rows = pages.select(
        F.col(id_col).cast("long").alias("record_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    digests = rows.filter(F.octet_length("payload") >= least_bytes).select("record_id", "digest")
    largest = digests.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.min("record_id").alias("least")).filter("least < refers_to")
    revisits = digests.join(largest, "digest").filter("record_id < refers_to").select("record_id", "digest", "refers_to").distinct()
    # An id can be used again for another payload, which is no revisit then.
    joined = rows.join(stored(revisits, "revisits"), ["record_id", "digest"], "left").drop("digest")
    return stored(joined.mapInArrow(_bundle_writer(folder, date), INDEX), "warc_index")


def _record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the headers of its response but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f%]", lambda c: f"%{ord(c[0]):02X}" if c[0] != "%" else "%", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class Bundle:
    """A bundle that is being written; ``places`` gathers the index rows of its records."""

    def __init__(self, folder: str):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.file = f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.places: list[tuple] = []
        self.frame, self.compressor = bytearray(), zstandard.ZstdCompressor(level=3)

    def add(self, record_id: int | None, record: bytes) -> None:
        self.places.append((record_id, self.uri, len(self.frames), len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.frame))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.frame)))
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


def _bundle_writer(folder: str, date: str):
    def index_rows(bundle: Bundle) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
        names = ["record_id", "bundle", "frame", "record_offset", "record_bytes"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*bundle.places), kinds)], names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in range(batch.num_rows):
                record_id, url, payload, refers_to = (batch[c][row].as_py() for c in ("record_id", "url", "payload", "refers_to"))
                bundle = bundle or Bundle(folder)
                bundle.add(record_id, _record(record_id, url, payload, refers_to, date))
                if sum(size for size, _ in bundle.frames[-1:]) and bundle.file.tell() >= BUNDLE_BYTES:
                    bundle.close()
                    yield index_rows(bundle)
                    bundle = None
        if bundle:
            bundle.close()
            yield index_rows(bundle)

    return write


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Place and compressed size of each frame, from the end of a bundle."""
    size = file.size()
    count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    entry = 12 if flags & 0x80 else 8
    table = file.read_at(count * entry, size - 9 - count * entry)
    frames, at = [], 0
    for i in range(count):
        packed = struct.unpack_from("<I", table, i * entry)[0]
        frames.append((at, packed))
        at += packed
    return frames


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that begins at ``at``, and where the next one does."""
    head_end = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
    start = head_end + 4
    end = start + int(fields["Content-Length"])
    http, payload = data[start:end].split(b"\r\n\r\n", 1)
    number = lambda field: int(value) if (value := fields.get(field, "").strip("<>").removeprefix(_ID)) else None
    revisit = fields["WARC-Type"] == "revisit"
    record = {
        "record_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None if revisit else payload,
    }
    if not revisit and payload_digest(payload) != record["payload_digest"]:
        raise ValueError(f"the payload of record {record['record_id']} is damaged")
    return record, end + 4


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles in ``index``, frame by frame.

    A revisit has the size and digest of the payload that it stands for, and a null
    ``payload``.  A payload that does not fit its digest is an error.
    """
    frames = index.select("bundle", "frame").distinct().withColumn("offsets", F.lit(None).cast("array<long>"))
    return _spread(frames).mapInArrow(_read_frames, RECORD)


def read_records(index: DataFrame) -> DataFrame:
    """Just the records of these index rows; each frame with one of them is read once."""
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("record_offset").alias("offsets"))
    return _spread(frames).mapInArrow(_read_frames, RECORD)


def _spread(frames: DataFrame) -> DataFrame:
    """``frames`` over many tasks: the list is short, but what it stands for is not."""
    frames = stored(frames, "frames")
    return frames.repartition(min(MOST_TASKS, max(1, -(-frames.count() // TASK_FRAMES))))


def _read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"record_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
    for batch in batches:
        for bundle, frame, offsets in zip(*(batch[c].to_pylist() for c in ("bundle", "frame", "offsets"))):
            files, path = fs.FileSystem.from_uri(bundle)
            with files.open_input_file(path) as file:
                at, size = seek_table(file)[frame]
                data = zstandard.ZstdDecompressor().decompress(file.read_at(size, at))
            records, at = [], 0
            while offsets is None and at < len(data):
                record, at = parse_record(data, at)
                records.append(record)
            records += [parse_record(data, place)[0] for place in offsets or []]
            yield pa.RecordBatch.from_pylist(records, pa.schema(list(kinds.items())))
