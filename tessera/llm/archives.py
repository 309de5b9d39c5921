"""Zstandard-compressed WARC archives.

An archive begins with a skippable frame that holds the compression dictionary, and every
record is a frame of its own, so a reader needs one record in memory and can start at any
frame. Pages whose payload was already archived become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stages import new_file, stored_file
from tessera.session import run_folder
from tessera.sources.sinks import settle

DICTIONARY_MAGIC = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


@dataclass
class Record:
    """One archived page; a revisit has no payload of its own but knows its size and digest."""

    page_id: int | None
    url: str
    kind: str
    refers_to: int | None
    digest: str
    payload_bytes: int
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit record that keeps only the HTTP header."""
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode())
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", uri), ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    line, *lines = head.split(b"\r\n")
    if not line.startswith(first):
        raise ValueError(f"not a header: {line[:40]!r}")
    return {name.decode().lower(): value.strip().decode("utf-8", "replace")
            for name, _, value in (x.partition(b":") for x in lines)}


def parse_record(data: bytes) -> Record:
    """Reads one record and checks its header fields, lengths and payload digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.1")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - set(fields)
    if not gap or missing:
        raise ValueError(f"incomplete record header: {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes where its header says {length}")
    answer, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(answer, b"HTTP/")["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {fields['warc-record-id']} is damaged")
    if kind not in ("response", "revisit") or (kind == "revisit" and (payload or "warc-refers-to" not in fields)):
        raise ValueError(f"unexpected {kind} record {fields['warc-record-id']}")
    refers = _page_id(fields["warc-refers-to"]) if kind == "revisit" else None
    return Record(_page_id(fields["warc-record-id"]), fields.get("warc-target-uri", ""), kind, refers, digest, size,
                  payload if kind == "response" else None)


def read_archive(file) -> Iterator[Record]:
    """The records of an open archive, one frame at a time."""
    buffer = file.read(8)
    words = zstandard.ZstdDecompressor()
    if len(buffer) == 8 and struct.unpack("<I", buffer[:4])[0] == DICTIONARY_MAGIC:
        content = file.read(struct.unpack("<I", buffer[4:])[0])
        words = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        buffer = b""
    while buffer or (buffer := file.read(_CHUNK)):
        frame, parts = words.decompressobj(), []
        while True:
            parts.append(frame.decompress(buffer))
            if frame.eof:
                break
            if not (buffer := file.read(_CHUNK)):
                raise ValueError("archive ends inside a record")
        buffer = frame.unused_data
        yield parse_record(b"".join(parts))


def train_dictionary(pages: DataFrame, payload: str, max_pages: int = 500, max_bytes: int = 1 << 16) -> bytes:
    """A compression dictionary from the beginnings of at most ``max_pages`` pages; empty if there are too few."""
    parts = pages.filter(F.col(payload) != "").select(
        F.xxhash64("key", "digest").alias("draw"), F.substring(F.col(payload), 1, 16_384).alias("part"))
    # Only the draws of all tasks meet; the texts are read for the pages that won.
    last = parts.select("draw").orderBy("draw").limit(max_pages).agg(F.max("draw")).first()[0]
    drawn = parts.filter(F.col("draw") <= F.lit(last)).limit(max_pages)
    samples = [row.part.encode("utf-8", "replace") for row in drawn.collect()]
    try:
        return zstandard.train_dictionary(max_bytes, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, payload: str = "html", url: str = "url", key: str = "page_id",
                   min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives every page and lists the files: file, records.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest key is stored and the others refer to it. A missing payload is an empty one;
    a missing URL is written as ``about:blank``. A page without a key is always stored
    whole, and so is each of several rows that repeat the smallest key. Each batch of rows
    becomes one archive; only files in the list count, whatever a lost task left behind.
    """
    text = F.coalesce(payload, F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), text.alias("payload"),
                        F.sha1(text.cast("binary")).alias("digest"))
    firsts = settle(rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"), "warc_firsts")
    dictionary = train_dictionary(rows, "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        squeeze = zstandard.ZstdCompressor(level=3, **options)
        for batch in batches:
            if not len(batch):
                continue
            with new_file(folder, ".warc.zst") as (uri, out):
                if dictionary:
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                for page, link, content, first in zip(*batch.columns):
                    page, first = page.as_py(), first.as_py()
                    refers = first if page is not None and page != first else None
                    out.write(squeeze.compress(record_bytes(page, link.as_py(), content.as_py().encode(
                        "utf-8", "replace"), refers, date)))
            yield pa.RecordBatch.from_pydict({"file": [uri], "records": [len(batch)]})

    joined = rows.join(firsts, "digest", "left").select("key", "url", "payload", "first")
    return settle(joined.mapInArrow(write, "file string, records long"), "warc_files")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the listed archives, each archive read by one task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with stored_file(uri) as file:
                    held: list[Record] = []
                    size = 0
                    for record in read_archive(file):
                        held.append(record)
                        size += len(record.payload or b"") if with_payload else 1
                        if size > _CHUNK * 8 or len(held) == 10_000:
                            yield table(held)
                            held, size = [], 0
                    yield table(held)

    def table(records: list[Record]) -> pa.RecordBatch:
        columns = {"page_id": pa.array([r.page_id for r in records], pa.int64()),
                   "url": pa.array([r.url for r in records], pa.string()),
                   "payload_bytes": pa.array([r.payload_bytes for r in records], pa.int64()),
                   "payload_digest": pa.array([r.digest for r in records], pa.string()),
                   "record_type": pa.array([r.kind for r in records], pa.string()),
                   "refers_to": pa.array([r.refers_to for r in records], pa.int64())}
        if with_payload:
            columns["payload"] = pa.array([r.payload for r in records], pa.binary())
        return pa.RecordBatch.from_pydict(columns)

    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long" + ", payload binary" * with_payload)
    return files.select("file").repartition(max(1, min(files.count(), 10_000))).mapInArrow(read, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Writes all pages into archives in the shared work folder and reads them back."""
    return read_archives(write_archives(pages, run_folder(pages.sparkSession, "archives")), with_payload=False)
