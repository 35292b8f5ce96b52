"""Write web pages to WARC files compressed with a shared dictionary, and read them.

Every record is a Zstandard frame of its own, so a reader can start at any
record.  Pages of a site resemble each other; a dictionary built from the
first records of a file lets even short ones compress well.  It stands in a
skippable frame at the start of the file, as readers of ``.warc.zst`` expect.

Of pages with equal payloads only the one with the smallest key is stored in
full; the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .batches import map_batches, one_per_task, read_file, slices, work_table, write_file

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 64 << 20
SMALLEST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def header_value(text: str) -> str:
    """A value that stays on its header line."""
    return text.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") if "\r" in text or "\n" in text else text


def record_bytes(key: int | None, url: str | None, html: str | None, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or a revisit with its HTTP headers only."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {RECORD_ID.format('' if key is None else key)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {header_value(url)}")
    if is_revisit:
        lines += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records; None if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def compressor(dictionary: zstandard.ZstdCompressionDict | None) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=dictionary) if dictionary else zstandard.ZstdCompressor(level=3)


def archives(records: Iterator[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Group records into archives of bounded size: how many records, and the file's blocks."""
    sample, frames, count, size, compress = [], [], 0, 0, None

    def start() -> None:
        nonlocal compress
        dictionary = build_dictionary(sample)
        compress = compressor(dictionary).compress
        if dictionary:
            content = dictionary.as_bytes()
            frames.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        frames.extend(map(compress, sample))

    for record in records:
        count += 1
        size += len(record)
        if compress:
            frames.append(compress(record))
        else:
            sample.append(record)
            if size >= SAMPLE_BYTES:
                start()
        if size >= ARCHIVE_BYTES:
            yield count, frames
            sample, frames, count, size, compress = [], [], 0, 0, None
    if count:
        if not compress:
            start()
        yield count, frames


def first_copies(pages: DataFrame, key: str, html: str) -> DataFrame:
    """Key and digest of each page whose payload a page with a smaller key has, and that key.

    Only digests move: they are grouped before the shuffle, and the join back
    can split the rows of a very frequent payload.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    digests = pages.where(F.octet_length(payload) >= SMALLEST_REVISIT).select(F.col(key).alias("key"), F.sha2(payload, 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("key").alias("copies")).where("copies > 1")
    return digests.join(first, "digest").where("key > refers_to").select("key", "digest", "refers_to").distinct()


def write_archives(spark: SparkSession, pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for every page; returns the written manifest (``path``, ``records``).

    A null page counts as an empty payload.  Payloads under 100 bytes are
    always stored.  Rows that repeat both key and payload are alike, and a
    page without key is always stored in full.  A task that runs twice writes
    other files; only those of the run that counts are in the manifest.
    """
    folder = f"{new_run_dir(spark, 'web-archive')}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for part in slices(batch):
                    for one, address, content, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                        yield record_bytes(one, address, content, refers_to, refers_to is not None, date)

        for count, blocks in archives(records()):
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_file(path, iter(blocks))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    copies = first_copies(rows, "key", "html")
    marked = rows.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256)).join(copies, ["key", "digest"], "left")
    written = map_batches(marked.select("key", "url", "html", "refers_to"), write, "path string, records bigint")
    return work_table(spark, written, "archive-manifest")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    dictionary, start = None, 0
    if len(data) >= 8:
        magic, size = struct.unpack_from("<II", data)
        if magic == DICTIONARY_FRAME:
            dictionary, start = zstandard.ZstdCompressionDict(data[8:8 + size]), 8 + size
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    stream = io.BufferedReader(reader.stream_reader(io.BytesIO(memoryview(data)[start:]), read_across_frames=True), 1 << 16)
    while stream.readline():
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "surrogatepass").rstrip("\r\n").partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def page_of(record_id: str) -> int | None:
    """The key in a record's id."""
    digits = record_id[len("<urn:page:"):-1]
    return int(digits) if digits else None


ARCHIVED = "bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def read_archives(manifest: DataFrame, key: str = "page_id", payloads: bool = False) -> DataFrame:
    """One row for each record of the archives.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full
    payload; for a response they are computed from what was read, and differing
    from the header is an error.  ``payloads`` adds ``payload`` (binary; null
    for revisits).
    """

    def row(headers: dict[str, str], block: bytes) -> tuple:
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = headers["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != stated:
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not fit its digest")
        size = int(head.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
        return (page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                page_of(headers["WARC-Refers-To"]) if revisit else None, size, stated, *([None if revisit else payload] if payloads else []))

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), *([pa.binary()] if payloads else [])]
    names = [key, "url", "record_type", "refers_to", "payload_bytes", "payload_digest", *(["payload"] if payloads else [])]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for headers, block in parse_records(read_file(path)):
                    rows.append(row(headers, block))
                    size += len(block) if payloads else 200
                    if size > 8 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return map_batches(one_per_task(manifest.select("path")), read, f"`{key}` {ARCHIVED}" + ", payload binary" * payloads)
