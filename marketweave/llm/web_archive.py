"""ZIP-packaged web archives: write them, and read records out by byte range.

An archive is a ZIP file with stored (uncompressed) members: the WARC records,
each its own gzip block, and an index of their places. The reader looks up the
end of the file, its central or ZIP64 directory and the index, and hands the
record places out to tasks, which fetch only the bytes of their records.

Files are opened through pyarrow's file systems, so the folder can be any shared
store they know. A repeated task writes files of new names, and only the names of
finished tasks are used.

Defined results: a null payload is empty; a null URL leaves its header out; a
null page_id has no number in its record id and reads back as null; of equal
payloads the smallest page_id is the response and all others are revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.common import stored
from marketweave.sources import tables

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdx"
ARCHIVE_BYTES = 256 << 20
TAIL_BYTES = 65_557
_ID = "<urn:x-page:%s>"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, least_revisit: int) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = first is not None and first != page_id and len(payload) >= least_revisit
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + (b"" if revisit else payload)
    own = _ID % ("" if page_id is None else page_id)
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {own}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if revisit:
        headers += [f"WARC-Refers-To: {_ID % first}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1)


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as archives below folder; one row per archive: path."""
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    # Only payloads that occur more than once need to know their first page.
    firsts = stored(keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            path, size, index = f"{folder}/{uuid.uuid4().hex}.wacz", 0, []
            system, name = _open(path)
            system.create_dir(name.rsplit("/", 1)[0], recursive=True)
            with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as records:
                    while row is not None and size < archive_bytes:
                        data = _record(row["page_id"], row["url"], row["html"].encode(), row["first"], least_revisit)
                        records.write(data)
                        index.append(f"{size} {len(data)}")
                        size += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return stored(keyed.join(firsts, "digest", "left").select("page_id", "url", "html", "first").mapInArrow(write, "path string"), "archives")


def members(read, size: int) -> dict[str, tuple[int, int]]:
    """Name to (offset of the data, length) of every stored member; read(n, at) returns n bytes."""
    tail_at = max(size - TAIL_BYTES, 0)
    tail = read(size - tail_at, tail_at)
    end = tail.rindex(b"PK\x05\x06")
    count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        record = read(56, struct.unpack("<Q", locator[8:16])[0])
        count, length, at = struct.unpack("<QQQ", record[32:56])
    directory, found, i = read(length, at), {}, 0
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment = *struct.unpack("<H", directory[i + 10 : i + 12]), *struct.unpack("<IIHHH", directory[i + 20 : i + 34])
        (header,) = struct.unpack("<I", directory[i + 42 : i + 46])
        name = directory[i + 46 : i + 46 + n_name].decode()
        extra, j = directory[i + 46 + n_name : i + 46 + n_name + n_extra], 0
        while j + 4 <= len(extra):
            kind, n = struct.unpack("<HH", extra[j : j + 4])
            if kind == 1:
                # ZIP64 values stand only for the fields that are all ones, in this order.
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[j + 4 : j + 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            j += 4 + n
        if method == 0:
            local = read(30, header)
            found[name] = (header + 30 + sum(struct.unpack("<HH", local[26:30])), packed)
        i += 46 + n_name + n_extra + n_comment
    return found


def _parsed(block: bytes) -> tuple:
    head, _, body = gzip.decompress(block).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda text: int(m[1]) if (m := re.search(r"page:(\d+|-\d+)>", text or "")) else None
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = headers["WARC-Type"] == "revisit"
    # A response proves its digest and length; a revisit states those of the page that it refers to.
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), None if revisit else payload.decode(), stated if revisit else len(payload), digest, headers["WARC-Type"], number(headers.get("WARC-Refers-To")))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives named in the column path."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            system, name = _open(path)
            with system.open_input_file(name) as f:
                found = members(lambda n, at, f=f: f.read_at(n, at), f.size())
                (index_at, index_size), (records_at, _) = found[INDEX], found[RECORDS]
                places = [tuple(map(int, line.split())) for line in f.read_at(index_size, index_at).decode().splitlines()]
            for i in range(0, len(places), 1000):
                part = places[i : i + 1000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([[records_at + a for a, _ in part]], pa.list_(pa.int64())), pa.array([[n for _, n in part]], pa.list_(pa.int64()))],
                    names=["path", "offsets", "lengths"],
                )

    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            system, name = _open(row["path"])
            with system.open_input_file(name) as f:
                for i in range(0, len(row["offsets"]), 100):
                    part = zip(row["offsets"][i : i + 100], row["lengths"][i : i + 100], strict=True)
                    rows = [_parsed(f.read_at(n, at)) for at, n in part]
                    columns = list(zip(*rows, strict=True))
                    if not with_payload:
                        columns[2] = [None] * len(rows)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    places = archives.select("path").mapInArrow(locate, "path string, offsets array<long>, lengths array<long>")
    schema = "page_id long, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return places.repartition(max(archives.sparkSession.sparkContext.defaultParallelism, 1)).mapInArrow(fetch, schema)


def archived(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder and read every record back."""
    folder = tables.new_run_dir(pages.sparkSession, "web-archives")
    return read_archives(write_archives(pages, folder), with_payload=False).drop("payload", "url")
