"""Web archives: WARC records packaged in ZIP files, and a reader that extracts nothing.

An archive stores files of gzipped WARC records under ``archive/`` and indexes of their
places under ``indexes/``, as web archive collections do. The reader finds them through the
ZIP directory, ZIP64 included, and then reads the byte range of each record. It also reads
archives that other programs have made. Payloads that equal another page's are not stored
again: such a page has a revisit record that names the page with the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text import blocks
from reviewlens.sources.storage import run_folder
from reviewlens.sources.tables import read_table

#: Shortest payload that a revisit record may stand for, in bytes.
REVISIT_BYTES = 1000
#: Compressed records of one archive, and bytes that the reader asks for at once.
ARCHIVE_BYTES = 16 << 20
READ_BYTES = 4 << 20

RECORDS, INDEXES = "archive/", "indexes/"
#: Bytes asked for at once where no index says how long a record is.
SEARCH_BYTES = 64 << 10
_RECORDS = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, payload binary"
)
_URN = "urn:page:"


def _lines(*lines: str) -> bytes:
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def one_line(url: str | None) -> str:
    return "".join((url or "").splitlines())


def record(page: dict, date: str) -> bytes:
    """One gzipped WARC record of a page."""
    payload = (page["html"] or "").encode()
    block = _lines(
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"
    )
    revisit = page["refers_to"] is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_URN}{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Target-URI: {one_line(page['url'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{page['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
    ]
    if revisit:
        head.append(f"WARC-Refers-To: <{_URN}{page['refers_to']}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    else:
        block += payload
    return gzip.compress(_lines(*head, f"Content-Length: {len(block)}") + block + b"\r\n\r\n", 6, mtime=0)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write archives; only those of a finished task are ever listed."""
    records: list[tuple[str, bytes]] = []

    def archive() -> pa.RecordBatch:
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(place.rpartition("/")[0])
        at, index = 0, []
        for url, r in records:
            place_of = {"url": url, "filename": "data.warc.gz", "offset": str(at), "length": str(len(r))}
            index.append(f"{url or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(place_of)}\n")
            at += len(r)
        with store.open_output_stream(place, compression=None) as out, zipfile.ZipFile(out, "w") as z:
            z.writestr(f"{RECORDS}data.warc.gz", b"".join(r for _, r in records))
            z.writestr(f"{INDEXES}index.cdxj", "".join(sorted(index)))
        return pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    size = 0
    for batch in blocks(batches, "html"):
        for page in batch.to_pylist():
            records.append((one_line(page["url"]), record(page, date)))
            size += len(records[-1][1])
            if size >= ARCHIVE_BYTES:
                yield archive()
                records.clear()
                size = 0
    if records:
        yield archive()


def _at(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """First byte and length of every stored member of a ZIP file."""
    size = file.size()
    tail = _at(file, max(0, size - 65_557), 65_557)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\6\7":
        (wide,) = struct.unpack_from("<Q", tail, locator + 8)
        count, length, start = struct.unpack("<QQQ", _at(file, wide + 32, 24))
    directory, at, found = _at(file, start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        title = directory[at + 46 : at + 46 + name].decode()
        field, stop = at + 46 + name, at + 46 + name + extra
        while field + 4 <= stop:
            kind, size = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{size // 8}Q", directory, field + 4))
                full, packed, header = (
                    next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header)
                )
            field += 4 + size
        if method == 0:
            found[title] = (header, packed)
        at = stop + comment
    return found


def member_range(file: pa.NativeFile, member: tuple[int, int]) -> tuple[int, int]:
    """Where a member's bytes begin, behind its own header, and their number."""
    name, extra = struct.unpack("<HH", _at(file, member[0] + 26, 4))
    return member[0] + 30 + name + extra, member[1]


def _named(head: bytes) -> dict[str, str]:
    """Fields below the first line of a header, by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(raw: bytes) -> dict | None:
    """The page behind one gzipped WARC record, or None if it holds no page."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = _named(head)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit, size = fields["warc-type"] == "revisit", _named(http).get("content-length")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>")
        return int(number.removeprefix(_URN)) if number.removeprefix(_URN) and number.startswith(_URN) else None

    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if not revisit:
        digest = hashlib.sha1(payload).hexdigest()
    elif len(digest) == 32:  # in base 32, as many programs write it
        digest = base64.b32decode(digest).hex()
    return {
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload_bytes": len(payload) if not revisit else int(size) if size else None,
        "payload_digest": digest or None,
        "refers_to": page("warc-refers-to"),
        "payload": None if revisit else payload,
    }


def _searched(file: pa.NativeFile, first: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and length of each gzipped record of a file, by unpacking one after the other."""
    at = read = 0
    rest = b""
    while at < size:
        unpacked, length = zlib.decompressobj(31), 0
        while not unpacked.eof:
            if not rest:
                rest = _at(file, first + read, min(SEARCH_BYTES, size - read))
                read += len(rest)
                if not rest:
                    raise ValueError("a record of the archive is cut off")
            given = len(rest)
            unpacked.decompress(rest)
            rest = unpacked.unused_data
            length += given - len(rest)
        yield at, length
        at += length


def record_places(file: pa.NativeFile) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Of each file of records, its first byte and the start and length of every record.

    They come from the indexes, unless these leave out part of the file.
    """
    found, listed = members(file), {}
    for name in found:
        if name.startswith(INDEXES):
            index = _at(file, *member_range(file, found[name]))
            for line in (gzip.decompress(index) if name.endswith(".gz") else index).decode().splitlines():
                entry = json.loads(line[line.index("{") :]) if "{" in line else {}
                if {"filename", "offset", "length"} <= entry.keys():
                    places = listed.setdefault(entry["filename"].rpartition("/")[2], set())
                    places.add((int(entry["offset"]), int(entry["length"])))
    for name in found:
        if name.startswith(RECORDS) and name.endswith(".warc.gz"):
            first, size = member_range(file, found[name])
            places = sorted(listed.get(name.rpartition("/")[2], ()))
            ends = [0, *(a + n for a, n in places)]
            if [a for a, _ in places] + [size] != ends:
                places = list(_searched(file, first, size))
            yield first, places


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        store, place = fs.FileSystem.from_uri(path)
        with store.open_input_file(place) as file:
            for first, places in record_places(file):
                while places:  # records that lie together are read in one range
                    begin, n = places[0][0], 1
                    while n < len(places) and sum(places[n]) - begin <= READ_BYTES:
                        n += 1
                    raw = _at(file, first + begin, sum(places[n - 1]) - begin)
                    pages = [parse_record(raw[a - begin : a - begin + size]) for a, size in places[:n]]
                    yield pa.RecordBatch.from_pylist([p for p in pages if p], schema)
                    places = places[n:]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ZIP archives; returns their paths and sizes.

    Null html is an empty payload. Of pages with equal payloads of at least REVISIT_BYTES,
    that with the largest id has a response record and the others revisit it. Rows that
    repeat an id and payload have equal records, and a page without an id has a response
    record without one. ``folder`` is a new folder that all executors share.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
        F.sha1(payload).alias("payload_digest"),
    )
    long_ones = rows.where(F.octet_length(payload) >= REVISIT_BYTES).select("page_id", "payload_digest")
    shared = (
        long_ones.groupBy("payload_digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = (
        long_ones.join(shared, "payload_digest")
        .where("page_id < refers_to")
        .select("page_id", "payload_digest", "refers_to")
        .distinct()
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.join(revisits, ["page_id", "payload_digest"], "left").mapInArrow(
        partial(_write, folder=f"{folder}/archives", date=date), "path string, records long"
    ).write.parquet(f"{folder}/list")
    return spark.read.schema("path string, records long").parquet(f"{folder}/list")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per page record of the archives at ``path``; a revisit has no payload.

    All files of records and all indexes that an archive stores without compression of its
    own are read. Records by other programs have no ``page_id`` and name no page that
    they revisit.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("refers_to", pa.int64()), ("payload", pa.binary())]
    )
    return archives.select("path").repartition("path").mapInArrow(partial(_read, schema=schema), _RECORDS)


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``pages`` written to archives and read back."""
    archives = write_archives(read_table(spark, data_dir, "pages"), run_folder(spark, "web-archives"))
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest")
    return read_archives(archives).select("page_id", "payload_bytes", digest, "record_type", "refers_to")
