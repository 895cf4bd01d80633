"""Web archives in ZIP packages: written by tasks, read back by byte ranges.

A package is a ZIP file that holds, uncompressed, one file of WARC records and
one index of them.  Each record is a gzip member of its own.  Because members are
stored as they are, a reader needs only the package's directory to know where the
records lie; it reads the index and then any record by its range, without
unpacking anything.  Directories with 64-bit sizes and places are understood too.

A page whose payload another page already has is written as a revisit that refers
to it.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_work_folder, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
SMALLEST_REVISIT = 100
DATE = "1970-01-01T00:00:00Z"


class Member(NamedTuple):
    """A stored file in a ZIP package: its name, first byte and size."""

    name: str
    start: int
    size: int


def _exactly(source: BinaryIO, start: int, size: int) -> bytes:
    source.seek(start)
    data = source.read(size)
    if len(data) != size:
        raise ValueError(f"the package ends within {size} bytes at {start}")
    return data


def members(source: BinaryIO, size: int) -> list[Member]:
    """The stored members of a ZIP package, from its central directory."""
    tail_start = max(0, size - 65_557)  # the longest comment and the end record
    tail = _exactly(source, tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory: not a ZIP package, or cut short")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF in (count,) or 0xFFFFFFFF in (length, start):
        locator = _exactly(source, tail_start + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the 64-bit directory's locator is missing")
        record = _exactly(source, struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory = _exactly(source, start, length)
    found, at = [], 0
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<H8xIIHHH", directory, at + 10)
        place = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        plain, packed, place = _long_values(extra, [plain, packed, place])
        at += 46 + name_size + extra_size + comment_size
        if method:
            continue  # compressed members can't be read by range
        header = _exactly(source, place, 30)
        found.append(Member(name, place + 30 + sum(struct.unpack_from("<HH", header, 26)), packed))
    return found


def _long_values(extra: bytes, values: list[int]) -> list[int]:
    """Replace values that didn't fit in 32 bits by those in the 64-bit extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            long = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(long) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


class Page(NamedTuple):
    page_id: int | None
    url: str
    payload: bytes
    refers_to: int | None


def page_name(page_id: int | None) -> str:
    """A record's name for a page; pages without an id share the one that ends there."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def named_page(name: str | None) -> int | None:
    number = (name or page_name(None))[len("<urn:page:") : -1]
    return int(number) if number else None


def record(page: Page) -> bytes:
    """A page as a WARC record: a response with its payload, or a revisit without."""
    digest = hashlib.sha256(page.payload).hexdigest()
    revisit = page.refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(page.payload)
    block = http if revisit else http + page.payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": page_name(page.page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join(c for c in page.url if c >= " "),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = page_name(page.refers_to)
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Record(NamedTuple):
    """What a record says; the payload is empty for revisits."""

    headers: dict[str, str]
    payload: bytes


def parse(data: bytes) -> Record:
    """Read one compressed record back and check its payload against its digest."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    block = rest[: int(headers["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != "sha256:" + hashlib.sha256(payload).hexdigest():
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return Record(headers, payload)


def write_package(target: BinaryIO, pages: Iterator[Page]) -> int:
    """Write pages as a package and return their number."""
    places, at = [], 0
    with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
        with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as records:
            for page in pages:
                packer = zlib.compressobj(1, wbits=31)
                data = packer.compress(record(page)) + packer.flush()
                records.write(data)
                places.append({"page_id": page.page_id, "offset": at, "length": len(data)})
                at += len(data)
        package.writestr(zipfile.ZipInfo(INDEX), "".join(json.dumps(place) + "\n" for place in places))
    return len(places)


def read_index(source: BinaryIO, size: int) -> Iterator[tuple[int, int, int]]:
    """(page_id, first byte in the package, length) of every record in a package."""
    found = {m.name: m for m in members(source, size)}
    for line in _exactly(source, found[INDEX].start, found[INDEX].size).splitlines():
        place = json.loads(line)
        yield place["page_id"], found[RECORDS].start + place["offset"], place["length"]


def first_with_payload(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, payload, refers_to): for repeated payloads of some size, the smallest page id that has the same."""
    pages = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    digests = stored(pages.filter(F.octet_length("payload") >= SMALLEST_REVISIT).select("id", F.sha2("payload", 256).alias("digest")), "payload-digests")
    repeated = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = digests.join(repeated, "digest").filter("id > first").groupBy(F.col("id").alias("of")).agg(F.min("first").alias("refers_to"))
    return pages.join(later, (F.col("id") == F.col("of")) & (F.octet_length("payload") >= SMALLEST_REVISIT), "left").drop("of")


def write_archives(pages: DataFrame, folder: str, pages_per_package: int = 20_000) -> DataFrame:
    """Write (id, url, payload, refers_to) rows as packages in a shared folder; returns (path, pages, bytes) of each.

    A task that is run again writes new files; only those of the run that counts
    are returned.
    """
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        rows = (Page(*(x.as_py() for x in row)) for batch in batches for row in zip(*batch.columns))
        for first in rows:
            name = f"{uuid.uuid4().hex}.wacz"

            def some(first=first) -> Iterator[Page]:
                yield first
                for _, page in zip(range(pages_per_package - 1), rows):
                    yield page

            with filesystem.open_output_stream(f"{root}/{name}") as target:
                count = write_package(target, some())
            size = filesystem.get_file_info(f"{root}/{name}").size
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count]), pa.array([size])], ["path", "pages", "bytes"])

    return stored(pages.select("id", "url", "payload", "refers_to").mapInArrow(write, "path string, pages long, bytes long"), "archives")


def read_archives(archives: DataFrame, records_per_range: int = 2_000, bytes_per_task: int = 64 << 20) -> DataFrame:
    """Read the records of packages given as (path, bytes).

    Returns (id, record_type, refers_to, digest, payload).  Packages are first
    asked for their indexes; the records are then read in ranges, so one large
    package is shared by many tasks.
    """

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns)):
                filesystem, name = fs.FileSystem.from_uri(path)
                with filesystem.open_input_file(name) as source:
                    places = [(start, length) for _, start, length in read_index(source, size)]
                for i in range(0, len(places), records_per_range):
                    part = places[i : i + records_per_range]
                    columns = [pa.array([path]), pa.array([[p[0] for p in part]]), pa.array([[p[1] for p in part]])]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "starts", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "record_type", "refers_to", "digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, starts, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                filesystem, name = fs.FileSystem.from_uri(path)
                with filesystem.open_input_file(name) as source:
                    for i in range(0, len(starts), 200):
                        rows = []
                        for start, length in zip(starts[i : i + 200], lengths[i : i + 200]):
                            headers, payload = parse(_exactly(source, start, length))
                            number, refers_to = (named_page(h) for h in (headers["WARC-Record-ID"], headers.get("WARC-Refers-To")))
                            rows.append((number, headers["WARC-Type"], refers_to, headers["WARC-Payload-Digest"].removeprefix("sha256:"), payload))
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ranges = archives.select("path", "bytes").mapInArrow(list_ranges, "path string, starts array<long>, lengths array<long>")
    schema = "id long, record_type string, refers_to long, digest string, payload binary"
    # the ranges are a tiny table, which Spark would put into one task, but what they stand for is not
    size = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // bytes_per_task)
    return ranges.repartition(tasks, F.xxhash64("path", F.element_at("starts", 1))).mapInArrow(read, schema)


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write all pages to archives in the shared folder and read them back; see ``read_archives``.

    Null pages have an empty payload, null addresses an empty one.  Every row
    gets a record of its own, repeated rows and those without an id too.
    """
    folder = new_work_folder(pages.sparkSession, "web-archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(first_with_payload(pages, id_column, url_column, html_column), folder))
