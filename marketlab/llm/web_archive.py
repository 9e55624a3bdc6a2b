"""Web pages as WARC archives in ZIP packages, written and read by all tasks.

A package holds an archive and its index as stored members.  Every record is compressed
by itself, so a reader that knows the package's directory and index fetches any range of
records without unpacking the rest.  Of pages with equal payloads only one is written in
full, and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.llm.words import limit_batches
from marketlab.llm.zip_package import content_start, read_directory
from marketlab.session import new_output_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31                                               # zlib's window setting for gzip streams
LEVEL = 1
# A package is closed once its archive has this many bytes.
PACKAGE_BYTES = 1 << 30
# Records are fetched in ranges of about this many bytes.
RANGE_BYTES = 4 << 20
# Digests up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_DIGESTS = 200_000

RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest_text(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    number = name[len("<urn:page:"):-1]
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page that it refers to."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + digest_text(payload)),
              ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        # Percent signs stay as they are, and only what can't stand in a header is changed.
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", _name(refers_to)), ("WARC-Profile", IDENTICAL)]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def parse_record(data: bytes) -> Record:
    """Read a record back.  A payload that doesn't fit its digest is an error."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and digest_text(payload) != digest:
        raise ValueError(f"record {fields['warc-record-id']} is damaged")
    return Record(_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                  _page_id(fields["warc-refers-to"]) if revisit else None,
                  int(_fields(http)["content-length"]), digest, None if revisit else payload)


def _store(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location) if ":/" in location else (fs.LocalFileSystem(), location)


def _write_packages(batches: Iterator[pa.RecordBatch], folder: str, date: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Write a task's pages as packages; returns where each one is.

    Names are new in every attempt, so a repeated task leaves no half of a package behind
    that a reader could find.
    """
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    rows = ((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)))
    row = next(rows, None)
    while row is not None:
        name, index, size = f"pages-{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while row is not None and size < limit:
                    page_id, url, html, refers_to = row
                    packer = zlib.compressobj(LEVEL, wbits=GZIP)
                    record = packer.compress(record_bytes(page_id, url, (html or "").encode(), refers_to, date)) + packer.flush()
                    archive.write(record)
                    index.append(json.dumps({"record": _name(page_id), "offset": size, "length": len(record)}) + "\n")
                    size += len(record)
                    row = next(rows, None)
            with package.open(INDEX, "w", force_zip64=True) as member:
                for line in index:
                    member.write(line.encode())
        yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": [len(index)]})


def write_archives(pages: DataFrame, folder: str | None = None, smallest: int = 0,
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages; returns ``package`` and ``records``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the largest
    id is written in full and the others refer to it.  A page without an id refers to one
    with an id, and pages that share the largest id are all written in full.  A null
    ``html`` is an empty payload.  An empty table gives no packages.  ``folder`` is a
    place that all tasks can write to, by default a new one below the checkpoint folder;
    a page has to fit in a task's memory.
    """
    spark = pages.sparkSession
    limit_batches(spark)
    work = new_output_dir(spark, "web-archive")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")) \
        .withColumn("digest", F.when(F.coalesce(F.octet_length("html"), F.lit(0)) >= smallest,
                                     F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary")))))
    rows.where("digest is not null").groupBy("digest") \
        .agg(F.max("page_id").alias("full"), F.count("*").alias("pages")).where("pages > 1 and full is not null") \
        .select("digest", "full").write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("full")), F.col("full"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.join(repeated, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to")) \
        .mapInArrow(partial(_write_packages, folder=folder or f"{work}/packages", date=date, limit=package_bytes),
                    "package string, records long").write.parquet(f"{work}/written")
    return spark.read.parquet(f"{work}/written")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records of each package, from its directory and index."""
    for package in (p for batch in batches for p in batch.column(0).to_pylist()):
        store, path = _store(package)
        with store.open_input_file(path) as file:
            def read(at: int, size: int, file=file) -> bytes:
                return file.read_at(size, at)

            members = {m.name: m for m in read_directory(read, file.size())}
            start = content_start(read, members[ARCHIVE])
            lines = read(content_start(read, members[INDEX]), members[INDEX].size).splitlines()
        begin, lengths, found = start, [], []
        for line in lines:
            entry = json.loads(line)
            at = start + entry["offset"]
            if lengths and at + entry["length"] - begin > RANGE_BYTES:
                found.append((begin, lengths))
                begin, lengths = at, []
            lengths.append(entry["length"])
        if lengths:
            found.append((begin, lengths))
        yield pa.RecordBatch.from_arrays(
            [pa.array([package] * len(found), pa.string()), pa.array([b for b, _ in found], pa.int64()),
             pa.array([x for _, x in found], pa.list_(pa.int32()))], ["package", "begin", "lengths"])


def _read_ranges(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    fields = Record._fields if payloads else Record._fields[:-1]
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    for package, begin, lengths in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
        store, path = _store(package)
        with store.open_input_file(path) as file:
            data = file.read_at(sum(lengths), begin)
        at, records = 0, []
        for length in lengths:
            records.append(parse_record(zlib.decompress(data[at:at + length], GZIP))[:len(fields)])
            at += length
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*records, strict=True), types[:len(fields)], strict=True)], list(fields))


def read_archives(packages: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the packages that the column ``package`` names.

    One row for each record: ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, and ``payload_bytes`` and ``payload_digest`` of the full payload; with
    ``payloads`` also the ``payload`` of responses.  Every response is checked against its
    digest.  Large packages are read by many tasks, a range of records each.
    """
    spark = packages.sparkSession
    limit_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("package").mapInArrow(_ranges, "package string, begin long, lengths array<int>") \
        .repartition(parts, "package", "begin") \
        .mapInArrow(partial(_read_ranges, payloads=payloads), RECORD + (", payload binary" if payloads else ""))
