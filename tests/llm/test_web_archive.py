"""Web archives of pages made up for the test, read back whole and in parts."""

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from marketlab.llm import web_archive
from marketlab.llm.zip_package import content_start, read_directory

SCHEMA = "page_id long, url string, html string, digest string, full long"
PAGES = [(1, "http://a.example/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (7, "http://b.example/é%20", "<p>same</p>"),
         (3, "", None), (4, "u\r\nv", ""), (5, "c", "head\r\n\r\nbody ☃\n"), (6, "d", "x" * 3_000_000), (6, "d", "x" * 3_000_000),
         (None, "e", "<p>same</p>"), (None, "f", "no id")]


def packed(members, comment=b"", method=zipfile.ZIP_STORED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(name, data)
    return out.getvalue()


@pytest.mark.parametrize("limit", [0, 300, 1 << 31])
def test_directories_are_read_like_the_library_writes_them(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    members = {f"dir/é{i}": bytes([i]) * i * 40 for i in range(20)}
    data = packed(members, comment=b"with PK\x05\x06 in it")
    found = read_directory(lambda at, size: data[at:at + size], len(data))
    assert [m.name for m in found] == list(members)
    for member in found:
        at = content_start(lambda at, size: data[at:at + size], member)
        assert data[at:at + member.size] == members[member.name]


def test_other_files_are_refused():
    for data in (b"", b"plain text" * 10):
        with pytest.raises(ValueError):
            read_directory(lambda at, size: data[at:at + size], len(data))
    data = packed({"a": b"a" * 99}, method=zipfile.ZIP_DEFLATED)
    member, = read_directory(lambda at, size: data[at:at + size], len(data))
    with pytest.raises(ValueError, match="compressed"):
        content_start(lambda at, size: data[at:at + size], member)


def test_pages_survive_the_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x", 0) for p in PAGES], SCHEMA).repartition(3)
    written = web_archive.write_archives(pages, package_bytes=200)
    assert written.count() > 3
    rows = web_archive.read_archives(written, payloads=True).collect()
    assert len(rows) == len(PAGES)
    by_id = {r.page_id: r for r in rows if r.page_id is not None}
    for page_id, _, html in PAGES[:8]:
        row, payload = by_id[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert row.refers_to == {1: 7, 2: 7, 3: 4}.get(page_id)
        assert row.payload == (None if row.refers_to else payload)
        assert row.record_type == ("revisit" if row.refers_to else "response")
    assert by_id[1].url == "http://a.example/x%20y" and by_id[2].url is None
    assert sorted((r.refers_to or 0, r.record_type) for r in rows if r.page_id is None) == [(0, "response"), (7, "revisit")]
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0))).count() == 0


def test_small_payloads_are_always_written(spark):
    pages = spark.createDataFrame([(i, "u", t, "", 0) for i, t in enumerate(["ab", "ab", "abc", "abc"])], SCHEMA)
    found = web_archive.read_archives(web_archive.write_archives(pages, smallest=3))
    assert {r.page_id: r.refers_to for r in found.collect()} == {0: None, 1: None, 2: 3, 3: None}


def test_packages_open_with_common_tools(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x", 0) for p in PAGES[4:6]], SCHEMA).coalesce(1)
    path = web_archive.write_archives(pages, folder=f"file://{tmp_path}/out").first().package
    with zipfile.ZipFile(path.removeprefix("file://")) as package:
        assert package.testzip() is None
        records = gzip.decompress(package.read(web_archive.ARCHIVE))
    assert records.count(b"WARC/1.1\r\n") == 2 and "body ☃".encode() in records
    with pytest.raises(ValueError, match="damaged"):
        web_archive.parse_record(web_archive.record_bytes(1, "u", b"abc", None, "2020-01-01T00:00:00Z").replace(b"abc", b"abd"))
