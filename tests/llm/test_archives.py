"""Pages come back from their archives; equal payloads are stored once."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib

import pytest

from feedlens.llm import archives
from tests.llm.conftest import prose


def brute_force(pages) -> list[tuple]:
    found = []
    for r in pages:
        data = (r.html or "").encode()
        same = [p.page_id for p in pages if p.html == r.html and p.page_id is not None]
        holder = max(same, default=None) if len(data) >= 1000 else r.page_id
        digest = hashlib.sha1(data).hexdigest()
        found.append((r.page_id, len(data), digest, "response" if holder == r.page_id else "revisit",
                      None if holder == r.page_id else holder))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, short copies, nulls, header-like text, a long one, and a repeated row."""
    long, exact = f"<p>{prose(1, 300)}é</p>", "x" * 1000
    texts = [long, long, None, "", "short", "short", exact, exact[1:], exact, exact[1:], "WARC/1.1\r\nContent-Length: 3\r\n\r\n",
             "".join(prose(i, 2000) for i in range(300)), long, "\x00 漢字 \r\n\r\n"]
    rows = [(i, None if i == 3 else f"https://example.org/{i}\r\nWARC-Type: a b", t) for i, t in enumerate(texts)]
    rows += [rows[-2], (None, None, exact)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_pages_come_back(pages):
    got = archives.archive_report(pages)
    rows = pages.collect()
    assert sorted((tuple(r)[:5] for r in got.collect()), key=str) == brute_force(rows)
    urls = {r.page_id: r.url for r in got.collect()}
    assert urls[3] is None and urls[4] == "https://example.org/4%0D%0AWARC-Type:%20a%20b"


def test_every_record_is_a_member(spark, pages, tmp_path):
    source, target = str(tmp_path / "streams"), str(tmp_path / "records")
    archives.write_archives(pages, source)
    assert archives.normalise(spark, source, target) == pages.count()
    index = archives.archive_index(spark, target).collect()
    for name in {r.archive for r in index}:
        data, end = (tmp_path / "records" / name).read_bytes(), 0
        for r in sorted((r for r in index if r.archive == name), key=lambda r: r.offset):
            member = zlib.decompressobj(31)
            text = member.decompress(data[r.offset:])
            assert r.offset == end and len(data) - len(member.unused_data) == end + r.length
            assert text.startswith(b"WARC/1.1\r\n") and r.record_id.encode() in text and text.endswith(b"\r\n\r\n")
            end += r.length
        assert end == len(data)
    texts = {r.record_id: r.payload for r in archives.read_records(archives.archive_index(spark, target).filter(
        "record_id = '<urn:x-page:13>'"), target).collect()}
    assert texts == {"<urn:x-page:13>": "\x00 漢字 \r\n\r\n".encode()}


def test_cut_archive_is_an_error():
    whole = b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\nshort"
    with pytest.raises(EOFError):
        list(archives.rewrite_records(gzip.open(io.BytesIO(gzip.compress(whole))), io.BytesIO()))


def test_no_pages(spark, pages):
    assert archives.archive_report(pages.limit(0)).count() == 0
