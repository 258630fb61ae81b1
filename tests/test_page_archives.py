"""Web archive files on disk, written here record by record."""

import datetime as dt
import gzip

import pytest

from decklake.sources.page_archives import read_page_archives


def _record(kind, content, url="https://site.example/a", date="2025-03-01T10:20:30.123456Z"):
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {url}\r\nWARC-Date: {date}\r\nContent-Length: {len(content)}\r\n\r\n"
    return head.encode() + content + b"\r\n\r\n"


def _response(body, status=200, kind="text/html"):
    return f"HTTP/1.1 {status} X\r\nContent-Type: {kind}\r\n\r\n".encode() + body


def test_response_records_become_pages(spark, tmp_path):
    # Made-up pages: line ends and outer white space, an archive inside a page, an empty error page, another character set.
    nested = b" \r\n<p>" + _record("response", _response(b"inner")) + b"</p>\n\r\n\r\n"
    first = [_record("warcinfo", b"format: x\r\n"), _record("request", b"GET / HTTP/1.1\r\n\r\n"), _record("response", _response(nested)),
             _record("response", _response(b"", 503), "<https://site.example/b>", "2025-03-02T00:00:00Z")]
    second = [_record("response", _response("é".encode("latin-1"), kind="text/html; charset=ISO-8859-1")), _record("response", b"dns answer"),
              _record("response", _response("é😀".encode() * 200_000), "https://site.example/long")]
    # One compressed member a record, as crawlers write them.
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, first)))
    (tmp_path / "two.warc").write_bytes(b"".join(second))
    at = dt.datetime(2025, 3, 1, 10, 20, 30, 123456)
    assert sorted(map(tuple, read_page_archives(spark, str(tmp_path)).collect())) == sorted([
        ("https://site.example/a", nested.decode(), at, 200), ("https://site.example/b", "", dt.datetime(2025, 3, 2), 503),
        ("https://site.example/a", "é", at, 200), ("https://site.example/long", "é😀" * 200_000, at, 200)])


def test_an_archive_that_is_cut_off_fails(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(_record("response", _response(b"text " * 100))[:-200])
    with pytest.raises(Exception, match="cut off"):
        read_page_archives(spark, str(tmp_path)).collect()
