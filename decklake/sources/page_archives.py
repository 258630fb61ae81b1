"""Stored pages read from web archive files (WARC), as crawlers write them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every record starts with this line; Spark splits the files there.
RECORD_START = "WARC/1.1\r\n"
_CHARSET = re.compile(rb"charset=[\"']?([\w-]+)", re.I)


def _headers(block: bytes) -> dict[bytes, bytes]:
    pairs = (line.partition(b":") for line in block.split(b"\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def whole_records(pieces: Iterator[bytes], start: bytes = RECORD_START.encode()) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Headers and content of each record, from the pieces of its file in order.

    A page may itself hold the line that starts a record. Its record then came in
    several pieces, and they are put together again until the stated length is reached.
    """
    for piece in pieces:
        if not piece:
            continue
        head, _, content = piece.partition(b"\r\n\r\n")
        headers = _headers(head)
        length, parts = int(headers[b"content-length"]), [content]
        size = len(content)
        while size < length:
            more = next(pieces, None)
            if more is None:
                raise ValueError(f"archive record {headers.get(b'warc-record-id')} is cut off: {size} of {length} bytes")
            parts += [start, more]
            size += len(start) + len(more)
        yield headers, b"".join(parts)[:length]


def read_page_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages ``(url, html, fetched_at, status)`` of all response records in the WARC 1.1 files under ``path``.

    Spark reads the files, compressed or not, as a stream of records, so no file is
    held in memory; each compressed file is one task. Other kinds of record give no
    row. Pages are decoded by the character set of their response, else as UTF-8;
    contents must be stored without transfer or content encoding. A file that is cut off fails the read.
    """
    start = RECORD_START.encode()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (bytes(p) for f in frames for p in f["piece"])
        rows, size = [], 0
        for headers, content in whole_records(pieces, start):
            if headers.get(b"warc-type") != b"response" or not content.startswith(b"HTTP/"):
                continue
            head, _, body = content.partition(b"\r\n\r\n")
            charset = _CHARSET.search(_headers(head).get(b"content-type", b""))
            rows.append((headers[b"warc-target-uri"].strip(b"<>").decode(), body.decode(charset[1].decode() if charset else "utf-8", "replace"),
                         headers[b"warc-date"].decode(), int(head.split(None, 2)[1])))
            size += len(body)
            if size > 16_000_000:
                yield pd.DataFrame(rows, columns=["url", "html", "date", "status"])
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=["url", "html", "date", "status"])

    pieces = spark.read.option("lineSep", RECORD_START).text(path).select(F.col("value").cast("binary").alias("piece"))
    return (pieces.mapInPandas(read, "url string, html string, date string, status int")
            .select("url", "html", F.rtrim(F.col("date"), F.lit("Z")).cast("timestamp_ntz").alias("fetched_at"), "status"))
