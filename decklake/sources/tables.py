"""Table readers: Parquet tables, JSON documents, the card export and stored pages."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decklake import schemas
from decklake.operators.documents import latest_rows
from decklake.sources.fsutil import current


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``, with ``schema`` if given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tournament documents (one row per written document)."""
    return read_table(spark, folder, "tourney_docs", schemas.STORED_DOCUMENT)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The card export: one row per scraped card page, with its export ``pos``."""
    return read_table(spark, folder, "card_catalog", schemas.CARD_EXPORT)


def read_pages(spark: SparkSession, folder: str, name: str = "crawled_pages") -> DataFrame:
    """Stored page fetches ``(url, html, fetched_at, status)``."""
    return read_table(spark, folder, name, schemas.PAGE)


def read_documents_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read tournament documents from JSON files with the explicit schema.

    ``multi_line`` reads one indented object per file; False reads JSON Lines,
    the format :func:`decklake.sources.write_documents` appends. Malformed
    input fails the read, and rows without an id are rejected.
    """
    schema = schemas.STORED_DOCUMENT
    df = (spark.read.schema(schema)
          .option("mode", "FAILFAST")
          .option("timestampNTZFormat", schemas.WRITTEN_AT_READ)
          .option("multiLine", multi_line)
          .json(path))
    return df.filter(F.col("id").isNotNull())


def read_card_export_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a card export written as JSON Lines with a ``pos`` column.

    ``path`` may be an export folder kept by
    :func:`decklake.sources.sinks.write_card_export`, whose newest version is read.
    """
    path = current(spark, path) or path
    return (spark.read.schema(schemas.CARD_EXPORT).option("mode", "FAILFAST").json(path)
            .filter(F.col("full_url").isNotNull()))


def read_card_array_json(spark: SparkSession, path: str) -> DataFrame:
    """Read card exports written as one top-level JSON array per file.

    Element order matters (the first row of a repeated URL wins), so each
    element gets ``pos``: its position in the file, offset by the number of
    elements in files that sort before it. A malformed file is an error.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("_file"),
                   F.from_json("value", T.ArrayType(schemas.RAW_CARD), {"mode": "FAILFAST"}).alias("_cards")))
    per_file = raw.select("_file", F.posexplode("_cards").alias("_i", "c"))
    sizes = raw.select("_file", F.size("_cards").alias("_n"))
    offsets = sizes.select(
        "_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_before"))
    return (per_file.join(offsets, "_file")
            .select("c.*", (F.col("_before") + F.col("_i")).cast("long").alias("pos")))


def read_pages_files(spark: SparkSession, path: str, url_prefix: str) -> DataFrame:
    """Read loose saved HTML files as pages; the URL is the prefix plus the relative path.

    Each file becomes one row with status 200 and the file's modification time
    as its fetch time.
    """
    root = path.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", True)
           .text(root, wholetext=True)
           .select(F.col("value").alias("html"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_modification_time").alias("mtime")))
    # File paths are absolute URIs; cut the whole root path, as its last folder's name may occur before.
    bare = re.sub(r"^\w+:/+(?=[^/])", "/", root)
    top = (bare if bare.startswith("/") else os.path.abspath(bare)) + "/"
    rel = F.substring("file_path", F.instr("file_path", F.lit(top)) + len(top), F.length("file_path"))
    return raw.select(
        F.concat(F.lit(url_prefix.rstrip("/") + "/"), rel).alias("url"),
        "html",
        F.col("mtime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status"),
    )


def latest_pages(pages: DataFrame, ok_only: bool = False) -> DataFrame:
    """One row per URL: the latest fetch, or with ``ok_only`` the latest status-200 fetch.

    Page texts are read where they are stored and never shuffled
    (see :func:`decklake.operators.documents.latest_rows`).
    """
    return latest_rows(pages.filter(F.col("status") == 200) if ok_only else pages, "url", "fetched_at")
