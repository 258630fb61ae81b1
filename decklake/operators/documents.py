"""Picking the version of each document and catalog card that counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklake.functions.sizing import MAX_BROADCAST_BYTES, frame_bytes
from decklake.session import checkpoint_dir


# Where a row lies: its file and its place in it.
POSITION = ("_file", "_row")


def with_position(rows: DataFrame) -> DataFrame:
    """Add each row's file and place in it; rows must come straight from Parquet files."""
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _window_latest(rows: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return rows.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


def latest_rows(rows: DataFrame, key: str, order: str, columns: Sequence[str] | None = None,
                max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order``, without shuffling the rows.

    Rows equal in both are exact copies, so any one is kept. Almost every key
    has a single row: a light aggregation over (key, order, file position),
    kept as a checkpoint, finds the keys with several rows and the position of
    each one's winning row. While that list takes at most ``max_bytes`` it is
    broadcast and the rows are filtered in one scan. A longer list, or rows
    without file positions, take a window by key, which shuffles the chosen columns once.
    ``columns`` prunes the rows to what the caller needs. Rows that went through
    :func:`with_position` keep their positions where file metadata is out of reach.
    """
    cols = list(dict.fromkeys([key, order, *columns])) if columns is not None else [c for c in rows.columns if c not in POSITION]
    try:
        located = rows.select(*cols, *POSITION) if set(POSITION) <= set(rows.columns) else with_position(rows.select(*cols))
    except AnalysisException:
        return _window_latest(rows.select(*cols), key, order)
    checkpoint_dir(rows.sparkSession)
    winners = (located.groupBy(key)
               .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(order, "_file", "_row")).alias("_w"))
               .filter(F.col("_n") > 1)
               .select(key, F.col("_w._file").alias("_wfile"), F.col("_w._row").alias("_wrow")).checkpoint())
    if frame_bytes(winners) > max_bytes:
        return _window_latest(rows.select(*cols), key, order)
    tagged = located.join(F.broadcast(winners), key, "left")
    keep = F.col("_wfile").isNull() | ((F.col("_file") == F.col("_wfile")) & (F.col("_row") == F.col("_wrow")))
    return tagged.filter(keep).select(*cols)


def latest_documents(docs: DataFrame, columns: Sequence[str] | None = None,
                     max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Keep, per tournament id, the document with the greatest ``written_at`` (see :func:`latest_rows`)."""
    return latest_rows(docs, "id", "written_at", columns, max_bytes)


def first_catalog_cards(catalog: DataFrame) -> DataFrame:
    """Keep, per ``full_url``, the catalog row with the smallest export ``pos``."""
    w = Window.partitionBy("full_url").orderBy(F.col("pos").asc())
    return (catalog.withColumn("_first", F.row_number().over(w))
            .filter(F.col("_first") == 1).drop("_first"))
