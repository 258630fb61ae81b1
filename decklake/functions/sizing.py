"""Joins that hold at any size: broadcasts behind a size check, lookups that spread hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast up to this many bytes; a larger one is joined by shuffle.
MAX_BROADCAST_BYTES = 64_000_000


def frame_bytes(df: DataFrame) -> int:
    """Size of ``df`` written as JSON, which is more than it takes in a broadcast."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_bytes``.

    Each partition sends one number for the check. Beyond the bound the frame
    is returned unchanged and Spark plans a shuffle join.
    """
    return F.broadcast(df) if frame_bytes(df) <= max_bytes else df


def spread_lookup(df: DataFrame, table: DataFrame, key: str, spread_by: str, parts: int = 16) -> DataFrame:
    """Left-join ``table``, which has one row per ``key``, to ``df``.

    The rows of one key are spread over ``parts`` tasks by a hash of
    ``spread_by``, and ``table`` is repeated for each part, so a key that most
    rows share does not end up in one task.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    repeated = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return df.withColumn("_part", part).join(repeated, [key, "_part"], "left").drop("_part")
