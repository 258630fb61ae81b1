"""Exactly-once, newest-version-wins processing of arriving records.

Each micro-batch (``foreachBatch``) reduces its records to the newest
version per key, computes that version's contribution with the ordinary
batch operators, and writes two things under ``batch=<id>/attempt=<uuid>``:
the contribution rows and one version record per key. A replayed batch
writes a new attempt beside any earlier one; readers take, per batch, the
first committed attempt, so the output is exactly-once without deleting
anything. Reading keeps, per key, the newest version (earliest batch among
exact copies); a newer version with no rows therefore also removes the
key's older rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklake.functions.sizing import broadcast_if_small
from decklake.operators.documents import latest_rows, with_position
from decklake.sources.fsutil import child_dirs, committed

VERSIONS = "versions"
ROWS = "rows"


def run_versioned_stream(stream: DataFrame, key: str, version: str, out: str, checkpoint: str,
                         contribute: Callable[[DataFrame], DataFrame],
                         trigger_once: bool = True):
    """Start the stream; ``contribute`` maps newest records to rows carrying ``key``.

    Returns the started query (already finished when ``trigger_once``). The
    records are read from their files once per use and not copied: only keys,
    versions and file positions are shuffled to find the newest ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch={batch_id}/attempt={uuid.uuid4().hex}"
        newest = latest_rows(batch.filter(F.col(key).isNotNull()), key, version)
        contribute(newest).write.parquet(f"{out}/{ROWS}/{attempt}")
        # The version records go last: a batch counts once both are written.
        (newest.select(key, F.col(version).alias("_version"))
         .write.parquet(f"{out}/{VERSIONS}/{attempt}"))

    writer = with_position(stream).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _chosen_attempts(spark: SparkSession, out: str) -> list[str]:
    """Per batch, the first attempt whose rows and version records are both committed."""
    chosen = []
    for b in child_dirs(spark, f"{out}/{VERSIONS}"):
        for a in child_dirs(spark, f"{out}/{VERSIONS}/{b}"):
            if committed(spark, f"{out}/{VERSIONS}/{b}/{a}") and committed(spark, f"{out}/{ROWS}/{b}/{a}"):
                chosen.append(f"{b}/{a}")
                break
    return chosen


def current_rows(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Rows of the newest version of every key, as of the batches written so far."""
    chosen = _chosen_attempts(spark, out)
    versions = (spark.read.option("basePath", f"{out}/{VERSIONS}")
                .parquet(*[f"{out}/{VERSIONS}/{c}" for c in chosen]))
    w = Window.partitionBy(key).orderBy(F.col("_version").desc(), F.col("batch").asc())
    # Few keys have several versions: taking the replaced ones out leaves the other rows where they are.
    replaced = broadcast_if_small(versions.withColumn("_rn", F.row_number().over(w))
                                  .filter("_rn > 1").select(key, "batch"))
    rows = (spark.read.option("basePath", f"{out}/{ROWS}")
            .parquet(*[f"{out}/{ROWS}/{c}" for c in chosen]))
    return rows.join(replaced, [key, "batch"], "left_anti").drop("batch", "attempt", "_version")


def present_keys(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Every key that has at least one processed version."""
    chosen = _chosen_attempts(spark, out)
    return (spark.read.option("basePath", f"{out}/{VERSIONS}")
            .parquet(*[f"{out}/{VERSIONS}/{c}" for c in chosen]).select(key).distinct())
