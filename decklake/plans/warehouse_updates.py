"""A warehouse that takes new and re-collected tournaments without rebuilding the others.

Every load is a folder of Parquet tables (a run) with the rows of the
tournaments it brought. A tournament's rows come from the newest run that
loaded it, in all tables. A run counts once the warehouse's newest pointer
names it, so readers see all of an update or nothing. Files are never changed;
a full build into a new folder merges the runs when there are many.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklake.functions.sizing import broadcast_if_small
from decklake.operators.documents import latest_documents
from decklake.plans.warehouse_build import warehouse_tables
from decklake.session import checkpoint_dir
from decklake.sources.fsutil import current, publish
from decklake.sources.tables import read_catalog, read_documents

# Tables over all tournaments. Runs keep their rows by tournament, so that a re-collected one can take its share back.
DISTINCT_TABLES = ("dwh_cards", "deck_link")
# The card table depends on the catalog alone.
CARD_TABLE = "tcg_cards"


def warehouse_runs(spark: SparkSession, target: str) -> list[str]:
    """Folders of the runs that count, oldest first."""
    return (current(spark, target) or "").split()


def _rows_by_run(spark: SparkSession, runs: list[str], name: str) -> DataFrame:
    """Rows of one table in all runs, with the number of their run in ``run``."""
    folder = F.regexp_extract("_metadata.file_path", r"/run-([0-9]+)-[0-9a-f]+/", 1)
    return spark.read.parquet(*[f"{run}/{name}" for run in runs]).select("*", folder.cast("int").alias("run"))


def _current_rows(spark: SparkSession, runs: list[str], name: str) -> DataFrame:
    """Rows of the runs that loaded their tournament last, with ``run``."""
    rows = _rows_by_run(spark, runs, name)
    if len(runs) == 1:
        return rows
    key = "id" if name == "quarantine" else "tournament_id"
    # Only tournaments loaded more than once need a look; the rest pass by.
    again = (_rows_by_run(spark, runs, "loaded").groupBy("tournament_id").agg(F.max("run").alias("newest"), F.count(F.lit(1)).alias("loads"))
             .where("loads > 1").select(F.col("tournament_id").alias("again"), "newest"))
    return (rows.join(broadcast_if_small(again), F.col(key) == F.col("again"), "left")
            .where(F.col("newest").isNull() | (F.col("run") == F.col("newest"))).drop("again", "newest"))


def read_current_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of the warehouse under ``target`` as the last update left it."""
    runs = warehouse_runs(spark, target)
    if not runs:
        raise FileNotFoundError(f"no warehouse published under {target}")
    if name == CARD_TABLE:
        return spark.read.parquet(f"{runs[-1]}/{name}")
    rows = _current_rows(spark, runs, name).drop("run")
    return rows.drop("tournament_id").distinct() if name in DISTINCT_TABLES else rows


def load_documents(docs: DataFrame, catalog: DataFrame, target: str) -> int:
    """Bring the warehouse under ``target`` up to date with ``docs``; return how many tournaments changed.

    A document changes its tournament if it is written later than the version
    loaded before, so loading the same documents again does nothing. The first
    load builds the warehouse. All tables are written before any of them
    counts. Match ids go on from the greatest one used. The catalog must be the
    one of earlier loads: deck names depend on it, so a new one needs a full build.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    runs = warehouse_runs(spark, target)
    newest = latest_documents(docs)
    if runs:
        loaded = (_rows_by_run(spark, runs, "loaded").groupBy(F.col("tournament_id").alias("known"))
                  .agg(F.max("written_at").alias("known_at")))
        # Ids and times decide; the documents themselves are read once more, for the changed ones only.
        changed = (newest.select("id", "written_at").join(loaded, F.col("id") == F.col("known"), "left")
                   .where(F.col("known_at").isNull() | (F.col("written_at") > F.col("known_at"))).select("id").checkpoint())
        if changed.isEmpty():
            return 0
        newest = newest.join(broadcast_if_small(changed), "id", "left_semi")
    # Every table of the run reads the changed documents, so these are kept as Parquet.
    run = f"{target.rstrip('/')}/run-{len(runs)}-{uuid.uuid4().hex}"
    newest.write.parquet(f"{run}/documents")
    newest = spark.read.parquet(f"{run}/documents")
    tables = warehouse_tables(newest, catalog, by_tournament=True)
    if runs:
        used = _rows_by_run(spark, runs, "wrk_match_results").agg(F.max("match_id")).first()[0] or 0
        tables["wrk_match_results"] = tables["wrk_match_results"].withColumn("match_id", F.col("match_id") + used)
    tables["loaded"] = newest.select(F.col("id").alias("tournament_id"), "written_at")
    for name, rows in tables.items():
        rows.write.parquet(f"{run}/{name}")
    publish(spark, target, "\n".join([*runs, run]))
    return newest.count()


def update_warehouse(spark: SparkSession, folder: str, target: str | None = None,
                     since: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """Build a warehouse from the documents written before ``since``, then update it with all others.

    Returns the deck-against-deck statistics after the update, with
    ``refreshed`` true for tournaments that the update brought or changed.
    Without ``target`` the warehouse goes to a new folder under the session's
    shared checkpoint folder.
    """
    target = target or f"{checkpoint_dir(spark).rstrip('/')}/updated-warehouse-{uuid.uuid4().hex}"
    docs, catalog = read_documents(spark, folder), read_catalog(spark, folder)
    earlier = F.col("written_at") < F.lit(since).cast("timestamp_ntz")
    load_documents(docs.where(earlier), catalog, target)
    load_documents(docs.where(~earlier), catalog, target)
    stats = _current_rows(spark, warehouse_runs(spark, target), "stats_decks")
    return stats.withColumn("refreshed", F.col("run") > 0).drop("run")
