"""The crawl frontier kept current as page fetches arrive.

Each status-200 fetch is read once, when it arrives, into small facts
(index rows, pagination, standings rows, round links) stored per URL
version; a newer fetch of a URL replaces its facts. After every micro-batch
the frontier is recomputed from the facts of the present pages with the
same joins as the batch job, so no page is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklake.operators import assemble as asm
from decklake.operators import extract as ex
from decklake.sources.tables import read_documents
from decklake.streaming.jobs import _work_dir, page_stream, table_source
from decklake.streaming.versioned import current_rows, present_keys, run_versioned_stream

_FACT = ("url", "fact", "id", "page", "pos", "current", "max", "tournament_id", "player_id",
         "has_decklist", "link")


def _facts(pages: DataFrame) -> DataFrame:
    """Facts of present pages in one wide shape, tagged by ``fact``."""
    def shape(df: DataFrame, fact: str) -> DataFrame:
        cols = []
        for name in _FACT:
            if name == "fact":
                cols.append(F.lit(fact).alias("fact"))
            elif name in df.columns:
                cols.append(F.col(name))
            else:
                kind = {"page": "int", "pos": "int", "current": "int", "max": "int",
                        "has_decklist": "boolean"}.get(name, "string")
                cols.append(F.lit(None).cast(kind).alias(name))
        return df.select(*cols)

    st = pages.filter(F.col("url").rlike(asm.STANDINGS_PAGE))
    standings = ex.parse_pages(st, ex.readers.standings, ex._fields(
        ("pos", ex.T.IntegerType()), ("player_id", ex.T.StringType()), ("name", ex.T.StringType()),
        ("placing", ex.T.StringType()), ("country", ex.T.StringType()),
        ("has_decklist", ex.T.BooleanType()))).withColumn(
        "tournament_id", F.regexp_extract("url", asm.STANDINGS_PAGE, 1))
    rounds = (ex.read_pairings(pages, ex.CURRENT_PAIRINGS_URL)
              .select("url", F.posexplode("rounds").alias("pos", "link"))
              .select("url", (F.col("pos") + 1).alias("pos"), "link",
                      F.regexp_extract("url", ex.CURRENT_PAIRINGS_URL, 1).alias("tournament_id")))
    return (shape(ex.extract_tournament_index(pages), "index")
            .unionByName(shape(ex.index_pagination(pages), "pagination"))
            .unionByName(shape(standings, "standings"))
            .unionByName(shape(rounds, "round")))


def run_frontier(spark: SparkSession, source: str, out: str, checkpoint: str,
                 files_per_batch: int | None = None):
    """Read arriving fetches into per-version facts; only status-200 fetches count."""
    pages = page_stream(spark, source, files_per_batch).filter(F.col("status") == 200)
    return run_versioned_stream(pages, "url", "fetched_at", out, checkpoint, _facts)


def current_frontier(spark: SparkSession, out: str, stored_docs: DataFrame) -> DataFrame:
    """The frontier implied by all fetches processed so far."""
    present = present_keys(spark, out, "url")
    facts = current_rows(spark, out, "url")
    return asm.frontier(
        present,
        facts.filter(F.col("fact") == "index").select("url", "id", "page", "pos"),
        facts.filter(F.col("fact") == "pagination").select("url", "current", "max"),
        facts.filter(F.col("fact") == "standings").select("tournament_id", "player_id", "has_decklist"),
        facts.filter(F.col("fact") == "round").select("tournament_id", F.col("link").alias("url")),
        stored_docs)


def stream_missing_pages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the stored fetches and return the frontier of pages still needed."""
    work = work or _work_dir(spark, "frontier")
    run_frontier(spark, table_source(folder, "crawled_pages"), f"{work}/out", f"{work}/ckpt")
    return current_frontier(spark, f"{work}/out", read_documents(spark, folder))
