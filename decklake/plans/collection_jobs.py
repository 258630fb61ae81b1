"""Collection jobs over a folder holding ``crawled_pages`` (and ``tourney_docs``).

Extraction jobs read the latest fetch of each URL, whatever its status, as
a crawler re-reading its cache would. Assembly jobs count a page as present
only through its latest status-200 fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklake.operators import assemble as asm
from decklake.operators import extract as ex
from decklake.sources.tables import latest_pages, read_documents, read_pages


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest fetch of every stored URL."""
    return latest_pages(read_pages(spark, folder))


def present(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status-200 fetch of every stored URL."""
    return latest_pages(read_pages(spark, folder), ok_only=True)


def extract_tournament_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tournaments listed on the index pages."""
    return ex.extract_tournament_index(latest(spark, folder))


def extract_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Players of the standings pages."""
    return ex.extract_standings(latest(spark, folder))


def extract_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Card lines of the decklist pages."""
    return ex.extract_decklists(latest(spark, folder))


def extract_round_links(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier round links of the current pairings pages."""
    return ex.extract_round_links(latest(spark, folder))


def classify_pairing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Layout of every pairings page."""
    return ex.classify_pairing_pages(latest(spark, folder))


def extract_bracket_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of bracket pages."""
    return ex.extract_bracket_matches(latest(spark, folder))


def extract_table_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of swiss table pages."""
    return ex.extract_table_matches(latest(spark, folder))


def extract_card_links(spark: SparkSession, folder: str) -> DataFrame:
    """Card links of the configured set pages."""
    return ex.extract_card_links(latest(spark, folder))


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card records of the linked card pages."""
    pages = latest(spark, folder)
    return ex.extract_cards(pages, ex.extract_card_links(pages))


def extract_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The set list of the set index page."""
    return ex.extract_sets(latest(spark, folder))


def new_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tournaments not collected yet."""
    return asm.new_tournaments(present(spark, folder), read_documents(spark, folder))


def players_with_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Standings rows joined to their stored decklists."""
    return asm.players_with_decklists(present(spark, folder))


def combine_matches(spark: SparkSession, folder: str) -> DataFrame:
    """All matches of each tournament in play order."""
    return asm.combine_matches(present(spark, folder))


def assemble_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Nested documents of complete tournaments."""
    return asm.assemble_tournaments(asm.parse_present_pages(present(spark, folder)))


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages still needed to collect the new tournaments."""
    return asm.missing_pages(asm.parse_present_pages(present(spark, folder)),
                             read_documents(spark, folder))
