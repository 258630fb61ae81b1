"""Warehouse jobs over a folder holding ``tourney_docs`` and ``card_catalog``.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame. Documents
count once per id (latest ``written_at``) and catalog cards once per URL
(smallest export ``pos``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklake.operators import staging as st
from decklake.operators import warehouse as wh
from decklake.operators.documents import first_catalog_cards, latest_documents
from decklake.session import checkpoint_dir
from decklake.sources.tables import read_catalog, read_documents

# Columns the deck and match jobs need; one shared list lets Spark reuse a
# single shuffle of the documents when a plan reads them twice.
GAME_COLUMNS = ["players", "matches"]
HEADER_COLUMNS = ["name", "date", "organizer", "format", "nb_players"]


def documents(spark: SparkSession, folder: str, columns: list[str] | None = None,
              materialize: bool = False) -> DataFrame:
    """Latest version of each tournament document, pruned to ``columns``.

    With ``materialize`` the deduplicated documents are checkpointed once
    (keeping their partitioning by id), for jobs that read them in several
    branches: every branch then scans the checkpoint instead of repeating
    the shuffle.
    """
    docs = latest_documents(read_documents(spark, folder), columns)
    if materialize:
        checkpoint_dir(spark)
        docs = docs.checkpoint(eager=True)
    return docs


def cards(spark: SparkSession, folder: str) -> DataFrame:
    """The card catalog with one row per URL (smallest ``pos`` wins)."""
    return first_catalog_cards(read_catalog(spark, folder))


def stage_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tournament rows; documents with a bad date or count are left out."""
    return st.stage_tournaments(documents(spark, folder, HEADER_COLUMNS))


def stage_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """Every deck line of every player of every tournament."""
    return st.stage_decklists(documents(spark, folder, ["players"]))


def stage_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matches numbered 1..N by tournament id, then position."""
    return st.stage_matches(documents(spark, folder, ["matches"]))


def stage_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """One result per match and distinct player, first entry kept."""
    return st.stage_match_results(documents(spark, folder, ["matches"]))


def attach_tournament(spark: SparkSession, folder: str) -> DataFrame:
    """Match results carrying the tournament id of their match."""
    return stage_match_results(spark, folder).select(
        "match_id", "player_id", "score", "tournament_id")


def label_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Match results labelled Winner, Looser or Draw."""
    docs = documents(spark, folder, ["matches"])
    return (st.with_match_ids(st.labelled_results(docs), st.match_numbering(docs))
            .select("match_id", "tournament_id", "player_id", "score", "winner_looser"))


def stage_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The card table with integer hit points, one row per URL."""
    return st.stage_cards(cards(spark, folder))


def played_creatures(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct creature cards appearing in deck lines."""
    return wh.played_creatures(documents(spark, folder, ["players"]))


def derive_card_set(spark: SparkSession, folder: str) -> DataFrame:
    """Played creatures with the set code read from their line names."""
    return wh.derive_card_set(wh.played_creatures(documents(spark, folder, ["players"])))


def flag_last_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog cards with the last-evolution flag."""
    return wh.flag_last_evolution(cards(spark, folder)).select(
        "full_url", "name", "card_type", "evolves_from", "is_last_evolution")


def build_decks(spark: SparkSession, folder: str) -> DataFrame:
    """Deck name per tournament and player."""
    return wh.build_decks(documents(spark, folder, ["players"]), cards(spark, folder))


def link_deck_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct deck and last-stage printing pairs."""
    return wh.link_deck_cards(documents(spark, folder, ["players"]), cards(spark, folder))


def deck_results(spark: SparkSession, folder: str) -> DataFrame:
    """Decided results with the earning player's deck and the global match id."""
    docs = documents(spark, folder, GAME_COLUMNS)
    res = wh.deck_results(docs, cards(spark, folder))
    return (st.with_match_ids(res, st.match_numbering(docs))
            .select("tournament_id", "match_id", "player_id", "deck", "winner_looser"))


def pair_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Each decided match from both sides as deck against opposing deck."""
    docs = documents(spark, folder, GAME_COLUMNS)
    pairs = wh.pair_matchups(wh.deck_results(docs, cards(spark, folder)))
    return (st.with_match_ids(pairs, st.match_numbering(docs))
            .select("tournament_id", "match_id", "deck1", "deck2", "win_deck1", "loss_deck1"))


def matchup_statistics(docs: DataFrame, catalog_cards: DataFrame) -> DataFrame:
    """Deck-against-deck statistics per tournament from prepared inputs."""
    return wh.matchup_stats(wh.pair_matchups(wh.deck_results(docs, catalog_cards)))


def matchup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tournament and ordered deck pair: decided matches, wins and losses."""
    return matchup_statistics(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def rank_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog set label with its release rank."""
    return wh.rank_sets(cards(spark, folder))


def tournament_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Card sets seen in each tournament by card name."""
    return wh.tournament_sets(documents(spark, folder, ["players"]), cards(spark, folder))


def newest_set(spark: SparkSession, folder: str) -> DataFrame:
    """Label of the newest set seen in each tournament."""
    return wh.newest_set(documents(spark, folder, ["players"]), cards(spark, folder))
