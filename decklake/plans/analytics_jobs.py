"""Report jobs over a folder holding ``tourney_docs``, ``card_catalog`` and ``crawled_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklake.functions.columns import event_day
from decklake.operators import analytics as an
from decklake.operators import deck_careers as dk
from decklake.operators import deck_choices as dc
from decklake.operators import warehouse as wh
from decklake.plans.collection_jobs import extract_sets
from decklake.plans.warehouse_jobs import GAME_COLUMNS, HEADER_COLUMNS, cards, documents
from decklake.sources.tables import read_catalog, read_documents, read_pages

# Reports that need both the header fields and the games of each document.
ALL_COLUMNS = HEADER_COLUMNS + GAME_COLUMNS


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cards, creatures and trainers per set code."""
    return an.catalog_summary(cards(spark, folder))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Players, non-empty decklists and matches per tournament."""
    return an.ingest_summary(documents(spark, folder, GAME_COLUMNS))


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document version that fails a load check, with the reason."""
    return an.validate_documents(read_documents(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each known kind of dirt in documents, catalog and pages."""
    return an.data_quality_report(read_documents(spark, folder),
                                  documents(spark, folder, GAME_COLUMNS),
                                  read_catalog(spark, folder), read_pages(spark, folder))


def tournament_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summary row per tournament."""
    return an.tournament_overview(documents(spark, folder, ALL_COLUMNS), cards(spark, folder))


def player_records(spark: SparkSession, folder: str) -> DataFrame:
    """Career per player."""
    return an.player_records(documents(spark, folder, GAME_COLUMNS))


def organizer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per organizer."""
    return an.organizer_activity(documents(spark, folder, HEADER_COLUMNS))


def matchup_stats_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Deck-against-deck statistics over all tournaments."""
    docs = documents(spark, folder, GAME_COLUMNS)
    return wh.matchup_stats(wh.pair_matchups(wh.deck_results(docs, cards(spark, folder))), by=())


def deck_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Players, results and win rate per deck."""
    return an.deck_win_rates(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def deck_popularity_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly deck shares."""
    return an.deck_popularity_weekly(documents(spark, folder, ALL_COLUMNS), cards(spark, folder))


def set_adoption_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of deck lines per card set."""
    return an.set_adoption_weekly(documents(spark, folder, ALL_COLUMNS))


def mirror_match_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each deck's decided matches played against the same deck."""
    docs = documents(spark, folder, GAME_COLUMNS)
    return an.mirror_match_share(wh.pair_matchups(wh.deck_results(docs, cards(spark, folder))))


def deck_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """First and last event and tournament count per deck."""
    return an.deck_lifespan(documents(spark, folder, ALL_COLUMNS), cards(spark, folder))


def card_inclusion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of decklists including each card name and average copies."""
    return an.card_inclusion_rates(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def top_cut_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Top-eight conversion per deck in tournaments of at least 32 players."""
    return an.top_cut_conversion(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def country_meta_share(spark: SparkSession, folder: str) -> DataFrame:
    """Deck shares per player country."""
    return an.country_meta_share(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def matchup_stats_by_set(spark: SparkSession, folder: str) -> DataFrame:
    """Deck-against-deck statistics per newest set of the tournament."""
    docs = documents(spark, folder, GAME_COLUMNS)
    c = cards(spark, folder)
    stats = wh.matchup_stats(wh.pair_matchups(wh.deck_results(docs, c)))
    return an.matchup_stats_by_set(stats, wh.newest_set(docs, c))


def evolution_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Root and depth of every creature name's evolution line."""
    return an.evolution_lines(cards(spark, folder))


def matchup_stats_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Deck-against-deck statistics per event week, to follow how matchups change."""
    docs = documents(spark, folder, ["date", *GAME_COLUMNS])
    stats = wh.matchup_stats(wh.pair_matchups(wh.deck_results(docs, cards(spark, folder))))
    return an.matchup_stats_weekly(stats, docs)


def deck_usage_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """The decks each player used and how they did with each."""
    return an.deck_usage_by_player(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def card_impact_by_deck(spark: SparkSession, folder: str) -> DataFrame:
    """How lists with a card fare compared with lists of the same deck without it."""
    return dc.card_impact_by_deck(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def card_swap_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How often players add or drop each card between tournaments with the same deck."""
    return dc.card_swap_trends(documents(spark, folder, ["date", "players"]), cards(spark, folder))


def deck_field_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Which deck to bring: expected win rates against the decks of the last four weeks."""
    docs = documents(spark, folder, ["date", *GAME_COLUMNS])
    last_day = F.lit(docs.agg(F.max(event_day("date"))).first()[0]).cast("date")
    return dc.deck_field_outlook(dc.deck_days(docs, cards(spark, folder)), last_day, matchup_stats_overall(spark, folder))


def set_release_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """How each card-set release changed which decks are played."""
    docs = documents(spark, folder, ["date", "players"])
    return dc.set_release_shifts(dc.deck_days(docs, cards(spark, folder)), extract_sets(spark, folder))


def best_deck_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which mix of decks a team should bring so that no established deck has an edge against it."""
    docs = documents(spark, folder, ["date", *GAME_COLUMNS])
    last_day = F.lit(docs.agg(F.max(event_day("date"))).first()[0]).cast("date")
    return dc.best_deck_mix(dc.deck_days(docs, cards(spark, folder)), last_day, matchup_stats_overall(spark, folder))


def card_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Which groups of cards are played together more often than chance would have it."""
    return dc.card_packages(documents(spark, folder, ["players"]))


def deck_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """The weeks in which a deck's popularity moved to a new level."""
    return dk.deck_turning_points(deck_popularity_weekly(spark, folder))


def deck_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How long players stay with each deck before they switch."""
    return dk.deck_retention(dk.deck_entries(documents(spark, folder, ["date", "players"]), cards(spark, folder)))


def deck_switch_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The typical paths players take from deck to deck."""
    return dk.deck_switch_paths(dk.deck_entries(documents(spark, folder, ["date", "players"]), cards(spark, folder)))


def weakness_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How much it helps a deck of each element when the opponent's creatures are weak to it."""
    return dc.weakness_effect(documents(spark, folder, GAME_COLUMNS), cards(spark, folder))


def typical_decklists(spark: SparkSession, folder: str) -> DataFrame:
    """For each deck, the list to copy: the one played that is closest to all others."""
    return dc.typical_decklists(documents(spark, folder, ["players"]), cards(spark, folder))
