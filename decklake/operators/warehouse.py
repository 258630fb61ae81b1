"""Warehouse analytics: decks, outcomes and deck-against-deck statistics.

Deck identity follows the last-stage rule: a player's deck is the sorted set of
catalog names of the fully evolved creatures in their list. Inputs are
documents reduced to one version per id and the catalog reduced to one row per
URL; both reductions live in :mod:`decklake.operators.documents`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklake.functions.columns import SET_RANKS, card_set_code, deck_name, is_creature, set_rank
from decklake.functions.sizing import broadcast_if_small
from decklake.operators.staging import labelled_results, stage_decklists


def played_creatures(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(card_type, card_name, card_url)`` of creature deck lines, per ``by`` group."""
    return (stage_decklists(docs)
            .filter(is_creature("card_type"))
            .select(*by, "card_type", "card_name", "card_url")
            .distinct())


def derive_card_set(creatures: DataFrame) -> DataFrame:
    """Add ``extension``, the set code read from each creature line's name."""
    return creatures.withColumn("extension", card_set_code("card_name"))


def flag_last_evolution(cards: DataFrame) -> DataFrame:
    """Add ``is_last_evolution``: null for non-creatures; for a creature, false
    when any catalog card evolves from exactly its name, else true."""
    parents = (cards.select(F.col("evolves_from").alias("_parent"))
               .distinct())
    parents = broadcast_if_small(parents)
    joined = cards.join(parents, cards["name"] == parents["_parent"], "left")
    flag = F.when(is_creature("card_type"), F.col("_parent").isNull())
    return joined.withColumn("is_last_evolution", flag).drop("_parent")


def last_stage_cards(cards: DataFrame) -> DataFrame:
    """``(full_url, name)`` of creature cards that nothing evolves from."""
    return (flag_last_evolution(cards)
            .filter(F.col("is_last_evolution"))
            .select("full_url", "name"))


def deck_cards(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Per tournament and player: the deck name and its last-stage printings.

    Deck lines join the last-stage cards by URL (the catalog side is
    broadcast after a size check); the grouping reuses the documents'
    partitioning by tournament id. Players without a last-stage card give no row.
    Returns ``(tournament_id, player_id, deck, card_urls)``.
    """
    lines = docs.select(F.col("id").alias("tournament_id"),
                        F.explode("players").alias("p")).select(
        "tournament_id", F.col("p.id").alias("player_id"),
        F.explode("p.decklist.url").alias("card_url"))
    last = broadcast_if_small(last_stage_cards(cards))
    matched = lines.join(last, lines["card_url"] == last["full_url"])
    return (matched.groupBy("tournament_id", "player_id")
            .agg(deck_name(F.collect_set("name")).alias("deck"),
                 F.collect_set("full_url").alias("card_urls")))


def build_decks(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """The deck table ``(player_id, tournament_id, deck)``."""
    return deck_cards(docs, cards).select("player_id", "tournament_id", "deck")


def link_deck_cards(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct ``(deck, card_url)``: the printings seen in each deck name."""
    return (deck_cards(docs, cards)
            .select("deck", F.explode("card_urls").alias("card_url"))
            .distinct())


def attach_decks(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Add ``_deck`` to match results: a struct with the player's ``deck`` in that tournament, null without one.

    Results without a player id drop out. Decks and results are brought
    together by tournament alone, so groupings within a tournament that follow
    need no further shuffle.
    """
    known = decks.select("tournament_id", "player_id", F.struct("deck").alias("_deck"))
    player = Window.partitionBy("tournament_id", "player_id")
    return (results.unionByName(known, allowMissingColumns=True)
            .filter(F.col("tournament_id").isNotNull() & F.col("player_id").isNotNull())
            .repartition("tournament_id")
            .withColumn("_deck", F.max("_deck").over(player))
            .filter(F.col("match_pos").isNotNull()))


def deck_results(docs: DataFrame, cards: DataFrame, decks: DataFrame | None = None) -> DataFrame:
    """Decided results with the deck of the player who earned them.

    Draws and players without a deck drop out. Keyed by
    ``(tournament_id, match_pos, player_id)``; see :func:`attach_decks`.
    """
    if decks is None:
        decks = deck_cards(docs, cards)
    results = labelled_results(docs).filter(F.col("winner_looser").isin("Winner", "Looser"))
    return (attach_decks(results.select("tournament_id", "match_pos", "player_id", "winner_looser"), decks)
            .filter(F.col("_deck").isNotNull())
            .select("tournament_id", "match_pos", "player_id", F.col("_deck.deck").alias("deck"), "winner_looser"))


def pair_matchups(results: DataFrame, match_key: Sequence[str] = ("tournament_id", "match_pos")
                  ) -> DataFrame:
    """Every decided match from each side: deck against opposing deck.

    For each winner row, one row per loser row of the same match (or one row
    with a null ``deck2`` when the match has none), and the same from the
    losers' side. The decided rows of one match (a handful) are gathered
    into a winners list and a losers list, and the pairs come from plain
    generators over those lists: one aggregation, no self-join.
    """
    key = list(match_key)
    label = F.col("winner_looser")
    per_match = results.groupBy(*key).agg(
        F.collect_list(F.when(label == "Winner", F.col("deck"))).alias("w"),
        F.collect_list(F.when(label == "Looser", F.col("deck"))).alias("l"))
    sides = per_match.select(*key, F.explode(F.array(
        F.struct(F.lit(1).alias("win"), F.col("w").alias("own"), F.col("l").alias("other")),
        F.struct(F.lit(0).alias("win"), F.col("l").alias("own"), F.col("w").alias("other")),
    )).alias("s"))
    return (sides.select(*key, "s.win", F.explode("s.own").alias("deck1"), "s.other")
            .select(*key, "deck1", F.explode_outer("other").alias("deck2"),
                    F.col("win").alias("win_deck1"), (1 - F.col("win")).alias("loss_deck1")))


def matchup_stats(matchups: DataFrame, by: Sequence[str] = ("tournament_id",)) -> DataFrame:
    """Matches, wins and losses of deck1 against deck2, per ``by`` group.

    A null ``deck2`` is its own group. Partial aggregation runs before the
    shuffle, so a very popular deck pair does not overload one task.
    """
    return (matchups.groupBy(*by, "deck1", "deck2")
            .agg(F.count(F.lit(1)).alias("total_match"),
                 F.sum("win_deck1").cast("long").alias("match_win"),
                 F.sum("loss_deck1").cast("long").alias("match_loose")))


def rank_sets(cards: DataFrame, ranks: Sequence[tuple[str, int]] = SET_RANKS) -> DataFrame:
    """Each distinct set label with its release rank."""
    return (cards.select("extension").distinct()
            .withColumn("extension_order", set_rank("extension", ranks)))


def tournament_sets(docs: DataFrame, cards: DataFrame,
                    ranks: Sequence[tuple[str, int]] = SET_RANKS) -> DataFrame:
    """Distinct ``(tournament_id, extension, extension_order)`` seen in each tournament.

    Deck lines match catalog cards by exact name, every reprint counting.
    Both sides are reduced to distinct keys before the join so reprints do
    not multiply rows.
    """
    names = (stage_decklists(docs).select("tournament_id", "card_name").distinct())
    by_name = broadcast_if_small(
        cards.filter(F.col("extension").isNotNull())
        .select(F.col("name").alias("card_name"), "extension").distinct())
    return (names.join(by_name, "card_name")
            .select("tournament_id", "extension").distinct()
            .withColumn("extension_order", set_rank("extension", ranks)))


def newest_set(docs: DataFrame, cards: DataFrame,
               ranks: Sequence[tuple[str, int]] = SET_RANKS) -> DataFrame:
    """Per tournament, the label of its highest-ranked set (ties: smallest label).

    One row per document; null when none of its lines matched the catalog.
    """
    sets = tournament_sets(docs, cards, ranks)
    best = (sets.groupBy("tournament_id")
            .agg(F.min(F.struct(-F.col("extension_order"), F.col("extension")))
                 .alias("_best"))
            .select("tournament_id", F.col("_best.extension").alias("extension_max")))
    ids = docs.select(F.col("id").alias("tournament_id"))
    return ids.join(best, "tournament_id", "left")
