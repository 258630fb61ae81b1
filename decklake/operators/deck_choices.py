"""Reports for choosing and building a deck: card effects, card swaps, the current field, set releases.

Documents are the latest version per id, the catalog one row per URL.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklake.functions.columns import deck_name, event_day, is_creature
from decklake.functions.sizing import broadcast_if_small
from decklake.operators import warehouse as wh
from decklake.operators.staging import labelled_results, stage_decklists
from decklake.session import checkpoint_dir, keep

WINDOW_DAYS = 28
# A package of cards must be in this share of all lists.
PACKAGE_SHARE = 0.02
# An established deck has this share of the field, so there are at most 200 of them.
ESTABLISHED_SHARE = 0.005
# Even games added to each record of one deck against another, so that a few lucky ones decide nothing.
EVEN_GAMES = 10
# No deck may win more than this above one half against the mix.
MIX_TOLERANCE = 0.002


def deck_days(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Players per event day and deck: ``(day, deck, players)``; unreadable days are left out."""
    days = docs.select(F.col("id").alias("tournament_id"), event_day("date").alias("day")).where("day is not null")
    return (wh.deck_cards(docs, cards).select("tournament_id", "deck").join(days, "tournament_id")
            .groupBy("day", "deck").agg(F.count(F.lit(1)).alias("players")))


def printed_name() -> Column:
    """Card name of a deck line; creature lines lose their last `` (`` and what follows."""
    return F.when(is_creature("card_type"), F.regexp_replace("card_name", r"(?s)^(.*) \(.*$", "$1")).otherwise(F.col("card_name"))


def lists_with_names(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per tournament and player with a deck: ``deck`` and the distinct card ``names`` played.

    Creature lines lose their last `` (`` and what follows, so printings of a card count as one.
    One grouping of the lines gives both. Players without a last-stage card have no deck and are left out.
    """
    last = broadcast_if_small(wh.last_stage_cards(cards))
    lines = stage_decklists(docs)
    return (lines.join(last, lines["card_url"] == last["full_url"], "left").groupBy("tournament_id", "player_id")
            .agg(deck_name(F.collect_set("name")).alias("deck"), F.collect_set(printed_name()).alias("names"),
                 F.count("full_url").alias("_last"))
            .filter("_last > 0").drop("_last"))


def card_packages(docs: DataFrame, least_share: float = PACKAGE_SHARE) -> DataFrame:
    """Groups of cards found together in at least ``least_share`` of all lists, and more often than chance would have it.

    Frequent sets come from parallel pattern growth over the distinct cards of
    each player's list. A set counts if no card can be added to it without
    losing a list, so a package is shown whole and not with all its parts.
    ``lift`` compares its share of the lists with the product of its cards' shares.
    """
    lists = keep(stage_decklists(docs).groupBy("tournament_id", "player_id").agg(F.collect_set(printed_name()).alias("items"))
                 .where(F.size("items") > 0).select("items"))
    total = lists.count()
    if not total:
        return docs.sparkSession.createDataFrame([], "cards string, size int, lists long, share double, lift double")
    # Half a list below the smallest count that is enough, so that rounding cannot exclude it.
    enough = math.ceil(round(least_share * total, 6))
    sets = (FPGrowth(itemsCol="items", minSupport=max(enough - 0.5, 0.5) / total).fit(lists).freqItemsets
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("lists")).checkpoint())
    # A larger set with as many lists is frequent too, and one card more is enough to look at.
    wider = (sets.where(F.size("items") > 2).select("lists", F.explode(F.transform("items", lambda c: F.array_remove("items", c))).alias("items"))
             .groupBy("items").agg(F.max("lists").alias("kept")))
    packages = (sets.where(F.size("items") > 1).join(wider, "items", "left").where("kept is null or kept < lists"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("card"), (F.col("lists") / total).alias("alone"))
    chance = (packages.select("items", "lists", F.explode("items").alias("card")).join(broadcast_if_small(single), "card")
              .groupBy("items", "lists").agg(F.product("alone").alias("chance")))
    share = F.col("lists") / total
    return (chance.select(F.array_join("items", " + ").alias("cards"), F.size("items").alias("size"), "lists", share.alias("share"),
                          (share / F.col("chance")).alias("lift")).where("lift > 1"))


def card_impact_by_deck(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Per deck and card: how lists with the card did, against lists of the same deck without it."""
    results = (labelled_results(docs).groupBy("tournament_id", "player_id")
               .agg(F.count_if(F.col("winner_looser") == "Winner").alias("w"),
                    F.count_if(F.col("winner_looser") == "Looser").alias("l")))
    lists = lists_with_names(docs, cards).join(results, ["tournament_id", "player_id"], "left")
    # A null in the names marks the row that counts the whole deck, so lists are read once.
    marked = lists.select("deck", "w", "l", F.explode(F.array_append("names", F.lit(None))).alias("card_name"))
    sums = marked.groupBy("deck", "card_name").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("w", "l")])
    checkpoint_dir(docs.sparkSession)
    sums = sums.checkpoint()
    whole = sums.where("card_name is null").select("deck", *[F.col(c).alias(f"all_{c}") for c in ("n", "w", "l")])

    def rate(won: Column, lost: Column) -> Column:
        return F.when(won + lost > 0, won / (won + lost))

    return sums.where("card_name is not null").join(whole, "deck").select(
        "deck", "card_name", F.col("n").alias("lists_with"), (F.col("all_n") - F.col("n")).alias("lists_without"),
        rate(F.col("w"), F.col("l")).alias("win_rate_with"),
        rate(F.col("all_w") - F.col("w"), F.col("all_l") - F.col("l")).alias("win_rate_without"))


def card_swap_trends(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """How often players add or drop each card from one tournament to their next with the same deck.

    A window holds one player's lists of one deck, at most one per tournament.
    """
    # Date and id together name the tournament, which also puts a player's lists in order.
    dated = docs.withColumn("id", F.struct("date", "id"))
    order = Window.partitionBy("player_id", "deck").orderBy("tournament_id")
    steps = lists_with_names(dated, cards).withColumn("before", F.lag("names").over(order)).where("before is not null")
    swaps = F.concat(
        F.transform(F.array_except("names", "before"), lambda c: F.struct(c.alias("card_name"), F.lit(1).alias("added"))),
        F.transform(F.array_except("before", "names"), lambda c: F.struct(c.alias("card_name"), F.lit(0).alias("added"))))
    return (steps.select(F.inline(swaps)).groupBy("card_name")
            .agg(F.sum("added").alias("added"), F.count_if(F.col("added") == 0).alias("dropped")))


def deck_field_outlook(days: DataFrame, last_day: Column, overall: DataFrame) -> DataFrame:
    """Expected win rate of each deck now being played against all of them.

    ``days`` are :func:`deck_days`, ``last_day`` the latest event day, and
    ``overall`` the deck-against-deck statistics over all events. The field is
    the last 28 days; an opponent counts by its share of the field, when
    the two decks have met.
    """
    checkpoint_dir(days.sparkSession)
    field = (days.where(F.col("day") > F.date_sub(last_day, WINDOW_DAYS))
             .groupBy("deck").agg(F.sum("players").alias("players")).checkpoint())
    total = field.agg(F.sum("players")).first()[0]
    field = field.withColumn("share", F.col("players") / F.lit(total))
    opponents = broadcast_if_small(field.select(F.col("deck").alias("deck2"), F.col("share").alias("weight")))
    record = F.col("match_win") / F.col("total_match")
    met = (overall.join(opponents, "deck2").groupBy(F.col("deck1").alias("deck"))
           .agg(F.sum("weight").alias("covered_share"),
                (F.sum(F.col("weight") * record) / F.sum("weight")).alias("expected_win_rate")))
    return field.join(met, "deck", "left").select(
        "deck", "players", "share", F.coalesce("covered_share", F.lit(0.0)).alias("covered_share"), "expected_win_rate")


def balanced_mix(win_rates: np.ndarray, tolerance: float = MIX_TOLERANCE) -> np.ndarray:
    """Shares of a mix that no option beats by more than ``tolerance``, for rates with ``w[i, j] + w[j, i] = 1``.

    Multiplicative weights: options that do well against the mix so far gain
    weight, and the average of all mixes tends to a balanced one. Counting the
    last result twice and the one before it off makes the average settle faster.
    """
    gains = win_rates - 0.5
    scores, last, total = np.zeros(len(gains)), np.zeros(len(gains)), np.zeros(len(gains))
    rounds = 0
    while True:
        weights = np.exp(scores + last - (scores + last).max())
        mix = weights / weights.sum()
        last = gains @ mix
        scores, total, rounds = scores + last, total + mix, rounds + 1
        if rounds % 100 == 0 and (gains @ (total / rounds)).max() <= tolerance:
            return total / total.sum()


def best_deck_mix(days: DataFrame, last_day: Column, overall: DataFrame) -> DataFrame:
    """A mix of decks against which no established deck has an edge, and how each of these fares against it.

    ``days`` are :func:`deck_days`, ``last_day`` the latest event day, ``overall``
    the deck-against-deck statistics over all events. Established decks make up
    at least 0.5% of the last 28 days' field each, so their matrix of win rates has at
    most 200 rows, and one task solves it.
    """
    checkpoint_dir(days.sparkSession)
    field = (days.where(F.col("day") > F.date_sub(last_day, WINDOW_DAYS))
             .groupBy("deck").agg(F.sum("players").alias("players")).checkpoint())
    total = field.agg(F.sum("players")).first()[0] or 0
    decks = field.where(F.col("players") >= ESTABLISHED_SHARE * total).select("deck")
    pairs = overall.join(F.broadcast(decks.withColumnRenamed("deck", "deck1")), "deck1").join(F.broadcast(decks.withColumnRenamed("deck", "deck2")), "deck2")
    # Each deck also comes without an opponent, so that decks which never met another one have their row.
    records = pairs.select("deck1", "deck2", "total_match", "match_win").unionByName(decks.withColumnRenamed("deck", "deck1"), allowMissingColumns=True)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(rows["deck1"]))
        place = {name: n for n, name in enumerate(names)}
        rates = np.full((len(names), len(names)), 0.5)
        met = rows.dropna(subset=["deck2"])
        rates[met["deck1"].map(place), met["deck2"].map(place)] = (met["match_win"] + EVEN_GAMES / 2) / (met["total_match"] + EVEN_GAMES)
        mix = balanced_mix(rates)
        return pd.DataFrame({"deck": names, "mix_share": mix, "win_rate_against_mix": rates @ mix})

    return records.withColumn("matrix", F.lit(0)).groupBy("matrix").applyInPandas(solve, "deck string, mix_share double, win_rate_against_mix double")


def set_release_shifts(days: DataFrame, sets: DataFrame) -> DataFrame:
    """Deck shares in the four weeks before and the four weeks from each card-set release.

    ``days`` are :func:`deck_days`; ``sets`` has ``release_date`` as text such as
    ``02 Dec 24``, and other texts are left out. Each release is spread over the
    56 days around it, so events meet it by an equal day.
    """
    checkpoint_dir(days.sparkSession)
    written = F.when(F.col("release_date").rlike(r"^\d{1,2} [A-Z][a-z]{2} \d{2}\z"), F.col("release_date"))
    released = F.try_to_timestamp(written, F.lit("d MMM yy")).cast("date")
    windows = (sets.select(released.alias("release_date")).where("release_date is not null").distinct()
               .select("release_date", F.explode(F.sequence(F.lit(-WINDOW_DAYS), F.lit(WINDOW_DAYS - 1))).alias("offset"))
               .select("release_date", "offset", F.date_add("release_date", F.col("offset")).alias("day")))
    players = (days.join(broadcast_if_small(windows), "day").groupBy("release_date", "deck")
               .agg(*[F.coalesce(F.sum(F.when(side, F.col("players"))), F.lit(0)).alias(name) for name, side in
                      (("players_before", F.col("offset") < 0), ("players_after", F.col("offset") >= 0))]).checkpoint())
    totals = players.groupBy("release_date").agg(F.sum("players_before").alias("before"), F.sum("players_after").alias("after"))
    return players.join(totals, "release_date").select(
        "release_date", "deck", "players_before", "players_after",
        F.when(F.col("before") > 0, F.col("players_before") / F.col("before")).alias("share_before"),
        F.when(F.col("after") > 0, F.col("players_after") / F.col("after")).alias("share_after"))


def weakness_effect(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """How decks with creatures of an element do, by whether the opponent has a creature weak to it.

    Counts fully evolved creatures of both players of every decided match, from both sides.
    """
    last = (wh.flag_last_evolution(cards).where("is_last_evolution")
            .select(F.col("full_url").alias("card_url"), F.nullif("element_type", F.lit("")).alias("element"), "weakness"))
    creatures = (stage_decklists(docs).join(broadcast_if_small(last), "card_url").groupBy("tournament_id", "player_id")
                 .agg(F.collect_set("element").alias("elements"), F.collect_set("weakness").alias("weak_to")))
    sides = labelled_results(docs).where("winner_looser != 'Draw'").join(creatures, ["tournament_id", "player_id"])
    side = F.struct("elements", "weak_to")
    # The players of one match are few, so they can be gathered and paired in place.
    matches = sides.groupBy("tournament_id", "match_pos").agg(
        F.collect_list(F.when(F.col("winner_looser") == "Winner", side)).alias("won"),
        F.collect_list(F.when(F.col("winner_looser") == "Looser", side)).alias("lost"))
    pairs = matches.select(F.explode("won").alias("w"), "lost").select("w", F.explode("lost").alias("l"))

    def seen(own: str, other: str, won: int) -> Column:
        return F.transform(f"{own}.elements", lambda e: F.struct(
            e.alias("element"), F.array_contains(f"{other}.weak_to", e).alias("opponent_weak"), F.lit(won).alias("won")))

    return (pairs.select(F.inline(F.concat(seen("w", "l", 1), seen("l", "w", 0)))).groupBy("element", "opponent_weak")
            .agg(F.count(F.lit(1)).alias("total_match"), F.sum("won").alias("match_win"), F.avg("won").alias("win_rate")))


def lists_with_copies(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per tournament and player with a deck: ``deck`` and ``cards``, the copies of each card name.

    One grouping of the lines gives both. Lines without a name or a count are skipped.
    """
    last = broadcast_if_small(wh.last_stage_cards(cards))
    lines = stage_decklists(docs).withColumn("card_name", printed_name())
    line = F.struct("card_name", F.col("card_count").cast("long").alias("copies"))
    names = F.array_distinct("lines.card_name")
    # Few lists have a card on several lines, so copies are added up for these only.
    added = F.transform(names, lambda name: F.struct(name.alias("card_name"), F.aggregate(
        F.filter("lines", lambda c: c["card_name"] == name), F.lit(0).cast("long"), lambda total, c: total + c["copies"]).alias("copies")))
    return (lines.join(last, lines["card_url"] == last["full_url"], "left").groupBy("tournament_id", "player_id")
            .agg(deck_name(F.collect_set("name")).alias("deck"), F.count("full_url").alias("_last"),
                 F.collect_list(F.when(F.col("card_name").isNotNull() & F.col("card_count").isNotNull(), line)).alias("lines"))
            .filter("_last > 0")
            .select("tournament_id", "player_id", "deck", F.when(F.size(names) == F.size("lines"), F.col("lines")).otherwise(added).alias("cards")))


def typical_decklists(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """For each deck, the list played that differs least from all lists of the deck, card by card.

    Two lists differ by the sum of their differences in copies of each card. How
    far a number of copies is from all lists follows from how many lists
    have each number, so no two lists are ever compared. What that is for the
    most played decks goes to every task; only lists of rare decks are shuffled to it.
    """
    lists = keep(lists_with_copies(docs, cards))
    sizes = lists.groupBy("deck").agg(F.count(F.lit(1)).alias("lists"))
    counts = keep(lists.select("deck", F.inline("cards")).groupBy("deck", "card_name", "copies").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("deck", "card_name").agg(F.collect_list(F.struct("copies", "n")).alias("counts"), F.sum("n").alias("having"))
                  .join(sizes, "deck"))

    def distance(of: Column) -> Column:
        listed = F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c["n"] * F.abs(c["copies"] - of))
        return listed + (F.col("lists") - F.col("having")) * F.abs(of)

    none = distance(F.lit(0).cast("long"))
    # What a list's distance to all others gains or loses by having these copies instead of none.
    change = counts.select("deck", "card_name", F.explode("counts.copies").alias("copies"), "counts", "having", "lists").select(
        "deck", "card_name", "copies", "lists", (distance(F.col("copies")) - none).alias("change"))
    without_any = counts.groupBy("deck").agg(F.first("lists").alias("lists"), F.sum(none).alias("without_any"))
    # At most a thousand decks have this share of all lists.
    often = F.col("lists") * 1000 >= lists.count()
    popular = F.broadcast(without_any.where(often).select("deck"))

    def changes(of: str, table: DataFrame) -> DataFrame:
        lines = lists.join(popular, "deck", of).select("deck", "tournament_id", "player_id", F.inline_outer("cards"))
        return lines.join(table.drop("lists"), ["deck", "card_name", "copies"], "left").select("deck", "tournament_id", "player_id", "change")

    totals = (changes("left_semi", broadcast_if_small(change.where(often))).unionByName(changes("left_anti", change.where(~often)))
              .groupBy("deck", "tournament_id", "player_id").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change")))
    best = keep(totals.groupBy("deck").agg(F.min(F.struct("change", "tournament_id", "player_id")).alias("of")).join(without_any, "deck")
                .select("deck", "of.tournament_id", "of.player_id", "lists",
                        ((F.col("without_any") + F.col("of.change")) / F.col("lists")).alias("avg_difference")))
    same = ((F.col("d.deck") == F.col("c.deck")) & (F.col("d.tournament_id") == F.col("c.tournament_id"))
            & F.col("d.player_id").eqNullSafe(F.col("c.player_id")))
    return (lists.alias("c").join(broadcast_if_small(best).alias("d"), same)
            .select("d.deck", F.inline("cards"), "d.tournament_id", "d.player_id", "lists", "avg_difference"))
