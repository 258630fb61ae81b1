"""Reports built on the warehouse operators: usage, results, careers and data quality.

Inputs are documents reduced to one version per id and the catalog reduced to
one row per URL, unless a function says it reads every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklake.functions.columns import (
    event_day,
    is_creature,
    parse_event_date,
    parse_player_count,
    strip_space,
    url_set_code,
    week_start,
)
from decklake.functions.sizing import broadcast_if_small
from decklake.operators import warehouse as wh
from decklake.operators.staging import labelled_results, match_rows, stage_decklists
from decklake.session import checkpoint_dir


def catalog_summary(cards: DataFrame) -> DataFrame:
    """Cards, creatures and trainers per set code read from the card URL."""
    return (cards.withColumn("set_code", url_set_code("full_url"))
            .groupBy("set_code")
            .agg(F.count_distinct("full_url").alias("cards"),
                 F.count_distinct(F.when(is_creature("card_type"), F.col("full_url"))).alias("creatures"),
                 F.count_distinct(F.when(F.col("card_type") == "Trainer", F.col("full_url")))
                 .alias("trainers")))


def ingest_summary(docs: DataFrame) -> DataFrame:
    """Players, non-empty decklists and matches collected per tournament."""
    return docs.select(
        F.col("id").alias("tournament_id"),
        F.size("players").alias("n_players"),
        F.size(F.filter("players", lambda p: F.size(p["decklist"]) > 0)).alias("n_decklists"),
        F.when(F.col("matches").isNull(), F.lit(0)).otherwise(F.size("matches")).alias("n_matches"),
    )


def validate_documents(all_docs: DataFrame) -> DataFrame:
    """One row per failed check of every stored document version.

    Reads every row (not only the latest). Rows equal in (id, written_at)
    are copies, so only the checked fields are deduplicated, never whole
    documents. Problems: bad_date, bad_nb_players, no_matches, no_players,
    superseded.
    """
    checked = (all_docs.select(
        "id", "written_at",
        parse_event_date("date").isNull().alias("bad_date"),
        parse_player_count("nb_players").isNull().alias("bad_nb_players"),
        F.col("matches").isNull().alias("no_matches"),
        (F.size("players") == 0).alias("no_players"))
        .distinct())
    newest = F.max("written_at").over(Window.partitionBy("id"))
    checked = checked.withColumn("superseded", F.coalesce(newest > F.col("written_at"), F.lit(False)))
    problems = F.array_compact(F.array(*[
        F.when(F.col(c), F.lit(c))
        for c in ["bad_date", "bad_nb_players", "no_matches", "no_players", "superseded"]]))
    return checked.select("id", "written_at", F.explode(problems).alias("problem"))


def data_quality_report(all_docs: DataFrame, docs: DataFrame, catalog: DataFrame,
                        pages: DataFrame) -> DataFrame:
    """Counts of each known kind of dirt, one row per check.

    ``all_docs`` and ``catalog`` are every stored row; ``docs`` holds the
    latest version per id. Each table gives all its counts in one aggregate;
    only these single rows are put together.
    """
    def counts(df: DataFrame, **checks) -> DataFrame:
        row = df.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(name) for name, expr in checks.items()])
        return row.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("check"), F.col(name).alias("n")) for name in checks])))

    def matches_where(test) -> Column:
        return F.sum(F.size(F.filter(F.coalesce("matches", F.array()), lambda m: test(m["match_results"]))))

    def repeats_player(results: Column) -> Column:
        # array_distinct keeps one null, so repeated missing ids count as well.
        return F.size(F.array_distinct(results["player_id"])) < F.size(results)

    every = all_docs.select("id", F.struct("id", "written_at").alias("version"),
                            parse_event_date("date").isNull().alias("bad_date"),
                            parse_player_count("nb_players").isNull().alias("bad_count"))
    known = broadcast_if_small(catalog.select(F.col("full_url").alias("card_url")).distinct())
    fetches = pages.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != 200).alias("errors"))
    parts = [
        counts(every, doc_rows=F.count(F.lit(1)),
               doc_exact_copies=F.count(F.lit(1)) - F.count_distinct("version"),
               doc_ids=F.count_distinct(F.struct("id")),
               doc_bad_date=F.count_if("bad_date"), doc_bad_nb_players=F.count_if("bad_count")),
        counts(docs, doc_null_matches=F.count_if(F.col("matches").isNull()),
               match_one_result=matches_where(lambda r: F.size(r) == 1),
               match_three_plus_results=matches_where(lambda r: F.size(r) >= 3),
               match_repeated_player=matches_where(repeats_player)),
        counts(stage_decklists(docs).select("card_url").join(known, "card_url", "left_anti"),
               line_uncatalogued=F.count(F.lit(1))),
        counts(catalog, catalog_repeated_url=F.count(F.lit(1)) - F.count_distinct("full_url")),
        counts(fetches, page_errors=F.sum("errors"), page_refetched_urls=F.count_if(F.col("n") > 1)),
    ]
    return reduce(DataFrame.unionByName, parts)


def match_draws(docs: DataFrame) -> DataFrame:
    """Per tournament, matches whose kept results all carry the same score."""
    m = match_rows(docs).select(
        "tournament_id",
        (F.array_max("results.score") == F.array_min("results.score")).alias("draw"))
    return m.groupBy("tournament_id").agg(F.count_if(F.col("draw")).cast("int").alias("draws"))


def tournament_overview(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Date, organizer, size, matches, draws and distinct decks per tournament."""
    decks = (wh.deck_cards(docs, cards).groupBy("tournament_id")
             .agg(F.count_distinct("deck").cast("int").alias("distinct_decks")))
    base = docs.select(
        F.col("id").alias("tournament_id"),
        parse_event_date("date").alias("tournament_date"),
        "organizer",
        F.size("players").alias("players_listed"),
        F.when(F.col("matches").isNull(), F.lit(0)).otherwise(F.size("matches")).alias("matches"))
    return (base.join(match_draws(docs), "tournament_id", "left")
            .join(decks, "tournament_id", "left")
            .select("tournament_id", "tournament_date", "organizer", "players_listed", "matches",
                    F.coalesce("draws", F.lit(0)).alias("draws"),
                    F.coalesce("distinct_decks", F.lit(0)).alias("distinct_decks")))


def player_entries(docs: DataFrame) -> DataFrame:
    """One row per players entry: ``(tournament_id, player_pos, player_id, placing, country, decklist)``."""
    return (docs.select(F.col("id").alias("tournament_id"),
                        F.posexplode("players").alias("player_pos", "p"))
            .select("tournament_id", "player_pos", F.col("p.id").alias("player_id"),
                    F.col("p.placing").alias("placing"), F.col("p.country").alias("country"),
                    F.col("p.decklist").alias("decklist")))


def _career_rows(docs: DataFrame) -> DataFrame:
    """One row per listing of a player in an event and one per match result, to be summed."""
    entries = player_entries(docs).filter(F.col("player_id").isNotNull())
    placing = parse_player_count("placing")
    listed = entries.select("tournament_id", "player_id",
                            F.when(placing >= 1, placing).alias("place"),
                            F.lit(0).alias("w"), F.lit(0).alias("l"), F.lit(0).alias("d"))
    results = (labelled_results(docs).filter(F.col("player_id").isNotNull())
               .select("tournament_id", "player_id", F.lit(None).cast("int").alias("place"),
                       (F.col("winner_looser") == "Winner").cast("int").alias("w"),
                       (F.col("winner_looser") == "Looser").cast("int").alias("l"),
                       (F.col("winner_looser") == "Draw").cast("int").alias("d")))
    return listed.unionByName(results)


def player_records(docs: DataFrame) -> DataFrame:
    """Career per player id: tournaments, wins, losses, draws and best placing."""
    both = _career_rows(docs)
    return (both.groupBy("player_id")
            .agg(F.count_distinct("tournament_id").alias("tournaments"),
                 F.sum("w").cast("long").alias("wins"),
                 F.sum("l").cast("long").alias("losses"),
                 F.sum("d").cast("long").alias("draws"),
                 F.min("place").alias("best_placing")))


def organizer_activity(docs: DataFrame) -> DataFrame:
    """Tournaments, entrants and first and last event per normalised organizer."""
    key = F.lower(strip_space("organizer"))
    rows = docs.select(key.alias("organizer_key"), "id",
                       parse_player_count("nb_players").alias("n"),
                       parse_event_date("date").alias("d"))
    return (rows.filter(F.col("organizer_key") != "")
            .groupBy("organizer_key")
            .agg(F.count_distinct("id").alias("tournaments"),
                 F.sum("n").cast("long").alias("entrants"),
                 F.min("d").alias("first_date"), F.max("d").alias("last_date")))


def deck_win_rates(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Players, wins, losses, draws and win rate per deck."""
    decks = wh.deck_cards(docs, cards).select("tournament_id", "player_id", "deck")
    per_player = (labelled_results(docs).groupBy("tournament_id", "player_id")
                  .agg(F.count_if(F.col("winner_looser") == "Winner").alias("w"),
                       F.count_if(F.col("winner_looser") == "Looser").alias("l"),
                       F.count_if(F.col("winner_looser") == "Draw").alias("d")))
    joined = decks.join(per_player, ["tournament_id", "player_id"], "left")
    agg = (joined.groupBy("deck")
           .agg(F.count(F.lit(1)).alias("players"),
                F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("wins"),
                F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("losses"),
                F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("draws")))
    decided = F.col("wins") + F.col("losses")
    return agg.withColumn("win_rate", F.when(decided > 0, F.col("wins") / decided))


def _decks_with_day(docs: DataFrame, cards: DataFrame) -> DataFrame:
    days = docs.select(F.col("id").alias("tournament_id"), event_day("date").alias("day"))
    return (wh.deck_cards(docs, cards).select("tournament_id", "player_id", "deck")
            .join(days, "tournament_id"))


def with_shares(counts: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Add ``out``, each row's part of the sum of ``value`` over its ``group``."""
    totals = counts.groupBy(group).agg(F.sum(value).alias("_total"))
    return counts.join(totals, group).withColumn(out, F.col(value) / F.col("_total")).drop("_total")


def deck_popularity_weekly(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Weekly share of each deck among all decks played that week."""
    rows = (_decks_with_day(docs, cards).filter(F.col("day").isNotNull())
            .withColumn("week_start", week_start("day")))
    counts = rows.groupBy("week_start", "deck").agg(F.count(F.lit(1)).alias("players"))
    return with_shares(counts, "week_start", "players", "share")


def set_adoption_weekly(docs: DataFrame) -> DataFrame:
    """Weekly share of deck lines drawn from each card set (code read from the URL)."""
    # Each line takes its week from its own document, so lines are counted where they are read.
    lists = (docs.select(week_start(event_day("date")).alias("week_start"), F.explode("players.decklist").alias("lines"))
             .filter(F.col("week_start").isNotNull()))
    lines = (lists.select("week_start", F.explode("lines.url").alias("card_url"))
             .select("week_start", url_set_code("card_url").alias("set_code")))
    counts = lines.groupBy("week_start", "set_code").agg(F.count(F.lit(1)).alias("lines"))
    return with_shares(counts, "week_start", "lines", "share")


def mirror_match_share(matchups: DataFrame) -> DataFrame:
    """Per deck, decided matches and the share played against the same deck."""
    return (matchups.groupBy(F.col("deck1").alias("deck"))
            .agg(F.count(F.lit(1)).alias("decided"),
                 F.count_if(F.col("deck2") == F.col("deck1")).alias("mirrors"))
            .withColumn("mirror_share", F.col("mirrors") / F.col("decided")))


def deck_lifespan(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """First and last event date and number of tournaments per deck."""
    dates = docs.select(F.col("id").alias("tournament_id"), parse_event_date("date").alias("d"))
    return (wh.deck_cards(docs, cards).select("tournament_id", "deck")
            .join(dates, "tournament_id")
            .groupBy("deck")
            .agg(F.count_distinct("tournament_id").alias("tournaments"),
                 F.min("d").alias("first_date"), F.max("d").alias("last_date")))


def card_inclusion_rates(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Share of decklists including each catalog card name, and average copies."""
    lists = player_entries(docs).filter(F.size("decklist") > 0)
    # One number: the count of all decklists, used as the share's denominator.
    total = lists.count()
    lines = lists.select("tournament_id", "player_pos", F.explode("decklist").alias("l")).select(
        "tournament_id", "player_pos", F.col("l.url").alias("url"), F.col("l.count").alias("n"))
    names = broadcast_if_small(cards.select(F.col("full_url").alias("url"), F.col("name").alias("card_name")))
    per_list = (lines.join(names, "url")
                .groupBy("tournament_id", "player_pos", "card_name")
                .agg(F.sum("n").alias("copies")))
    per_name = per_list.groupBy("card_name").agg(F.count(F.lit(1)).alias("decklists"),
                                                 F.avg("copies").alias("avg_copies"))
    return per_name.select("card_name", "decklists",
                           (F.col("decklists") / F.lit(float(total) if total else None)).alias("share"),
                           "avg_copies")


def _best_placing(docs: DataFrame) -> DataFrame:
    placing = parse_player_count("placing")
    return (player_entries(docs).groupBy("tournament_id", "player_id")
            .agg(F.min(placing).alias("best_place"),
                 F.min("country").alias("country")))


def top_cut_conversion(docs: DataFrame, cards: DataFrame, min_players: int = 32,
                       cut: int = 8) -> DataFrame:
    """How often each deck reaches the top cut of large tournaments, against how often it is played."""
    large = docs.filter(F.size("players") >= min_players)
    decks = wh.deck_cards(large, cards).select("tournament_id", "player_id", "deck")
    rows = decks.join(_best_placing(large), ["tournament_id", "player_id"], "left")
    in_cut = F.col("best_place").between(1, cut)
    return (rows.groupBy("deck")
            .agg(F.count(F.lit(1)).alias("field"),
                 F.count_if(F.coalesce(in_cut, F.lit(False))).alias("top_cut"))
            .withColumn("conversion", F.col("top_cut") / F.col("field")))


def country_meta_share(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Share of each deck among the decks of players from each country."""
    decks = wh.deck_cards(docs, cards).select("tournament_id", "player_id", "deck")
    rows = (decks.join(_best_placing(docs), ["tournament_id", "player_id"])
            .filter(F.col("country").isNotNull()))
    counts = rows.groupBy("country", "deck").agg(F.count(F.lit(1)).alias("players"))
    return with_shares(counts, "country", "players", "share")


def matchup_stats_weekly(stats: DataFrame, docs: DataFrame) -> DataFrame:
    """Deck-against-deck statistics summed per event week; events without a readable day are left out."""
    weeks = (docs.select(F.col("id").alias("tournament_id"), week_start(event_day("date")).alias("week_start"))
             .filter(F.col("week_start").isNotNull()))
    return (stats.join(weeks, "tournament_id").groupBy("week_start", "deck1", "deck2")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("total_match", "match_win", "match_loose")]))


def deck_usage_by_player(docs: DataFrame, cards: DataFrame) -> DataFrame:
    """Per player and deck: events played with it, results there and best placing."""
    decks = wh.deck_cards(docs, cards).select("tournament_id", "player_id", "deck")
    return (_career_rows(docs).join(decks, ["tournament_id", "player_id"]).groupBy("player_id", "deck")
            .agg(F.count_distinct("tournament_id").alias("tournaments"), F.sum("w").cast("long").alias("wins"),
                 F.sum("l").cast("long").alias("losses"), F.sum("d").cast("long").alias("draws"),
                 F.min("place").alias("best_placing")))


def matchup_stats_by_set(stats: DataFrame, newest: DataFrame) -> DataFrame:
    """Deck-against-deck statistics summed per newest set of the tournament."""
    return (stats.join(newest, "tournament_id", "left")
            .groupBy("extension_max", "deck1", "deck2")
            .agg(F.sum("total_match").cast("long").alias("total_match"),
                 F.sum("match_win").cast("long").alias("match_win"),
                 F.sum("match_loose").cast("long").alias("match_loose")))


def evolution_lines(cards: DataFrame) -> DataFrame:
    """Root of each creature name's evolution line and its distance from it.

    The parent of a name is the smallest non-empty ``evolves_from`` among
    creature cards of that name. Walks advance one parent link per pass
    (a broadcast join against the parent table); a walk that revisits a
    name gets null root and depth. Passes stop when no walk advances.
    """
    creatures = cards.filter(is_creature("card_type"))
    parents = (creatures.groupBy("name")
               .agg(F.min(F.when(F.col("evolves_from") != "", F.col("evolves_from"))).alias("parent")))
    names = parents.select("name")
    # Only links to a parent that is itself a creature name can be followed.
    links = (parents.filter(F.col("parent").isNotNull())
             .join(names.withColumnRenamed("name", "parent"), "parent")
             .select(F.col("name").alias("cur"), F.col("parent").alias("next")))
    checkpoint_dir(cards.sparkSession)
    links = broadcast_if_small(links)
    walks = names.select("name", F.col("name").alias("cur"), F.lit(0).alias("depth"),
                         F.array("name").alias("path"), F.lit(False).alias("cycle"),
                         F.lit(True).alias("active"))
    while True:
        step = walks.join(links, "cur", "left")
        moving = F.col("active") & F.col("next").isNotNull() & ~F.col("cycle")
        walks = step.select(
            "name",
            F.when(moving, F.col("next")).otherwise(F.col("cur")).alias("cur"),
            F.when(moving, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(moving, F.array_append("path", F.col("next"))).otherwise(F.col("path")).alias("path"),
            (F.col("cycle") | (moving & F.array_contains("path", F.col("next")))).alias("cycle"),
            moving.alias("active"),
        ).checkpoint(eager=True)
        if walks.filter(F.col("active") & ~F.col("cycle")).limit(1).count() == 0:
            break
    return walks.select(
        "name",
        F.when(~F.col("cycle"), F.col("cur")).alias("root"),
        F.when(~F.col("cycle"), F.col("depth")).alias("depth"))
