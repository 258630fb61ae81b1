"""Flatten tournament documents and the card export into warehouse tables.

All functions take documents already reduced to one version per id (see
:func:`decklake.operators.documents.latest_documents`) unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklake.functions.columns import ascii_only, parse_event_date, parse_player_count
from decklake.session import checkpoint_dir

TOURNAMENT_COLUMNS = [
    "tournament_id", "tournament_name", "tournament_date", "tournament_organizer",
    "tournament_format", "tournament_nb_players",
]


def typed_tournaments(docs: DataFrame) -> DataFrame:
    """All documents with typed tournament fields; invalid fields become null."""
    return docs.select(
        F.col("id").alias("tournament_id"),
        ascii_only("name").alias("tournament_name"),
        parse_event_date("date").alias("tournament_date"),
        F.col("organizer").alias("tournament_organizer"),
        F.col("format").alias("tournament_format"),
        parse_player_count("nb_players").alias("tournament_nb_players"),
    )


def stage_tournaments(docs: DataFrame) -> DataFrame:
    """The tournament table: one typed row per document with a valid date and count.

    The name loses every non-ASCII character; the date must read as
    ``yyyy-MM-ddTHH:mm:ss.000Z``; the player count must be an optionally
    signed integer. Documents failing either go to :func:`quarantine_tournaments`.
    """
    return (typed_tournaments(docs)
            .filter(F.col("tournament_date").isNotNull()
                    & F.col("tournament_nb_players").isNotNull()))


def quarantine_tournaments(docs: DataFrame) -> DataFrame:
    """Documents the tournament table rejects, one row per reason."""
    reasons = F.array_compact(F.array(
        F.when(parse_event_date("date").isNull(), F.lit("bad_date")),
        F.when(parse_player_count("nb_players").isNull(), F.lit("bad_nb_players")),
    ))
    return (docs.select("id", "written_at", "date", "nb_players",
                        F.explode(reasons).alias("problem")))


def stage_decklists(docs: DataFrame) -> DataFrame:
    """One row per deck line of every player, with no deduplication."""
    players = docs.select(F.col("id").alias("tournament_id"),
                          F.explode("players").alias("p"))
    return players.select(
        "tournament_id",
        F.col("p.id").alias("player_id"),
        F.explode("p.decklist").alias("line"),
    ).select(
        "tournament_id", "player_id",
        F.col("line.type").alias("card_type"),
        F.col("line.name").alias("card_name"),
        F.col("line.url").alias("card_url"),
        F.col("line.count").alias("card_count"),
    )


def _first_result_per_player(results: str) -> F.Column:
    # Drop an entry when an earlier entry of the same match names the same player.
    # Most matches name distinct players, so the pairwise check runs only when
    # the distinct count shows a repeat (or a missing id).
    dedup = F.expr(
        f"filter({results}, (r, i) -> NOT exists(slice({results}, 1, i), "
        f"p -> p.player_id <=> r.player_id))")
    ids = F.col(results).getField("player_id")
    return F.when(F.size(F.array_distinct(ids)) == F.size(results), F.col(results)).otherwise(dedup)


def match_rows(docs: DataFrame) -> DataFrame:
    """One row per match: ``(tournament_id, match_pos, results)``.

    ``match_pos`` is the 1-based position in the document's array; ``results``
    keeps the first entry of each player, in array order.
    """
    m = docs.select(F.col("id").alias("tournament_id"),
                    F.posexplode("matches").alias("_pos", "m"))
    return m.select(
        "tournament_id",
        (F.col("_pos") + 1).alias("match_pos"),
        _first_result_per_player("m.match_results").alias("results"),
    )


def labelled_results(docs: DataFrame) -> DataFrame:
    """One row per match and distinct player with score and outcome label.

    Within a match, equal highest and lowest scores make every row a 'Draw';
    otherwise top scores are 'Winner' and the rest 'Looser' (spelling kept).
    Keyed by ``(tournament_id, match_pos)``; ``entries`` is the number of the match's rows.
    """
    m = match_rows(docs).select(
        "tournament_id", "match_pos",
        F.array_max(F.col("results.score")).alias("hi"),
        F.array_min(F.col("results.score")).alias("lo"),
        F.size("results").alias("entries"),
        F.explode("results").alias("r"))
    label = (F.when(F.col("hi") == F.col("lo"), F.lit("Draw"))
             .when(F.col("r.score") == F.col("hi"), F.lit("Winner"))
             .otherwise(F.lit("Looser")))
    return m.select(
        "tournament_id", "match_pos",
        F.col("r.player_id").alias("player_id"),
        F.col("r.score").alias("score"),
        label.alias("winner_looser"),
        "entries")


def match_numbering(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """First match id of each tournament, numbering all matches 1..N.

    Matches are ordered by tournament id (binary) and then array position.
    The running total is computed in a distributed way: tournaments are
    range-partitioned by id, each partition sums locally, and only the
    per-partition totals (one row per partition) are combined. The
    range-partitioned table is checkpointed so both uses see the same split.
    Returns ``(tournament_id, n_matches, first_match_id)``.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_t = docs.select(
        F.col("id").alias("tournament_id"),
        F.when(F.col("matches").isNull(), F.lit(0)).otherwise(F.size("matches"))
        .cast("long").alias("n_matches"))
    ranged = (per_t.repartitionByRange(partitions, "tournament_id")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_part").agg(F.sum("n_matches").alias("_total"))
    offsets = totals.select(
        "_part",
        (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_offset"))
    local = F.sum("n_matches").over(
        Window.partitionBy("_part").orderBy("tournament_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn("_upto", local)
            .join(F.broadcast(offsets), "_part")
            .select("tournament_id", "n_matches",
                    (F.col("_offset") + F.col("_upto") - F.col("n_matches") + 1)
                    .alias("first_match_id")))


def with_match_ids(rows: DataFrame, numbering: DataFrame) -> DataFrame:
    """Replace ``match_pos`` by the global ``match_id`` of the warehouse."""
    return (rows.join(numbering.select("tournament_id", "first_match_id"), "tournament_id")
            .withColumn("match_id", F.col("first_match_id") + F.col("match_pos") - 1)
            .drop("first_match_id"))


def stage_matches(docs: DataFrame) -> DataFrame:
    """The match table ``(id, tournament_id)`` with dense ids 1..N."""
    numbering = match_numbering(docs)
    m = docs.select(F.col("id").alias("tournament_id"),
                    F.posexplode("matches").alias("_pos", "_m"))
    return (with_match_ids(m.select("tournament_id", (F.col("_pos") + 1).alias("match_pos")),
                           numbering)
            .select(F.col("match_id").alias("id"), "tournament_id"))


def stage_match_results(docs: DataFrame) -> DataFrame:
    """The match-result table: one row per match and distinct player, first entry kept."""
    rows = match_rows(docs).select("tournament_id", "match_pos", F.explode("results").alias("r"))
    return (with_match_ids(rows, match_numbering(docs))
            .select("match_id", F.col("r.player_id").alias("player_id"),
                    F.col("r.score").alias("score"), "tournament_id"))


def stage_cards(catalog_first: DataFrame) -> DataFrame:
    """The card table: one row per card URL with an integer ``hp``.

    Takes the catalog reduced to its first row per URL. '' hit points become
    null; other text columns keep '' as it is.
    """
    hp = F.when(F.col("hp") == "", F.lit(None)).otherwise(F.col("hp").try_cast("int"))
    cols = [hp.alias("hp") if c == "hp" else F.col(c)
            for c in ["full_url", "name", "card_type", "stage", "evolves_from", "element_type",
                      "hp", "attack", "attack_effect", "ability", "ability_effect", "weakness",
                      "retreat", "illustrator", "flavor_text", "extension"]]
    return catalog_first.select(*cols)
