"""Edge cases of the staging and deck rules, on small made-up rows."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from decklake import schemas
from decklake.functions.columns import card_set_code, parse_player_count, set_rank
from decklake.operators import warehouse as wh
from decklake.operators.documents import latest_documents
from decklake.operators.staging import labelled_results, match_rows


def _doc(spark, matches, players=None, when=dt.datetime(2025, 1, 1)):
    row = ("T", "n", "2025-01-01T00:00:00.000Z", "o", "1", "3", players or [], matches, when)
    return spark.createDataFrame([row], schemas.STORED_DOCUMENT)


def test_repeated_player_keeps_first_entry(spark):
    docs = _doc(spark, [([("a", 1), ("b", 2), ("a", 2)],)])
    rows = match_rows(docs).collect()
    assert [(r.player_id, r.score) for r in rows[0].results] == [("a", 1), ("b", 2)]
    labels = {r.player_id: r.winner_looser for r in labelled_results(docs).collect()}
    assert labels == {"a": "Looser", "b": "Winner"}


def test_three_way_match_pairs_every_winner_with_every_loser(spark):
    docs = _doc(spark, [([("a", 2), ("b", 2), ("c", 0)],)])
    labels = {r.player_id: r.winner_looser for r in labelled_results(docs).collect()}
    assert labels == {"a": "Winner", "b": "Winner", "c": "Looser"}
    results = spark.createDataFrame(
        [("T", 1, "a", "X", "Winner"), ("T", 1, "b", "Y", "Winner"), ("T", 1, "c", "Z", "Looser")],
        "tournament_id string, match_pos int, player_id string, deck string, winner_looser string")
    pairs = sorted((r.deck1, r.deck2, r.win_deck1) for r in wh.pair_matchups(results).collect())
    assert pairs == [("X", "Z", 1), ("Y", "Z", 1), ("Z", "X", 0), ("Z", "Y", 0)]


def test_set_code_edge_cases(spark):
    names = ["Tree (A2a-7)", "Broken (A1", "Odd )x(A1-2", "Promo (P-A-3)", "Trainer", "Bare (A3)"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(card_set_code("n").alias("c")).collect()]
    assert got == ["A2a", "", "", "P-A", "No extension", "A3"]


def test_set_rank_first_listed_code_wins(spark):
    df = spark.createDataFrame([("S (A1a)",), ("S (A2)",), ("Promo (P-A)",), ("Mixed (A3a) (A1)",)], "e string")
    assert [r.r for r in df.select(set_rank("e").alias("r")).collect()] == [3, 4, 1, 2]


def test_player_count_parsing(spark):
    df = spark.createDataFrame([(" 48",), ("48+",), ("",), ("+7",), ("-3",), ("99999999999",)], "v string")
    assert [r.n for r in df.select(parse_player_count("v").alias("n")).collect()] == [48, None, None, 7, -3, None]


def test_newest_set_ties_go_to_smallest_label(spark):
    cards = spark.createDataFrame(
        [("u1", "Coach", "Trainer", "", "Zeta Promo", 0), ("u2", "Coach", "Trainer", "", "Alpha Promo", 1)],
        "full_url string, name string, card_type string, evolves_from string, extension string, pos long")
    line = [("Trainer", "u1", "Coach", 1)]
    docs = latest_documents(_doc(spark, None, players=[("p", "P", "1", None, line)]))
    assert [r.extension_max for r in wh.newest_set(docs, cards).collect()] == ["Alpha Promo"]


def test_stray_catalog_file_is_not_a_tournament(spark):
    from decklake.sources.tables import read_documents_json

    folder = tempfile.mkdtemp(prefix="docs-json-")
    # A made-up document and a catalog export that landed in the same folder.
    with open(os.path.join(folder, "t1.json"), "w") as fh:
        json.dump({"id": "T1", "name": "n", "date": "d", "organizer": "o", "format": "1",
                   "nb_players": "2", "players": [], "matches": []}, fh, indent=2)
    with open(os.path.join(folder, "cards.json"), "w") as fh:
        json.dump([{"full_url": "u", "name": "Seed"}], fh, indent=2)
    docs = read_documents_json(spark, folder)
    assert [r.id for r in docs.collect()] == ["T1"]


def test_player_without_deck_card_has_no_deck(spark):
    cards = spark.createDataFrame(
        [("u1", "Seed", "Pokémon", "", "S (A1)", 0), ("u2", "Tree", "Pokémon", "Seed", "S (A1)", 1)],
        "full_url string, name string, card_type string, evolves_from string, extension string, pos long")
    players = [("p", "P", "1", None, [("Pokémon", "u1", "Seed (A1-1)", 1)]),
               ("q", "Q", "2", None, [("Pokémon", "u2", "Tree (A1-2)", 1)])]
    docs = latest_documents(_doc(spark, None, players=players))
    decks = {r.player_id: r.deck for r in wh.build_decks(docs, cards).collect()}
    assert decks == {"q": "Tree"}
    assert wh.flag_last_evolution(cards).filter(F.col("is_last_evolution")).count() == 1


def test_latest_documents_paths_agree(spark):
    from tests.helpers import data_dir, rows_of_spark

    docs = spark.read.parquet(os.path.join(data_dir("odd"), "tourney_docs.parquet"))
    light = latest_documents(docs, ["name", "players"])
    by_window = latest_documents(docs, ["name", "players"], max_bytes=0)
    assert rows_of_spark(light) == rows_of_spark(by_window)
    assert light.count() == docs.select("id").distinct().count()
