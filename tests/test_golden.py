"""A small hand-made tournament with one case per tricky rule of deck statistics.

All names, ids and URLs below are made up for the test.
"""

import datetime as dt

from pyspark.sql import Row

from decklake import schemas
from decklake.operators import warehouse as wh
from decklake.operators.documents import first_catalog_cards, latest_documents
from decklake.operators.staging import labelled_results, stage_cards, stage_tournaments


def _card(url, name, ctype, parent, label, pos, hp="60"):
    return Row(full_url=url, name=name, card_type=ctype, stage="", evolves_from=parent,
               element_type="", hp=hp, attack="", attack_effect="", ability="", ability_effect="",
               weakness="", retreat="", illustrator="", flavor_text="", extension=label, pos=pos)


def _catalog(spark):
    rows = [
        _card("u1", "Seed", "Pokémon", "", "Set (A1)", 0),
        _card("u2", "Tree", "Pokémon", "Seed", "Set (A1)", 1),
        _card("u3", "Tree", "Pokémon", "Seed", "Set (A2)", 2),
        _card("u4", "Rock", "Pokémon", "", "Set (P-A)", 3, hp="0"),
        _card("u5", "Coach", "Trainer", "", "Set (A1)", 4, hp=""),
        _card("u6", "Coach", "Trainer", "", "Set (A3)", 5, hp=""),
        _card("u6", "Changed", "Trainer", "", "Set (A3)", 6, hp=""),
    ]
    return spark.createDataFrame(rows, schemas.CARD_EXPORT)


def _line(url, name, ctype="Pokémon", count=1):
    return (ctype, url, name, count)


def _docs(spark):
    def player(pid, lines):
        return (pid, pid.upper(), "1", None, lines)

    def match(*results):
        return ([(p, s) for p, s in results],)

    t1_players = [
        player("a", [_line("u1", "Seed (A1-1)"), _line("u2", "Tree (A1-2)"), _line("u5", "Coach", "Trainer")]),
        player("b", [_line("u3", "Tree (A2-3)")]),
        player("c", [_line("u2", "Tree (A1-2)"), _line("u4", "Rock (P-A-4)")]),
        player("d", [_line("u1", "Seed (A1-1)"), _line("u9", "Ghost (B1-9)")]),
    ]
    t1_matches = [match(("a", 2), ("b", 0)), match(("c", 2), ("a", 1)), match(("b", 1), ("c", 1)),
                  match(("c", 2), ("d", 0)), match(("e", 2), ("a", 0)), match(("b", 2))]
    t2_players = [player("a", [_line("u4", "Rock (P-A-4)")])]
    when = dt.datetime(2025, 1, 1)
    rows = [
        ("T1", "Café Cup", "2025-01-01T10:00:00.000Z", "org", "1", " 5", t1_players, t1_matches, when),
        ("T2", "Other", "2025-01-02T10:00:00.123Z", "org", "1", "2", t2_players, None, when),
        ("T2", "Old", "2025-01-02T10:00:00.000Z", "org", "1", "2", [], None, dt.datetime(2024, 1, 1)),
    ]
    return spark.createDataFrame(rows, schemas.STORED_DOCUMENT)


def test_last_evolution_flags(spark):
    flags = {r.full_url: r.is_last_evolution
             for r in wh.flag_last_evolution(first_catalog_cards(_catalog(spark))).collect()}
    assert flags == {"u1": False, "u2": True, "u3": True, "u4": True, "u5": None, "u6": None}


def test_stage_cards_keeps_first_row_and_reads_hp(spark):
    rows = {r.full_url: r for r in stage_cards(first_catalog_cards(_catalog(spark))).collect()}
    assert rows["u6"].name == "Coach"
    assert rows["u4"].hp == 0 and rows["u5"].hp is None and rows["u1"].hp == 60


def test_decks_and_stats(spark):
    docs = latest_documents(_docs(spark))
    cards = first_catalog_cards(_catalog(spark))
    decks = {(r.tournament_id, r.player_id): r.deck for r in wh.build_decks(docs, cards).collect()}
    assert decks == {("T1", "a"): "Tree", ("T1", "b"): "Tree", ("T1", "c"): "Rock, Tree",
                     ("T2", "a"): "Rock"}
    stats = sorted((r.deck1, r.deck2 or "", r.total_match, r.match_win, r.match_loose)
                   for r in wh.matchup_stats(wh.pair_matchups(wh.deck_results(docs, cards))).collect())
    assert stats == [("Rock, Tree", "", 1, 1, 0), ("Rock, Tree", "Tree", 1, 1, 0),
                     ("Tree", "", 1, 0, 1), ("Tree", "Rock, Tree", 1, 0, 1), ("Tree", "Tree", 2, 1, 1)]
    links = sorted((r.deck, r.card_url) for r in wh.link_deck_cards(docs, cards).collect())
    assert links == [("Rock", "u4"), ("Rock, Tree", "u2"), ("Rock, Tree", "u4"),
                     ("Tree", "u2"), ("Tree", "u3")]


def test_newest_set_through_unplayed_reprint(spark):
    docs = latest_documents(_docs(spark))
    cards = first_catalog_cards(_catalog(spark))
    newest = {r.tournament_id: r.extension_max for r in wh.newest_set(docs, cards).collect()}
    assert newest == {"T1": "Set (A3)", "T2": None}


def test_single_result_match_is_a_draw(spark):
    docs = latest_documents(_docs(spark))
    labels = {(r.match_pos, r.player_id): r.winner_looser for r in labelled_results(docs).collect()}
    assert labels[(6, "b")] == "Draw" and labels[(3, "b")] == "Draw" and labels[(1, "a")] == "Winner"


def test_tournament_typing_and_rejects(spark):
    rows = stage_tournaments(latest_documents(_docs(spark))).collect()
    assert [(r.tournament_id, r.tournament_name, r.tournament_nb_players) for r in rows] == [
        ("T1", "Caf Cup", 5)]
    assert rows[0].tournament_date == dt.datetime(2025, 1, 1, 10, 0)
