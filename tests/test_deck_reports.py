"""Reports on choosing decks and following them over time, against plain Python over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from decklake.operators import deck_choices as dc
from decklake.plans import analytics_jobs as aj
from decklake.plans import warehouse_jobs as wj
from tests.helpers import data_dir

DECKS = "player_id string, tournament_id string, deck string, date string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def careers(request, spark):
    """A table folder and every player's decks in time order, with repeats."""
    folder = data_dir(request.param)
    dates = wj.documents(spark, folder, ["date"]).selectExpr("id AS tournament_id", "date")
    rows = wj.build_decks(spark, folder).join(dates, "tournament_id").where("player_id is not null").collect()
    decks = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.date.encode(), r.tournament_id.encode())):
        decks[r.player_id].append(r.deck)
    return folder, decks


def test_retention_equals_counting_stints(spark, careers):
    folder, decks = careers
    stints = defaultdict(list)
    for played in decks.values():
        runs = [(deck, len(list(run))) for deck, run in groupby(played)]
        for n, (deck, length) in enumerate(runs):
            stints[deck].append((length, n < len(runs) - 1))
    want = {}
    for deck, own in stints.items():
        staying = 1.0
        for m in range(1, max(own)[0] + 1):
            at_risk, switched = sum(length >= m for length, _ in own), sum(length == m and left for length, left in own)
            staying *= 1 - switched / at_risk
            want[deck, m] = (at_risk, switched, pytest.approx(staying))
    assert {(r.deck, r.length): tuple(r)[2:] for r in aj.deck_retention(spark, folder).collect()} == want


def subsequences(history: list[str], length: int):
    """Each distinct sequence of ``length`` decks that occurs in this order, once."""
    if not length:
        yield ()
    elif history:
        for deck in set(history):
            yield from ((deck, *rest) for rest in subsequences(history[history.index(deck) + 1:], length - 1))


def test_paths_equal_trying_all_short_sequences(spark, careers):
    folder, decks = careers
    histories = [[deck for deck, _ in groupby(played)] for played in decks.values()]
    want = Counter()
    for h in histories:
        want.update([*subsequences(h, 2), *subsequences(h, 3)])
    want = {" > ".join(p): n for p, n in want.items() if n >= 0.01 * len(histories)}
    rows = aj.deck_switch_paths(spark, folder).collect()
    assert {r.path: r.players for r in rows if r.length < 4} == want
    assert all(r.share == r.players / len(histories) for r in rows)


def test_mix_is_balanced(spark):
    # Rock, paper, scissors, and a weak fourth option.
    rates = np.array([[.5, .8, .2, .9], [.2, .5, .8, .9], [.8, .2, .5, .9], [.1, .1, .1, .5]])
    assert dc.balanced_mix(rates) == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0], abs=0.02)
    rows = aj.best_deck_mix(spark, data_dir("sf0.001")).collect()
    records = {(r.deck1, r.deck2): (r.match_win + 5) / (r.total_match + 10) for r in aj.matchup_stats_overall(spark, data_dir("sf0.001")).collect()}
    assert sum(r.mix_share for r in rows) == pytest.approx(1, abs=1e-6) and min(r.mix_share for r in rows) >= 0
    for r in rows:
        against = sum(e.mix_share * records.get((r.deck, e.deck), 0.5) for e in rows)
        assert r.win_rate_against_mix == pytest.approx(against) and against <= 0.505
    field = {r.deck: r.share for r in aj.deck_field_outlook(spark, data_dir("sf0.001")).collect()}
    assert {r.deck for r in rows} == {deck for deck, share in field.items() if share >= 0.005}


def test_packages_equal_trying_all_groups_of_cards(spark):
    # Made-up lists: (card names, how many players have them); a creature's printings count as one card.
    lists = [("abc", 5), ("abcd", 3), ("ab", 4), ("e", 6), ("ef", 2), ("cdf", 1), ("", 2)]
    line = "struct<type:string,url:string,name:string,count:int>"
    docs = spark.createDataFrame(
        [(f"t{n}-{k}", [{"id": "p", "decklist": [("Pokémon", "u", f"{c} (A{k}-1)", 1) for c in names] + [("Trainer", "u", None, 1)]}])
         for n, (names, times) in enumerate(lists) for k in range(times)], f"id string, players array<struct<id:string,decklist:array<{line}>>>")
    held = [set(names) for names, times in lists for _ in range(times) if names]

    def count(group):
        return sum(set(group) <= own for own in held)

    want = {}
    for size in range(2, 7):
        for group in combinations("abcdef", size):
            n = count(group)
            if n >= 0.1 * len(held) and all(count({*group, c}) < n for c in set("abcdef") - set(group)):
                lift = n / len(held) / math.prod(count(c) / len(held) for c in group)
                if lift > 1:
                    want[" + ".join(group)] = (size, n, pytest.approx(n / len(held)), pytest.approx(lift))
    assert {r.cards: tuple(r)[1:] for r in dc.card_packages(docs, 0.1).collect()} == want


def test_typical_lists_of_popular_and_rare_decks(spark):
    # Made-up lists: (creature, copies of a trainer card on each of its lines). The second deck has under a thousandth of all lists.
    lists = [("Aba", [1 + n % 3]) for n in range(3100)] + [("Bebe", [1]), ("Bebe", [1, 1]), ("Bebe", [4])]
    line = "struct<type:string,url:string,name:string,count:int>"
    players = [(f"p{n:04d}", [("Pokémon", name, f"{name} (A1-1)", 2), *[("Trainer", "t", "Tool", c) for c in copies]]) for n, (name, copies) in enumerate(lists)]
    docs = spark.createDataFrame([(f"t{n:04d}", players[n:n + 100]) for n in range(0, len(players), 100)],
                                 f"id string, players array<struct<id:string,decklist:array<{line}>>>")
    cards = spark.createDataFrame([("Aba", "Aba", "Pokémon", ""), ("Bebe", "Bebe", "Pokémon", "")], "full_url string, name string, card_type string, evolves_from string")
    got = {(r.deck, r.card_name): tuple(r)[2:] for r in dc.typical_decklists(docs, cards).collect()}
    apart = pytest.approx(sum(abs(c[0] - 2) for name, c in lists if name == "Aba") / 3100)
    assert got == {("Aba", "Aba"): (2, "t0000", "p0001", 3100, apart), ("Aba", "Tool"): (2, "t0000", "p0001", 3100, apart),
                   ("Bebe", "Bebe"): (2, "t3100", "p3101", 3, 1.0), ("Bebe", "Tool"): (2, "t3100", "p3101", 3, 1.0)}
