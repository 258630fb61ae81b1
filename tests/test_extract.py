"""Page extraction and assembly on pages rendered here from known rows.

Every page below is made up for the test; the markup follows the site
layout the extractors read (classes, data attributes, links).
"""

import datetime as dt
import html

import pytest

from decklake import schemas
from decklake.operators import extract as ex
from decklake.sources.tables import latest_pages

PLAY = "https://play.deckclash.example"
CARDS = "https://cards.deckclash.example"


def _index(page, last, rows):
    trs = "".join(
        f'<tr data-name="{html.escape(n)}" data-date="{d}" data-organizer="{html.escape(o)}" '
        f'data-format="1" data-players="{p}"><td><a href="/tournament/{t}/standings">{html.escape(n)}</a>'
        f"</td></tr>" for t, n, d, o, p in rows)
    return (f'<html><body><ul class="pagination" data-current="{page}" data-max="{last}"></ul>'
            f'<table class="completed-tournaments data-table"><tr><th>x</th></tr>{trs}</table>'
            f'<footer>a<br>b</footer></body></html>')


def _standings(t, players):
    trs = []
    for pid, name, placing, country, listed in players:
        attrs = f'data-name="{html.escape(name)}"'
        attrs += f' data-placing="{placing}"' if placing else ""
        attrs += f' data-country="{country}"' if country else ""
        link = f'<a href="/tournament/{t}/player/{pid}/decklist">list</a>' if listed else ""
        trs.append(f'<tr {attrs}><td><a href="/tournament/{t}/player/{pid}">{pid}</a></td><td>{link}</td></tr>')
    return f'<html><body><table class="striped wide"><tr><th>h</th></tr>{"".join(trs)}</table></body></html>'


def _decklist(groups):
    cols = []
    for heading, cards in groups:
        links = "".join(f'<a class="card-link" href="{CARDS}/cards/{u}">{c} {html.escape(n)}</a><br>'
                        for u, n, c in cards)
        cols.append(f'<div class="column"><div class="heading">{heading}</div>'
                    f'<div class="cards">{links}</div></div>')
    return f'<html><body><div class="decklist">{"".join(cols)}</div><br></body></html>'


def _table(t, rounds, rows):
    nav = "".join(f'<a href="/tournament/{t}/pairings?round={r}">R{r}</a>' for r in rounds)
    trs = []
    for done, p1, s1, p2, s2 in rows:
        second = f'<td class="p2 winner" data-id="{p2}" data-count="{s2}">{p2}</td>' if p2 else ""
        trs.append(f'<tr data-completed="{done}"><td class="p1" data-id="{p1}" data-count="{s1}">{p1}</td>{second}</tr>')
    return (f'<html><body><div class="mini-nav">{nav}<a href="/tournament/{t}/pairings">Now</a></div>'
            f'<div class="pairings"><table data-tournament="{t}"><tr><th>h</th></tr>{"".join(trs)}'
            f'</table></div></body></html>')


def _bracket(t, rounds, matches):
    nav = "".join(f'<a href="/tournament/{t}/pairings?round={r}">R{r}</a>' for r in rounds)
    boxes = []
    for players, bye in matches:
        inner = "".join(f'<div class="live-bracket-player" data-id="{p}"><div class="score" data-score="{s}">{s}</div></div>'
                        for p, s in players)
        boxes.append(f'<div class="bracket-match r1">{inner}{"<a class=\"bye\">bye</a>" if bye else ""}</div>')
    return (f'<html><body><div class="mini-nav">{nav}<a href="/tournament/{t}/pairings">Now</a></div>'
            f'<div class="live-bracket">{"".join(boxes)}</div></body></html>')


T1, T2, T3 = "aaa1", "bbb2", "ccc3"
WHEN = dt.datetime(2025, 1, 1)


def _pages(spark):
    def at(minutes):
        return WHEN + dt.timedelta(minutes=minutes)

    rows = [
        (f"{PLAY}/tournaments/completed?view=all&page=1",
         _index(1, 2, [(T1, "Cup & Co", "2025-01-01T10:00:00.000Z", "Org", "8"),
                       (T2, "Second", "2025-01-02T10:00:00.000Z", "Org", "4"),
                       ("old9", "Old", "2024-01-02T10:00:00.000Z", "Org", "4")]), at(0), 200),
        (f"{PLAY}/tournament/{T1}/standings?players",
         _standings(T1, [("ann", "Ann", "1", "FR", True), ("bob", "Bob", None, None, True),
                         ("cat", "Cat", "3", "DE", False), ("dan", "Dan", "4", "US", True)]), at(1), 200),
        (f"{PLAY}/tournament/{T1}/player/ann/decklist",
         _decklist([("Pokémon (2)", [("A1/1", "Seed (A1-1)", 2)]),
                    ("Trainer (1)", [("A1/9", "Ranger's Lens", 1)])]), at(2), 200),
        (f"{PLAY}/tournament/{T1}/player/bob/decklist", "<html><body>no list yet</body></html>", at(3), 200),
        (f"{PLAY}/tournament/{T1}/player/dan/decklist", "server error", at(4), 503),
        (f"{PLAY}/tournament/{T1}/player/dan/decklist",
         _decklist([("Pokémon (1)", [("A2/5", "Tree (A2-5)", 1)])]), at(5), 200),
        (f"{PLAY}/tournament/{T1}/pairings?round=1",
         _table(T1, [1], [("1", "ann", 2, "bob", 0), ("1", "cat", 2, None, 0), ("0", "dan", 0, "ann", 0)]),
         at(6), 200),
        (f"{PLAY}/tournament/{T1}/pairings",
         _bracket(T1, [1], [([("ann", 2), ("dan", 1)], False), ([("bob", 2)], True)]), at(7), 200),
        (f"{PLAY}/tournament/{T2}/standings?players", _standings(T2, [("eve", "Eve", "1", "FR", True)]),
         at(8), 200),
        (f"{PLAY}/tournament/{T2}/pairings", "<html><body><div class='pairings'>odd</div></body></html>",
         at(9), 200),
    ]
    return spark.createDataFrame(rows, schemas.PAGE)


def _docs(spark):
    return spark.createDataFrame([("old9", "Old", "", "", "", "", [], None, WHEN)], schemas.STORED_DOCUMENT)


def test_index_rows_decode_entities(spark):
    rows = ex.extract_tournament_index(latest_pages(_pages(spark))).orderBy("pos").collect()
    assert [(r.page, r.pos, r.id, r.name) for r in rows] == [
        (1, 1, T1, "Cup & Co"), (1, 2, T2, "Second"), (1, 3, "old9", "Old")]


def test_standings_defaults(spark):
    rows = {r.player_id: r for r in ex.extract_standings(latest_pages(_pages(spark))).collect()
            if r.tournament_id == T1}
    assert rows["bob"].placing == "-1" and rows["bob"].country is None
    assert rows["cat"].has_decklist is False and rows["ann"].has_decklist is True


def test_decklist_lines(spark):
    rows = ex.extract_decklists(latest_pages(_pages(spark))).orderBy("player_id", "pos").collect()
    got = [(r.player_id, r.pos, r.type, r.url, r.name, r["count"]) for r in rows]
    assert got == [
        ("ann", 1, "Pokémon", f"{CARDS}/cards/A1/1", "Seed (A1-1)", 2),
        ("ann", 2, "Trainer", f"{CARDS}/cards/A1/9", "Ranger's Lens", 1),
        ("dan", 1, "Pokémon", f"{CARDS}/cards/A2/5", "Tree (A2-5)", 1)]


def test_pairings(spark):
    pages = latest_pages(_pages(spark))
    kinds = {r.url.rsplit("/", 1)[-1]: r.kind for r in ex.classify_pairing_pages(pages).collect()
             if r.tournament_id == T1}
    assert kinds == {"pairings?round=1": "table", "pairings": "bracket"}
    table = ex.extract_table_matches(pages).collect()
    assert [[(x.player_id, x.score) for x in r.match_results] for r in table] == [[("ann", 2), ("bob", 0)]]
    bracket = ex.extract_bracket_matches(pages).collect()
    assert [[(x.player_id, x.score) for x in r.match_results] for r in bracket] == [[("ann", 2), ("dan", 1)]]


def test_every_field_of_a_card_page(spark):
    # Made-up card pages: one with all parts, one with none but the name.
    full = """<span class="card-text-name"> Flame
    Cub</span><p class="card-text-type">Pokémon - Stage 1
      - Evolves from  Seed </p><p class="card-text-title">Flame Cub - Fire - 90 HP</p>
    <p class="card-text-attack-info"><b>FC</b>
      Hot Paw 30+</p><p class="x card-text-attack-effect">Flip &amp; hit.</p>
    <p class="card-text-ability-info">Ability: Warm Fur</p><p class="card-text-ability-effect">Heals 10.</p>
    <p class="card-text-wrr">Weakness: Water<br> Retreat: 2 </p>
    <div class="card-text-section card-text-artist">Illustrated by <a>A. Nyone</a></div>
    <div class="card-text-section card-text-flavor"> It purrs. </div>
    <div class="prints-current-details"><span class="text-lg">Ember Tide
      (A1)</span></div>"""
    base = "https://cards.deckclash.example"
    pages = spark.createDataFrame([(f"{base}/cards/A1/1", full), (f"{base}/cards/A1/2", "<span class='card-text-name'>Bag</span>"
                                                                  "<p class='card-text-type'>Trainer</p>")], "url string, html string")
    links = spark.createDataFrame([("/cards/A1", 1, 1, "/cards/A1/1"), ("/cards/A1", 1, 2, "/cards/A1/2"), ("/cards/A1", 1, 3, "/cards/A1/3")],
                                  "set_path string, set_pos int, pos int, card_url string")
    rows = {r.pos: tuple(r)[2:] for r in ex.extract_cards(pages, links).collect()}
    assert rows == {
        1: ("Flame     Cub", "Pokémon", "Stage 1", "Seed", "Fire", "90", "Hot Paw 30+", "Flip & hit.", "Warm Fur", "Heals 10.",
            "Water", "2", "A. Nyone", "It purrs.", "Ember Tide\n      (A1)"),
        2: ("Bag", "Trainer", *[""] * 13)}


def test_last_trait_of_a_label_counts_and_a_piece_has_one_label(spark):
    # Made-up pages with repeated and combined traits.
    traits = ["Weakness: Fire<br>Weakness: Water<br>Retreat: 1<br>Retreat: 3", "Retreat: 2<br>Weakness: Fire Retreat: 1", "Retreat: 4"]
    base = "https://cards.deckclash.example"
    pages = spark.createDataFrame([(f"{base}/cards/A1/{n}", f"<p class='card-text-wrr'>{t}</p>") for n, t in enumerate(traits)], "url string, html string")
    links = spark.createDataFrame([("/cards/A1", 1, n + 1, f"/cards/A1/{n}") for n in range(3)], "set_path string, set_pos int, pos int, card_url string")
    rows = ex.extract_cards(pages, links).orderBy("pos").select("weakness", "retreat").collect()
    assert [tuple(r) for r in rows] == [("Water", "3"), ("Fire Retreat: 1", "2"), ("", "4")]


def test_card_links_keep_order_and_repeats(spark):
    base = "https://cards.deckclash.example"
    page = "<a href='/cards/A1/2'>x</a><a href='/cards/A1/2'>x</a><a href='/cards/A1a/7'>other set</a><a href='/cards/A1/1'>y</a>"
    pages = spark.createDataFrame([(f"{base}/cards/A1", page), (f"{base}/cards/A2", "<a href='/cards/A2/9'>z</a>")], "url string, html string")
    rows = ex.extract_card_links(pages, ["/cards/A2", "/cards/A1", "/cards/A3"]).orderBy("set_pos", "pos").collect()
    assert [tuple(r) for r in rows] == [("/cards/A2", 1, 1, "/cards/A2/9"), ("/cards/A1", 2, 1, "/cards/A1/2"),
                                        ("/cards/A1", 2, 2, "/cards/A1/2"), ("/cards/A1", 2, 3, "/cards/A1/1")]


def test_set_rows_split_at_last_capital_a(spark):
    page = ("<table class='data-table sets-table striped'><tr><th>h</th></tr>"
            "<tr><td><a>Promo <span>P-A</span></a></td><td> 01 Oct 24 </td><td>22</td></tr>"
            "<tr><td>Ember Tide <span>A1</span></td><td>d</td><td>5</td></tr>"
            "<tr><td>Bare</td><td>d</td><td>1</td></tr><tr><td>short</td></tr></table>")
    pages = spark.createDataFrame([("https://cards.deckclash.example/cards", page)], "url string, html string")
    assert [tuple(r) for r in ex.extract_sets(pages).collect()] == [(1, "PromoP-", "A", "01 Oct 24", "22"), (2, "Ember Tide", "A1", "d", "5"),
                              (3, "Bare", "", "d", "1")]
