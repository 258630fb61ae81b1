"""Extraction jobs: stored pages ``(url, html, ...)`` to typed rows.

Each operator selects its page kind by URL with a JVM-side filter, parses
only those pages, a few at a time, with the readers of
:mod:`decklake.functions.pages`, and derives ids from URLs with built-in
expressions. Pages are independent, so the work spreads over all tasks
without a shuffle; callers pick which fetch of a URL counts (see
:func:`decklake.sources.tables.latest_pages`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decklake.functions import html as html_tree
from decklake.functions import pages as readers
from decklake.functions.columns import strip_space
from decklake.functions.sizing import broadcast_if_small

# The page readers travel with each task by value, so executors need no
# installed copy of this package to parse pages.
cloudpickle.register_pickle_by_value(html_tree)
cloudpickle.register_pickle_by_value(readers)

# Hosts of the tournament site and of the card site.
PLAY_BASE = "https://play.deckclash.example"
CARDS_BASE = "https://cards.deckclash.example"
# Set pages the card collection reads, in order.
DEFAULT_SET_PATHS = ("/cards/A3b", "/cards/B1")

INDEX_URL = r"^https?://[^/]+/tournaments/completed(\?.*)?$"
STANDINGS_URL = r"^https?://[^/]+/tournament/([^/?#]+)/standings(\?.*)?$"
DECKLIST_URL = r"^https?://[^/]+/tournament/([^/?#]+)/player/([^/?#]+)/decklist$"
PAIRINGS_URL = r"^https?://[^/]+/tournament/([^/?#]+)/pairings(\?.*)?$"
CURRENT_PAIRINGS_URL = r"^https?://[^/]+/tournament/([^/?#]+)/pairings$"

RESULTS = T.ArrayType(T.StructType([T.StructField("player_id", T.StringType()),
                                    T.StructField("score", T.IntegerType())]))


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(n, t) for n, t in pairs]


def parse_pages(pages: DataFrame, reader: Callable[..., list[tuple]],
                fields: Sequence[T.StructField], keep: Sequence[str] = ("url",),
                **reader_args) -> DataFrame:
    """Run a per-page reader over ``pages.html``; one output row per tuple it returns.

    ``keep`` columns of the page row are copied in front of the parsed fields.
    Pages go to Python in small pickled batches: Arrow batches hold thousands
    of rows, which is much memory when each is a whole page.
    """
    read = F.udf(lambda html: reader(html, **reader_args), T.ArrayType(T.StructType(list(fields))), useArrow=False)
    return pages.select(*keep, F.inline(read("html")))


def _tid(pattern: str) -> F.Column:
    return F.regexp_extract("url", pattern, 1)


def extract_tournament_index(pages: DataFrame) -> DataFrame:
    """One row per listed tournament of the completed-tournament index pages."""
    idx = pages.filter(F.col("url").rlike(INDEX_URL))
    return parse_pages(idx, readers.tournament_index, _fields(
        ("page", T.IntegerType()), ("pos", T.IntegerType()), ("id", T.StringType()),
        ("name", T.StringType()), ("date", T.StringType()), ("organizer", T.StringType()),
        ("format", T.StringType()), ("nb_players", T.StringType())))


def index_pagination(pages: DataFrame) -> DataFrame:
    """``(url, current, max)`` of each index page that has a pagination element."""
    idx = pages.filter(F.col("url").rlike(INDEX_URL))
    return parse_pages(idx, readers.pagination, _fields(
        ("current", T.IntegerType()), ("max", T.IntegerType())))


def extract_standings(pages: DataFrame) -> DataFrame:
    """One row per player of each standings page."""
    st = pages.filter(F.col("url").rlike(STANDINGS_URL))
    rows = parse_pages(st, readers.standings, _fields(
        ("pos", T.IntegerType()), ("player_id", T.StringType()), ("name", T.StringType()),
        ("placing", T.StringType()), ("country", T.StringType()), ("has_decklist", T.BooleanType())))
    return rows.select(_tid(STANDINGS_URL).alias("tournament_id"), "pos", "player_id", "name",
                       "placing", "country", "has_decklist")


def extract_decklists(pages: DataFrame, card_link: str = readers.CARD_LINK,
                      keep_url: bool = False) -> DataFrame:
    """One row per card line of each decklist page (with the page ``page_url`` if asked)."""
    dl = pages.filter(F.col("url").rlike(DECKLIST_URL))
    rows = parse_pages(dl, readers.decklist, _fields(
        ("pos", T.IntegerType()), ("type", T.StringType()), ("url_", T.StringType()),
        ("name", T.StringType()), ("count", T.IntegerType())), card_link=card_link)
    return rows.select(
        _tid(DECKLIST_URL).alias("tournament_id"),
        F.regexp_extract("url", DECKLIST_URL, 2).alias("player_id"),
        "pos", "type", F.col("url_").alias("url"), "name", "count",
        *([F.col("url").alias("page_url")] if keep_url else []))


def read_pairings(pages: DataFrame, url_pattern: str = PAIRINGS_URL) -> DataFrame:
    """``(url, kind, rounds, matches)`` of each pairings page; every page is parsed once for all three."""
    return parse_pages(pages.filter(F.col("url").rlike(url_pattern)), readers.pairings, _fields(
        ("kind", T.StringType()), ("rounds", T.ArrayType(T.StringType())), ("matches", T.ArrayType(RESULTS))))


def earlier_rounds(pairings: DataFrame) -> DataFrame:
    """``(tournament_id, round_pos, url)``: the rounds that current pairings pages link to."""
    return (pairings.filter(F.col("url").rlike(CURRENT_PAIRINGS_URL))
            .select(_tid(CURRENT_PAIRINGS_URL).alias("tournament_id"), F.posexplode("rounds").alias("_at", "_href"))
            .select("tournament_id", (F.col("_at") + 1).alias("round_pos"), F.col("_href").alias("url")))


def listed_matches(pairings: DataFrame) -> DataFrame:
    """``(url, kind, pos, match_results)``; a page without matches gives one row with null ``pos``."""
    return (pairings.select("url", "kind", F.posexplode_outer("matches").alias("_at", "match_results"))
            .select("url", "kind", (F.col("_at") + 1).alias("pos"), "match_results"))


def extract_round_links(pages: DataFrame) -> DataFrame:
    """Earlier round links of each tournament's current pairings page."""
    return earlier_rounds(read_pairings(pages, CURRENT_PAIRINGS_URL))


def classify_pairing_pages(pages: DataFrame) -> DataFrame:
    """``bracket``, ``table`` or ``error`` for each pairings page."""
    return read_pairings(pages).select("url", _tid(PAIRINGS_URL).alias("tournament_id"), "kind")


def extract_bracket_matches(pages: DataFrame) -> DataFrame:
    """Matches of pairings pages classified 'bracket', byes skipped."""
    return (listed_matches(read_pairings(pages)).filter((F.col("kind") == "bracket") & F.col("pos").isNotNull())
            .select("url", "pos", "match_results"))


def extract_table_matches(pages: DataFrame) -> DataFrame:
    """Completed two-player matches of pairings pages classified 'table'."""
    return (listed_matches(read_pairings(pages)).filter((F.col("kind") == "table") & F.col("pos").isNotNull())
            .select("url", "pos", "match_results"))


def extract_card_links(pages: DataFrame, set_paths: Sequence[str] = DEFAULT_SET_PATHS,
                       base: str = CARDS_BASE) -> DataFrame:
    """Card links on each configured set page: ``(set_path, set_pos, pos, card_url)``."""
    spark = pages.sparkSession
    paths = spark.createDataFrame([(p, i + 1, base + p) for i, p in enumerate(set_paths)],
                                  "set_path string, set_pos int, url string")
    # The filter by URL reaches the scan, below the choice of the latest fetch.
    set_pages = pages.filter(F.col("url").isin([base + p for p in set_paths])).join(F.broadcast(paths), "url")

    out_fields = _fields(("pos", T.IntegerType()), ("card_url", T.StringType()))
    schema = T.StructType([T.StructField("set_path", T.StringType()),
                           T.StructField("set_pos", T.IntegerType())] + out_fields)

    def run(batches):
        for pdf in batches:
            rows = []
            for path, pos_set, html in zip(pdf["set_path"], pdf["set_pos"], pdf["html"]):
                for pos, href in readers.card_links(html, path):
                    rows.append((path, pos_set, pos, href))
            yield pd.DataFrame.from_records(rows, columns=schema.fieldNames())

    return set_pages.select("set_path", "set_pos", "html").mapInPandas(run, schema)


# Where a card page shows each text: tags and classes to descend through.
CARD_ELEMENTS = {
    "name": [("span", "card-text-name")],
    "type": [("p", "card-text-type")],
    "title": [("p", "card-text-title")],
    "attack": [("p", "card-text-attack-info")],
    "attack_effect": [("p", "card-text-attack-effect")],
    "ability": [("p", "card-text-ability-info")],
    "ability_effect": [("p", "card-text-ability-effect")],
    "traits": [("p", "card-text-wrr")],
    "set": [("div", "prints-current-details"), ("span", "text-lg")],
    "artist": [("div", "card-text-artist")],
    "flavor": [("div", "card-text-flavor")],
}


def card_fields() -> dict[str, Column]:
    """The text fields of a catalog record, from the pieces of the elements in ``CARD_ELEMENTS``; '' when absent."""
    def shown(element: str) -> Column:
        return strip_space(F.coalesce(F.array_join(element, ""), F.lit("")))

    def line(element: str) -> Column:
        return F.translate(shown(element), "\r\n", "  ")

    def without(c: Column, label: str) -> Column:
        return strip_space(F.replace(c, F.lit(label), F.lit("")))

    def last_trait(label: str, unless: str | None = None) -> Column:
        # A piece counts for one label only, and the last piece of a label is shown.
        pieces = F.filter("traits", lambda t: t.contains(label) & ~t.contains(unless) if unless else t.contains(label))
        return F.coalesce(without(F.try_element_at(pieces, F.lit(-1)), label), F.lit(""))

    kind, origin = F.substring_index(line("type"), " - ", 1), F.regexp_extract(line("type"), r"^.*? - (.*)$", 1)
    title = F.transform(F.split(line("title"), " - "), strip_space)
    return {
        "name": line("name"),
        "card_type": strip_space(kind),
        "stage": F.regexp_extract(origin, "Basic|Stage [12]", 0),
        "evolves_from": strip_space(F.regexp_extract(origin, r"(?U)Evolves from\s+(.*)", 1)),
        "element_type": F.coalesce(F.get(title, F.lit(1)), F.lit("")),
        "hp": F.coalesce(without(F.get(title, F.lit(2)), "HP"), F.lit("")),
        "attack": F.regexp_replace(line("attack"), r"(?U)^\S+\s+", ""),
        "attack_effect": line("attack_effect"),
        "ability": without(line("ability"), "Ability:"),
        "ability_effect": line("ability_effect"),
        "weakness": last_trait("Weakness:"),
        "retreat": last_trait("Retreat:", unless="Weakness:"),
        "illustrator": without(shown("artist"), "Illustrated by"),
        "flavor_text": shown("flavor"),
        "extension": shown("set"),
    }


def extract_cards(pages: DataFrame, links: DataFrame, base: str = CARDS_BASE) -> DataFrame:
    """One catalog record per card link, numbered 1.. by (set_pos, pos).

    The numbering adds each link's position to the number of links on earlier
    set pages (one total per set page), so no global sort is needed. Links
    whose card page is missing give no record.
    """
    per_set = links.groupBy("set_pos").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_set.select(
        "set_pos",
        (F.sum("_n").over(Window.orderBy("set_pos")) - F.col("_n")).alias("_before"))
    numbered = (links.join(broadcast_if_small(offsets), "set_pos")
                .select((F.col("_before") + F.col("pos")).cast("int").alias("pos"),
                        F.concat(F.lit(base), F.col("card_url")).alias("full_url")))
    card_pages = (pages.filter(F.col("url").startswith(base + "/cards/")).select("url", "html")
                  .join(numbered.select(F.col("full_url").alias("url")).distinct(), "url", "left_semi"))
    pieces = parse_pages(card_pages, readers.element_pieces, _fields(*[(e, T.ArrayType(T.StringType())) for e in CARD_ELEMENTS]),
                         elements=list(CARD_ELEMENTS.values()))
    fields = card_fields()
    parsed = pieces.select(F.col("url").alias("full_url"), *[c.alias(name) for name, c in fields.items()])
    return numbered.join(parsed, "full_url").select("pos", "full_url", *fields)


def extract_sets(pages: DataFrame, base: str = CARDS_BASE) -> DataFrame:
    """The set list from the set index page ``<base>/cards``."""
    page = pages.filter(F.col("url") == base + "/cards")
    rows = parse_pages(page, readers.table_cells, _fields(("pos", T.IntegerType()), ("cells", T.ArrayType(T.StringType()))),
                       classes=("data-table", "sets-table", "striped"), least=3)
    title = F.get("cells", F.lit(0))
    # The code begins at the last capital A.
    code = F.regexp_extract(title, "(?s)A([^A]*)\\z", 1)
    has_code = title.contains("A")
    return rows.select("pos", F.when(has_code, strip_space(F.regexp_extract(title, "(?s)^(.*)A", 1))).otherwise(title).alias("name"),
                       F.when(has_code, F.concat(F.lit("A"), strip_space(code))).otherwise("").alias("code"),
                       F.get("cells", F.lit(1)).alias("release_date"), F.get("cells", F.lit(2)).alias("n_cards"))
