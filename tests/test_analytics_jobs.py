"""Report jobs against their reference SQL on the dirty tables."""

import pytest

from decklake.plans import analytics_jobs as aj
from decklake.plans import analytics_sql as asql
from tests.helpers import assert_same_rows, data_dir

CASES = [
    (aj.catalog_summary, asql.CATALOG_SUMMARY_SQL),
    (aj.ingest_summary, asql.INGEST_SUMMARY_SQL),
    (aj.validate_documents, asql.DOCUMENT_PROBLEMS_SQL),
    (aj.data_quality_report, asql.DIRT_COUNTS_SQL),
    (aj.tournament_overview, asql.TOURNAMENT_OVERVIEW_SQL),
    (aj.player_records, asql.PLAYER_CAREERS_SQL),
    (aj.organizer_activity, asql.ORGANIZER_ACTIVITY_SQL),
    (aj.matchup_stats_overall, asql.MATCHUP_STATS_OVERALL_SQL),
    (aj.deck_win_rates, asql.DECK_WIN_RATES_SQL),
    (aj.deck_popularity_weekly, asql.DECK_POPULARITY_WEEKLY_SQL),
    (aj.set_adoption_weekly, asql.SET_ADOPTION_WEEKLY_SQL),
    (aj.mirror_match_share, asql.MIRROR_MATCH_SHARE_SQL),
    (aj.deck_lifespan, asql.DECK_LIFESPAN_SQL),
    (aj.card_inclusion_rates, asql.CARD_INCLUSION_RATES_SQL),
    (aj.top_cut_conversion, asql.TOP_CUT_CONVERSION_SQL),
    (aj.country_meta_share, asql.COUNTRY_META_SHARE_SQL),
    (aj.matchup_stats_by_set, asql.MATCHUP_STATS_BY_SET_SQL),
    (aj.evolution_lines, asql.EVOLUTION_LINES_SQL),
    (aj.matchup_stats_weekly, asql.MATCHUP_STATS_WEEKLY_SQL),
    (aj.deck_usage_by_player, asql.DECK_USAGE_BY_PLAYER_SQL),
    (aj.card_impact_by_deck, asql.CARD_IMPACT_BY_DECK_SQL),
    (aj.card_swap_trends, asql.CARD_SWAP_TRENDS_SQL),
    (aj.deck_field_outlook, asql.DECK_FIELD_OUTLOOK_SQL),
    (aj.weakness_effect, asql.WEAKNESS_EFFECT_SQL),
    (aj.typical_decklists, asql.TYPICAL_DECKLISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, job, sql):
    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_evolution_cycle_gives_null(spark):
    from decklake import schemas
    from decklake.operators.analytics import evolution_lines

    # Made-up cards: A <- B <- C is a line, X and Y evolve from each other.
    def card(url, name, parent):
        return (url, name, "Pokémon", "", parent, "", "", "", "", "", "", "", "", "", "", "S (A1)")

    rows = [card("u1", "A", ""), card("u2", "B", "A"), card("u3", "C", "B"),
            card("u4", "X", "Y"), card("u5", "Y", "X"), card("u6", "Z", "a")]
    cards = spark.createDataFrame(rows, schemas.RAW_CARD)
    got = {r.name: (r.root, r.depth) for r in evolution_lines(cards).collect()}
    assert got == {"A": ("A", 0), "B": ("A", 1), "C": ("A", 2), "X": (None, None),
                   "Y": (None, None), "Z": ("Z", 0)}


def test_release_shifts_compare_four_weeks(spark):
    from datetime import date

    from decklake.operators.deck_choices import set_release_shifts

    # Made-up decks around one release; the other release texts cannot be read or have no events.
    days = spark.createDataFrame([
        (date(2024, 11, 3), "A", 9), (date(2024, 11, 4), "A", 1), (date(2024, 12, 1), "B", 3),
        (date(2024, 12, 2), "A", 2), (date(2024, 12, 29), "A", 3), (date(2024, 12, 30), "B", 9)],
        "day date, deck string, players long")
    sets = spark.createDataFrame([("02 Dec 24",), ("02 Dec 24",), ("soon",), ("",), (None,), ("31 Feb 25",), ("1 Jan 20",)],
                                 "release_date string")
    assert {tuple(r) for r in set_release_shifts(days, sets).collect()} == {
        (date(2024, 12, 2), "A", 1, 5, 0.25, 1.0), (date(2024, 12, 2), "B", 3, 0, 0.75, 0.0)}


def test_release_shifts_read_the_stored_set_list(spark):
    assert aj.set_release_shifts(spark, data_dir("sf0.001")).count() > 0
