"""Plan checks: relational jobs stay in the JVM, prune columns, and never form all-pairs joins."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from decklake.operators.deck_choices import lists_with_copies, lists_with_names
from decklake.operators.extract import extract_decklists, extract_standings, read_pairings
from decklake.plans import analytics_jobs as aj
from decklake.plans import warehouse_jobs as wj
from decklake.session import keep
from decklake.sources.tables import latest_pages, read_pages
from tests.helpers import data_dir

RELATIONAL = [
    wj.stage_tournaments, wj.stage_decklists, wj.stage_matches, wj.stage_match_results,
    wj.label_outcomes, wj.stage_cards, wj.played_creatures, wj.derive_card_set,
    wj.flag_last_evolution, wj.build_decks, wj.link_deck_cards, wj.deck_results, wj.pair_matchups,
    wj.matchup_stats, wj.rank_sets, wj.tournament_sets, wj.newest_set,
    aj.catalog_summary, aj.ingest_summary, aj.validate_documents, aj.tournament_overview,
    aj.player_records, aj.organizer_activity, aj.matchup_stats_overall, aj.deck_win_rates,
    aj.deck_popularity_weekly, aj.set_adoption_weekly, aj.mirror_match_share, aj.deck_lifespan,
    aj.card_inclusion_rates, aj.top_cut_conversion, aj.country_meta_share, aj.matchup_stats_by_set,
]

FORBIDDEN = ("EvalPython", "MapInPandas", "InPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_relational_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plan contains {word}"


def test_flagship_reads_only_needed_columns(spark):
    plan = _plan(wj.matchup_stats(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    docs = [s for s in schemas if "match_results" in s or "decklist" in s]
    assert docs and all("organizer" not in s and "nb_players" not in s for s in docs)
    # The deck side reads players (and within them only ids and card URLs);
    # the result side reads matches; neither reads both.
    assert all(not ("match_results" in s and "decklist" in s) for s in docs)


def test_page_texts_are_not_shuffled(spark):
    pages = latest_pages(read_pages(spark, data_dir("sf0.001")), ok_only=True)
    exchanges = re.findall(r"Exchange\nInput \[\d+\]: (.*)", _plan(pages))
    assert all("html" not in columns for columns in exchanges)
    once = read_pages(spark, data_dir("sf0.001")).where("status = 200").groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    assert pages.count() == once.count() == pages.join(once, ["url", "fetched_at"]).count()


@pytest.mark.parametrize("job", [wj.pair_matchups, wj.matchup_stats, aj.matchup_stats_by_set, aj.matchup_stats_weekly],
                         ids=lambda j: j.__name__)
def test_matchups_are_grouped_where_their_tournament_lies(spark, job):
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(job(spark, data_dir("sf0.001"))))
    assert keys and not any("match_pos" in k or "tournament_id" in k and "deck1" in k for k in keys)


def test_set_adoption_counts_lines_where_they_are_read(spark):
    plan = _plan(aj.set_adoption_weekly(spark, data_dir("sf0.001")))
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and all("week_start" in k for k in keys) and "tournament_id" not in plan


@pytest.mark.parametrize("lists", [lists_with_names, lists_with_copies], ids=lambda f: f.__name__)
def test_lists_and_decks_come_from_one_grouping(spark, lists):
    folder = data_dir("sf0.001")
    plan = _plan(lists(wj.documents(spark, folder, ["players"]), wj.cards(spark, folder)))
    assert len(re.findall(r"hashpartitioning\(tournament_id#\d+, player_id#\d+, \d+\)", plan)) == 1


def test_card_swaps_need_no_join_to_dates(spark):
    plan = _plan(aj.card_swap_trends(spark, data_dir("sf0.001")))
    # Joined are only the replaced documents and the catalog.
    assert not re.search(r"Left keys \[1\]: \[tournament_id", plan)


def test_extraction_reads_few_pages_at_a_time(spark):
    plan = _plan(extract_standings(read_pages(spark, data_dir("sf0.001"))))
    assert "BatchEvalPython" in plan and "InPandas" not in plan


@pytest.mark.parametrize("read", [extract_decklists, read_pairings], ids=lambda r: r.__name__)
def test_collection_parses_each_page_once_and_few_at_a_time(spark, read):
    plan = _plan(read(read_pages(spark, data_dir("sf0.001"))))
    assert len(re.findall(r"^\(\d+\) BatchEvalPython", plan, re.M)) == 1 and "InPandas" not in plan


def test_kept_lists_are_compressed_columns(spark):
    lists = spark.createDataFrame([(["a", None], 1), ([], None), (None, 3)], "items array<string>, n int")
    kept = keep(lists)
    assert "Scan parquet" in _plan(kept) and kept.schema == lists.schema
    assert sorted(map(str, kept.collect())) == sorted(map(str, lists.collect()))
