"""Updating a warehouse in place of rebuilding it."""

import datetime as dt
import os
import tempfile

import pytest

from decklake.plans import warehouse_updates as up
from decklake.sources.tables import read_documents
from tests.helpers import data_dir

TABLES = ["wrk_tournaments", "wrk_decklists", "wrk_match_results", "tcg_cards", "dwh_cards", "decks", "deck_link", "stats_decks", "quarantine"]


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_refreshed_marks_what_the_update_brought(spark):
    folder = data_dir("sf0.001")
    stats = up.update_warehouse(spark, folder)
    late = {r.id for r in read_documents(spark, folder).where("written_at >= '2025-10-01'").select("id").collect()}
    flags = {r.tournament_id: r.refreshed for r in stats.select("tournament_id", "refreshed").distinct().collect()}
    assert late and all(refreshed == (t in late) for t, refreshed in flags.items())
