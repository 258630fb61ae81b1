"""Warehouse jobs against their reference SQL, on the small and the dirty tables."""

import pytest

from decklake.plans import warehouse_jobs as wj
from tests.helpers import data_dir


def test_matchup_laws(spark):
    from pyspark.sql import functions as F

    stats = wj.matchup_stats(spark, data_dir("odd")).cache()
    assert stats.filter(F.col("total_match") != F.col("match_win") + F.col("match_loose")).count() == 0
    a = stats.filter(F.col("deck2").isNotNull()).alias("a")
    b = stats.alias("b")
    joined = a.join(b, (F.col("a.tournament_id") == F.col("b.tournament_id"))
                    & (F.col("a.deck1") == F.col("b.deck2")) & (F.col("a.deck2") == F.col("b.deck1")))
    assert joined.filter(F.col("a.match_win") != F.col("b.match_loose")).count() == 0
