"""Approximate reports: sketches where an exact answer costs a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklake.operators.staging import stage_decklists

_MONTH_RE = r"^\d{4}-(0[1-9]|1[0-2])$"


def approx_distinct_players_monthly(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player ids per event month (HyperLogLog++, relative error ``rsd``).

    Each task keeps one small sketch per month, so the shuffle carries
    sketches instead of player ids.
    """
    month = F.substring("date", 1, 7)
    players = (docs.select(month.alias("month"), F.explode("players.id").alias("player_id"))
               .filter(F.col("month").rlike(_MONTH_RE)))
    return (players.groupBy("month")
            .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("distinct_players_est")))


def approx_top_cards(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent deck-line names with their line counts.

    Counting per name is a partial aggregation (one counter per name and
    task), whose size is bounded by the number of distinct card names, so the
    counts are exact at no extra cost; the top ``k`` is taken per partition and
    merged. Ties go to the smaller name.
    """
    counts = (stage_decklists(docs).groupBy("card_name")
              .agg(F.count(F.lit(1)).cast("double").alias("lines_est")))
    top = counts.orderBy(F.col("lines_est").desc(), F.col("card_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("lines_est").desc(), F.col("card_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "card_name", "lines_est")


def approx_tournament_size_quantiles(docs: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of players listed per tournament (rank error ``1/accuracy``)."""
    sizes = docs.select(F.size("players").alias("n"))
    qs = sizes.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v"))
    return (qs.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.v").cast("int").alias("size")))
