"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklake.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    ``edges`` has two columns of one orderable type, in any names; direction,
    repeats and self-loops do not matter, rows with a null end are ignored.
    Returns ``node`` and ``component``, one row per node that has an edge to
    another node (an empty table gives no rows).

    Each pass replaces the edges around a node by edges to its smallest
    neighbour, first among larger and then among smaller nodes, until every
    component is a star. Every pass is checkpointed, so a lost executor never
    costs more than one pass.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = (edges.where(a != b)
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        raised = (both.join(nearest, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        nearest = raised.groupBy("node").agg(F.min("other").alias("root"))
        links = (raised.join(nearest, "node")
                 .select(F.explode(F.array(F.struct(F.col("node").alias("high"), F.col("root").alias("low")),
                                           F.struct(F.col("other").alias("high"), F.col("root").alias("low")))).alias("e"))
                 .select("e.high", "e.low").where("high != low").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return roots.union(links.select("low", "low").distinct())


def merge_groups(members: DataFrame) -> DataFrame:
    """Join groups that share a member.

    ``members`` has ``node`` and ``leader``, itself a member that stands for the
    group; a node may be in several groups. Returns one row per node with
    ``component``, the same for all nodes whose groups hang together. Only the
    leaders of groups that overlap enter the graph, so a component of any size
    is a few edges.
    """
    own = members.groupBy("node").agg(F.min("leader").alias("leader"), F.collect_set("leader").alias("all")).checkpoint()
    joined = connected_components(own.where(F.size("all") > 1).select(F.explode("all").alias("from"), "leader")).checkpoint()
    return (own.select(F.col("node"), "leader").join(joined.withColumnRenamed("node", "leader"), "leader", "left")
            .select("node", F.coalesce("component", "leader").alias("component")))
