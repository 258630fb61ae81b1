"""Mixing of text sources to target weights with a splitting tree over document blocks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklake.functions.sizing import broadcast_if_small
from decklake.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0
# Words in one output shard, and document blocks it is put together from, about.
SHARD_WORDS = 5_000_000
SHARD_BLOCKS = 16
SEED = 20

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space; 0 for null."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{_SPACE}]*[^{_SPACE}]+", "x")
    return F.length(F.regexp_replace(marks, f"[{_SPACE}]+$", "")).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, f"(?<=[^{_SPACE}])(?=[{_SPACE}])"), F.lit(1), n.cast("int")), "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _ln_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, shifted by seven for small n."""
    def series(z: Column) -> Column:
        return (z - 0.5) * F.ln(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z)

    return series(n + 8.0) - F.ln(reduce(lambda a, k: a * (n + float(k)), range(2, 8), n + 1.0))


def _hypergeometric(population: Column, marked: Column, draws: Column, uniform: Column) -> Column:
    """How many marked items a draw without replacement holds, by inversion of the distribution."""
    mean = draws * marked / F.greatest(population, F.lit(1))
    spread = 10 * F.sqrt(mean + 1) + 5
    low = F.greatest(F.lit(0).cast("long"), draws + marked - population, (mean - spread).cast("long"))
    high = F.least(marked, draws, (mean + spread).cast("long"))

    def weight(x: Column) -> Column:
        away = draws - x
        return -(_ln_factorial(x) + _ln_factorial(marked - x) + _ln_factorial(away)
                 + _ln_factorial(population - marked - away))

    def pick(table: Column) -> Column:
        top = F.array_max(F.transform(table, lambda t: t["w"]))
        chances = F.transform(table, lambda t: F.struct(t["x"].alias("x"), F.exp(t["w"] - top).alias("p")))

        def walk(chances: Column) -> Column:
            goal = uniform * F.aggregate(chances, F.lit(0.0), lambda a, c: a + c["p"])
            start = F.struct(goal.alias("left"), F.lit(-1).cast("long").alias("x"))
            return F.aggregate(chances, start, lambda s, c: F.struct(
                (s["left"] - F.when(s["left"] >= 0, c["p"]).otherwise(0.0)).alias("left"),
                F.when(s["left"] >= 0, c["x"]).otherwise(s["x"]).alias("x")))["x"]

        return _let(chances, walk)

    return _let(F.transform(F.sequence(low, high), lambda x: F.struct(x.alias("x"), weight(x).alias("w"))), pick)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source of ``sizes`` (``source``, ``size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source; what
    is over goes to the other sources by weight. Returns ``source``, ``rank``
    (from 0), ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = (totals.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
              .withColumn("limit", F.lit(most) * F.col("source_size")))
    # Sources fill up in order of limit / weight. The water level of the first one
    # that stays below its limit is the level of all that do.
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("limit") / F.col("weight"), "rank")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - full) / rest
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"),
                                              F.struct(F.col("limit") / F.col("weight"), "rank", "level"))).over(everything)["level"])
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit"))
            .select("source", F.col("rank").cast("int").alias("rank"), "source_size", "target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Deal the blocks of each source out to shards of equal numbers of blocks.

    ``quotas`` has one row with an array ``blocks`` of block counts by source.
    A binary tree halves the shards; at each node a multivariate hypergeometric
    draw decides how many blocks of each source go left, as if all blocks had
    been shuffled, without handling any block. Returns ``shard``, ``rank``,
    ``first`` and ``blocks``: consecutive draws of each source, disjoint over
    all shards and complete.
    """
    checkpoint_dir(quotas.sparkSession)
    zeros = F.transform("blocks", lambda _: F.lit(0).cast("long"))
    nodes = quotas.select(F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"), "blocks", zeros.alias("first"))
    for _ in range(max(0, (shards - 1).bit_length())):
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + b)
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        capacity = F.round(total * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("long")
        start = F.struct(total.alias("population"), capacity.alias("draws"), F.array().cast("array<bigint>").alias("left"))

        def draw(s: Column, marked: Column) -> Column:
            at = F.xxhash64(F.lit(seed), F.col("low"), F.col("high"), F.size(s["left"]))
            uniform = F.shiftrightunsigned(at, 11) / F.lit(float(2 ** 53))
            return _let(_hypergeometric(s["population"], marked, s["draws"], uniform), lambda x: F.struct(
                (s["population"] - marked).alias("population"), (s["draws"] - x).alias("draws"),
                F.concat(s["left"], F.array(x)).alias("left")))

        whole = F.col("high") - F.col("low") == 1
        left = F.when(whole, F.col("blocks")).otherwise(F.aggregate("blocks", start, draw)["left"])
        split = nodes.withColumn("middle", F.when(whole, F.col("high")).otherwise(middle)).withColumn("left", left).checkpoint()
        halves = F.array(F.struct("low", F.col("middle").alias("high"), F.col("left").alias("blocks"), "first"),
                         F.struct(F.col("middle").alias("low"), "high",
                                  F.zip_with("blocks", "left", lambda b, x: b - x).alias("blocks"),
                                  F.zip_with("first", "left", lambda f, x: f + x).alias("first")))
        nodes = split.select(F.inline(halves)).where("low < high")
    return (nodes.select(F.col("low").alias("shard"), F.posexplode(F.arrays_zip("first", "blocks")).alias("rank", "own"))
            .select("shard", "rank", "own.first", "own.blocks"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS,
             shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """Decide for every row of ``docs`` how often and where the mix takes it.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (words taken
    from the row's source) and ``mix_copies``: one struct of ``shard`` and
    ``words`` for each time the row is taken, empty when it is not. ``words`` is
    below the size only for the row where a source's target ends. Null and empty
    texts have size 0; a null source is a source of its own. Rows that share a
    doc_id are drawn together. Columns of these names are replaced. An empty
    table gives no rows.

    Each source's documents fall into blocks by a keyed hash of doc_id. Blocks
    are taken in order, all of them before any is repeated, and the splitting
    tree deals them to shards. Only the blocks in which a target ends need their
    rows in order, so no other row is shuffled here.
    """
    checkpoint_dir(docs.sparkSession)
    # The row travels as one column, so that its names cannot clash with those used here.
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies").select(F.struct("*").alias("doc"))
    key = F.xxhash64(F.lit(seed), "doc.doc_id")
    sizes = docs.select("doc.source", key.alias("key"), word_count(F.col("doc.text")).alias("size")).checkpoint()
    block_words = max(1, shard_words // SHARD_BLOCKS)
    sources = (source_targets(sizes, weights, share, most)
               .withColumn("in_source", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("long")).checkpoint())
    known = broadcast_if_small(sources.withColumnRenamed("source", "of"))
    blocks = (sizes.join(known, F.col("source").eqNullSafe(F.col("of")))
              .groupBy("rank", F.pmod("key", "in_source").alias("block"), "in_source", "target", "source_size")
              .agg(F.sum("size").alias("size")))
    # Where each block begins in its source, for the first and for repeated passes.
    before = F.sum("size").over(Window.partitionBy("rank").orderBy("block")) - F.col("size")
    passes = F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.lit(most)) - 1).cast("long"))
    drawn = (blocks.withColumn("before", before).withColumn("pass", F.explode(passes))
             .withColumn("left", F.round("target").cast("long") - F.col("pass") * F.col("source_size") - F.col("before"))
             .where("left > 0 and size > 0")
             .withColumn("draw", F.row_number().over(Window.partitionBy("rank").orderBy("pass", "block")) - 1)
             .select("rank", "block", "draw", F.when(F.col("left") < F.col("size"), F.col("left")).alias("cut")).checkpoint())
    by_rank = sources.select("rank").join(drawn.groupBy("rank").agg(F.count("*").alias("n")), "rank", "left")
    quotas = by_rank.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", F.coalesce("n", F.lit(0)).alias("n")))),
                                     lambda q: q["n"]).alias("blocks"))
    shards = max(1, -(-drawn.count() // SHARD_BLOCKS))
    dealt = (split_quotas(quotas, shards, seed).where("blocks > 0")
             .select("shard", "rank", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)).alias("draw")))
    fates = (drawn.join(dealt, ["rank", "draw"])
             .groupBy(F.col("rank").alias("in_rank"), F.col("block").alias("in_block"))
             .agg(F.array_sort(F.collect_list(F.when(F.col("cut").isNull(), F.col("shard")))).alias("whole"),
                  F.max(F.when(F.col("cut").isNotNull(), F.struct("shard", "cut"))).alias("last")).checkpoint())
    fated = (docs.join(known.select("of", "rank", "in_source", F.col("source_size").alias("mix_source_size"),
                                    F.col("target").alias("mix_target")), F.col("doc.source").eqNullSafe(F.col("of")))
             .withColumn("mix_block", F.pmod(key, "in_source"))
             .join(broadcast_if_small(fates), (F.col("rank") == F.col("in_rank")) & (F.col("mix_block") == F.col("in_block")), "left"))
    size = word_count(F.col("doc.text"))

    def copies(words: Column) -> Column:
        return F.transform(F.coalesce("whole", F.array().cast("array<bigint>")), lambda s: F.struct(s.alias("shard"), words.alias("words")))

    columns = ["doc.*", "mix_size", "mix_source_size", "mix_target", "mix_copies"]
    plain = fated.where("last is null").withColumn("mix_size", size).withColumn("mix_copies", copies(F.col("mix_size")))
    order = Window.partitionBy("rank").orderBy(key, F.xxhash64("doc.text")).rowsBetween(Window.unboundedPreceding, -1)
    ending = (fated.where("last is not null").withColumn("mix_size", size)
              .withColumn("mix_words", F.greatest(F.lit(0), F.least("mix_size", F.col("last.cut") - F.coalesce(F.sum("mix_size").over(order), F.lit(0)))))
              .withColumn("mix_copies", F.concat(copies(F.col("mix_size")), F.when(F.col("mix_words") > 0, F.array(
                  F.struct(F.col("last.shard").alias("shard"), F.col("mix_words").alias("words")))).otherwise(F.array().cast("array<struct<shard:bigint,words:bigint>>")))))
    return plain.select(columns).union(ending.select(columns))


def draw_mix(planned: DataFrame, columns: Sequence[str], seed: int = SEED) -> DataFrame:
    """The documents as ``planned`` by ``plan_mix`` takes them, with ``columns``: shard by shard, shuffled within each shard."""
    taken = planned.select("*", F.posexplode("mix_copies").alias("mix_pass", "mix_copy"))
    text = F.when(F.col("mix_copy.words") < F.col("mix_size"), first_words(F.col("text"), F.col("mix_copy.words"))).otherwise(F.col("text"))
    shuffled = F.xxhash64("mix_pass", "doc_id", F.lit(seed + 1))
    return (taken.withColumn("text", text).repartition("mix_copy.shard")
            .sortWithinPartitions("mix_copy.shard", shuffled).select(*columns))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents, columns as in ``docs``: shard by shard, shuffled within each shard.

    A row comes once for each time the mix takes it; the row where a source's
    target ends is cut after its last word taken. Settings as for ``plan_mix``.
    """
    return draw_mix(plan_mix(docs, **settings), docs.columns, settings.get("seed", SEED))
