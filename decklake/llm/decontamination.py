"""Benchmark decontamination with spaced-seed hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklake.functions.sizing import broadcast_if_small
from decklake.session import checkpoint_dir

# Word positions that each mask compares; the others may differ.
MASKS = ((0, 1, 2, 4, 6), (0, 1, 3, 5, 6))
# A passage counts from this many equal words on, if fewer than one word in
# COST + 1 differs. Of an item too short for that, MIN_SHARE of the words count.
MIN_WORDS = 13
COST = 2
MIN_SHARE = 0.5


def _words(text: Column) -> Column:
    """Hashes of the lower-case words (letters and digits), in order."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.transform(F.when(spaced != "", F.split(spaced, " ")), lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """One hash for each mask and place: ``array<struct<at, hash>>``."""
    span = max(m[-1] for m in MASKS) + 1
    last = F.size(words) - span
    places = F.when(last >= 0, F.sequence(F.lit(0), last))

    def hashes(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform(places, lambda i: F.struct(
            i.alias("at"), F.xxhash64(F.lit(number), *(F.get(words, i + k) for k in mask)).alias("hash")))

    return F.flatten(F.array(*(hashes(*m) for m in enumerate(MASKS))))


def _equal_places(words: Column, item: Column, offset: Column) -> Column:
    """Places of ``item`` whose word stands in ``words`` as well, ``offset`` further on."""
    return F.filter(F.sequence(F.lit(0), F.size(item) - 1), lambda i: F.get(words, i + offset) == F.get(item, i))


def _longest_passage(places: Column) -> Column:
    """Most equal words in one stretch of an item in which each differing word is outweighed by COST equal ones."""
    start = F.struct(F.lit(0).alias("score"), F.lit(0).alias("words"), F.lit(-1).alias("last"), F.lit(0).alias("most"))

    def step(s: Column, place: Column) -> Column:
        score = s["score"] - COST * (place - s["last"] - 1)
        words = F.when(score > 0, s["words"]).otherwise(0) + 1
        return F.struct((F.greatest(score, F.lit(0)) + 1).alias("score"), words.alias("words"), place.alias("last"),
                        F.greatest(s["most"], words).alias("most"))

    return F.aggregate(F.array_sort(places), start, step)["most"]


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that hold a benchmark item or a passage of one, with words replaced or not.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per such doc_id:
    ``doc_id``, ``item_id`` (the item found most fully), ``share`` (of its
    words) and ``n_items``. Case, punctuation and white space do not count.
    Null and empty texts match nothing, nor do items of fewer words than a mask
    spans. Items with the same words count as the one with the smallest id.
    Rows without a doc_id are never reported.

    Fixed masks hash some positions of every stretch of words and ignore the
    others, so a replaced word breaks only the stretches that compare it. A hit
    lines the item up with the document; then all their words are compared.
    Words put in or left out shift the rest, so alignments less than an item's
    length apart are taken together. A document is contaminated when they hold
    a passage of ``min_words`` equal words, or ``min_share`` of the item.
    """
    checkpoint_dir(docs.sparkSession)
    items = (benchmark.select("item_id", _words(F.col("text")).alias("item")).where("item is not null")
             .groupBy("item").agg(F.min("item_id").alias("item_id")))
    tests = items.select("item_id", F.explode(_seeds(F.col("item"))).alias("s")).select("item_id", F.col("s.at").alias("start"), "s.hash")
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    aligned = (texts.select("doc_id", _words(F.col("text")).alias("words"))
               .select("doc_id", F.explode(_seeds(F.col("words"))).alias("s")).select("doc_id", "s.at", "s.hash")
               .join(broadcast_if_small(tests), "hash")
               .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("start")).alias("offsets")))
    # All items of a document in one row, so that its words are read once.
    hits = (aligned.join(broadcast_if_small(items), "item_id")
            .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "offsets")).alias("hits")).checkpoint())

    def compare(words: Column) -> Column:
        return F.flatten(F.transform("hits", lambda h: F.transform(h["offsets"], lambda offset: F.struct(
            h["item_id"].alias("item_id"), F.size(h["item"]).alias("length"), offset.alias("offset"),
            _equal_places(words, h["item"], offset).alias("places")))))

    compared = (texts.join(broadcast_if_small(hits), "doc_id")
                .select("doc_id", F.inline_outer(F.element_at(F.transform(F.array(_words(F.col("text"))), compare), 1))))
    order = Window.partitionBy("doc_id", "item_id").orderBy("offset")
    apart = F.coalesce(F.col("offset") - F.lag("offset").over(order) >= F.col("length"), F.lit(False))
    found = (compared.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(order))
             .groupBy("doc_id", "item_id", "length", "copy").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
             .withColumn("share", F.size("places") / F.col("length"))
             .where((F.col("share") >= min_share) | (_longest_passage(F.col("places")) >= min_words)))
    return (found.groupBy("doc_id")
            .agg(F.max_by("item_id", F.struct("share", -F.col("item_id"))).alias("item_id"),
                 F.max("share").alias("share"), F.count_distinct("item_id").alias("n_items")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged; rows without a doc_id stay."""
    return docs.join(contaminated(docs, benchmark, **settings).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
