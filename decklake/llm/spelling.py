"""Grouping of spelling variants: words one edit apart, found over a reduced alphabet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklake.functions.sizing import broadcast_if_small, spread_lookup
from decklake.session import checkpoint_dir

# Symbols that letters are hashed to. Fewer make smaller neighbourhoods, but more words to compare in each.
SYMBOLS = 8
MIN_LENGTH = 5
MIN_COUNT = 3
# A word's form must be this many times as frequent as the word.
FORM_RATIO = 2
# Runs of letters of the Latin-1 range.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def words_of(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``(doc_id, word)``: every run of ``letters`` in every text, with A-Z in lower case; a null text has none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(letters), F.lit(0))).alias("word"))


def reduced(word: Column, symbols: int = SYMBOLS) -> Column:
    """The word with each letter replaced by one of a few symbols, chosen by the letter's hash."""
    return F.array_join(F.transform(F.split(word, ""), lambda c: F.chr(97 + F.pmod(F.xxhash64(c), F.lit(symbols)))), "")


def neighbourhood(code: Column, symbols: int = SYMBOLS) -> Column:
    """``code`` and every string one inserted, deleted or replaced symbol away from it, each once.

    The code itself counts, as two letters that hash alike may replace each other.
    """
    alphabet = F.array(*[F.lit(chr(97 + s)) for s in range(symbols)])

    def with_symbol(start: int, resume: int) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(start), F.length(code)), lambda n: F.transform(
            alphabet, lambda s: F.concat(F.substring(code, F.lit(1), n - start), s, F.substring(code, n + resume, F.length(code))))))

    deleted = F.transform(F.sequence(F.lit(1), F.length(code)), lambda n: F.concat(
        F.substring(code, F.lit(1), n - 1), F.substring(code, n + 1, F.length(code))))
    return F.array_distinct(F.concat(deleted, with_symbol(1, 1), with_symbol(0, 1)))


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs of words one edit apart, from both sides: ``word``, ``n``, ``near``, ``near_n``.

    Words that are one edit apart have reduced codes at most one edit apart, so
    a join of each code's neighbourhood with the codes of the vocabulary loses
    none; the edit distance of the words themselves then decides.
    """
    codes = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64(reduced(F.col("word"), symbols)).alias("code"))
    around = (vocabulary.select("word", "n", reduced(F.col("word"), symbols).alias("own"))
              .select("word", "n", F.explode(neighbourhood(F.col("own"), symbols)).alias("code")).withColumn("code", F.xxhash64("code")))
    return around.join(broadcast_if_small(codes), "code").where(F.levenshtein("word", "near", 1) == 1).drop("code")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)``: where the chain of forms that starts at the word ends.

    Each pass doubles the steps taken. Frequencies double at each step, so
    chains are short, and there are no circles. A form that many words share is
    looked up by several tasks.
    """
    checkpoint_dir(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = spread_lookup(roots, ahead, "root", "word").checkpoint()
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = FORM_RATIO,
                      symbols: int = SYMBOLS) -> DataFrame:
    """Group the words of a corpus with their likely misspellings.

    ``words`` has one row per occurrence in its column ``word``; null words and
    other columns are ignored. Returns one row per distinct word of at least
    ``min_length`` letters that comes at least ``min_count`` times: ``word``;
    ``form``, its most frequent word one edit away (ties: the smallest), if that
    is at least ``ratio`` times as frequent, else null; ``root``, the end of the
    chain of forms; ``n``, its occurrences; ``n_near``, the number of words one edit
    away; ``form_n``, the occurrences of the form. No words give no rows.
    """
    checkpoint_dir(words.sparkSession)
    vocabulary = (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_count).checkpoint())
    # The least of (-n, word) is the most frequent word, the smallest of equals.
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    known = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    around = (near_words(vocabulary, symbols).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
              .select("word", "n_near", known["word"].alias("form"), (-known["n"]).alias("form_n")).checkpoint())
    roots = follow_forms(around.where("form is not null"))
    return (vocabulary.join(around, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
