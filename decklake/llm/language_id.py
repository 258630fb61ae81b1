"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDERS = (1, 2, 3)
# N-grams in a profile, of a language or a document.
PROFILE = 400
# Training texts taken per language at most, chosen by a hash of doc_id.
TEXTS_PER_LANGUAGE = 5_000


@cache
def _letters() -> np.ndarray:
    """For each UTF-16 range code point its own number if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(65_536)], dtype=np.uint64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a text and their counts, most frequent first, ties by code.

    Letters are lower-cased; each stretch of anything else is one boundary,
    which n-grams may begin or end with. A text without letters has none.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = _letters()[np.minimum(points, 65_535)]
    for at in np.nonzero(points > 65_535)[0]:
        codes[at] = points[at] if chr(points[at]).isalpha() else 0
    codes = np.concatenate((np.zeros(1, dtype=np.uint64), codes, np.zeros(1, dtype=np.uint64)))
    codes = codes[np.concatenate(([True], (codes[1:] | codes[:-1]) > 0))]
    if len(codes) < 2:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    found, key = [codes[codes > 0]], codes
    for n in ORDERS[1:]:
        key = key[:-1] << np.uint64(21) | codes[n - 1:]
        # No boundary inside: a gram stays within a word and its edges.
        found.append(key if n == 2 else key[codes[1:-1] > 0])
    grams, counts = np.unique(np.concatenate(found), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


def learn_profiles(docs: DataFrame, profile: int = PROFILE, texts: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each ``lang`` of ``docs``, most frequent first.

    Rows with a null lang or text are left out. A language with more than
    ``texts`` rows is learned from a hash sample of about that many.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    cut = F.lit(None).cast("long")
    for lang, n in sizes.items():
        if n > texts:
            cut = F.when(F.col("lang") == lang, int(2 ** 31 * texts / n)).otherwise(cut)
    sample = known.where(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 31)) < cut, F.lit(True)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for lang, own in f.groupby("lang")["text"]:
                grams, counts = zip(*map(ngrams, own))
                distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
                total = np.bincount(at, weights=np.concatenate(counts), minlength=len(distinct))
                yield pd.DataFrame({"lang": lang, "gram": distinct.view(np.int64), "n": total.astype("int64")})

    totals = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= profile)
    out: dict[str, list[int]] = {}
    for r in ranked.orderBy("lang", "rank").collect():
        out.setdefault(r.lang, []).append(r.gram)
    return {lang: np.array(grams, dtype=np.int64).view(np.uint64) for lang, grams in out.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], profile: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole text.

    The prediction is the language whose profile lies closest: the sum over the
    document's most frequent n-grams of how far each is out of place, with the
    largest distance for n-grams that the profile lacks. Ties go to the language
    that sorts first. A null text or one without a letter is ``und`` with score
    0, as is every text when there are no profiles.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *profiles.values()]))
    ranks = np.full((len(grams) + 1, len(names)), 10 * profile)
    for k, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(text: str | None) -> tuple[str, float]:
        own = ngrams(text)[0][:profile] if text else []
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(grams, own)
        at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
        away = np.minimum(np.abs(ranks[at] - np.arange(len(own))[:, None]), profile).mean(0) / profile
        near = np.exp(-12 * (away - away.min()))
        return names[int(away.argmin())], float(near.max() / near.sum())

    @F.pandas_udf("lang_pred string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", languages("text")).select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")), "_found.lang_pred", "_found.score")
