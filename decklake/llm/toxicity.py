"""Toxicity scores from a learned lexicon, matched with spelling errors and in context."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklake.session import checkpoint_dir

# Labelled documents to learn from, at most about this many, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
# Stems shorter than this must match exactly; longer ones may have one error.
MIN_FUZZY = 5
LONGEST_STEM = 12
# Chance, over all stems tried, that an accepted stem is toxic by luck.
LUCK = 0.01
# An accepted stem is toxic in more than this share of the documents that use it outside quotations.
LEAST_RATE = 0.5
# Terms less likely than this to be abuse are passed over.
LEAST_WEIGHT = 0.2
# Terms so many words apart add to each other's score; a quoted one counts this much.
WINDOW_WORDS = 50
QUOTED = 0.2

_WORD = re.compile(r"\w+")
# A quotation of any length within one paragraph; an apostrophe inside a word ends none.
_QUOTATION = re.compile(r"""(?<!\w)"[^"\n]+"|“[^“”\n]+”|„[^„“”\n]+[“”]|«[^«»\n]+»|»[^«»\n]+«|‹[^‹›\n]+›|‘[^‘\n]+?’(?!\w)""")


@dataclass
class Lexicon:
    """Stems and the probability that a word they match is abuse: spelled right, and with one error."""

    stems: dict[str, tuple[float, float]]


class Matcher:
    """Levenshtein automata of all stems, run over their common trie.

    A state is the set of trie nodes a word can be at with none or one error;
    states and steps are worked out once, when first reached. A stem matches
    every word that begins with it, so inflected forms count.
    """

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[str, bool] | None] = [None]
        for stem in stems:
            at = 0
            for c in stem:
                if c not in self.children[at]:
                    self.children[at][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                at = self.children[at][c]
            self.ends[at] = (stem, len(stem) >= MIN_FUZZY)
        self.states: list[tuple[dict[int, int], dict[str, int], tuple[str, int] | None]] = []
        self.numbers: dict[tuple, int] = {}
        self.start = self._state({0: 0})
        self.known: dict[str, tuple[str, int] | None] = {}

    def _state(self, errors: dict[int, int]) -> int:
        # A missing letter: step down the trie without reading.
        for node, n in list(errors.items()):
            if n == 0:
                for child in self.children[node].values():
                    errors.setdefault(child, 1)
        key = tuple(sorted(errors.items()))
        if key not in self.numbers:
            hits = [(n, self.ends[node][0]) for node, n in errors.items() if self.ends[node] and (n == 0 or self.ends[node][1])]
            best = min(hits, key=lambda h: (h[0], -len(h[1]), h[1]), default=None)
            self.numbers[key] = len(self.states)
            self.states.append((errors, {}, best and (best[1], best[0])))
        return self.numbers[key]

    def _step(self, errors: dict[int, int], c: str) -> int:
        after: dict[int, int] = {}
        for node, n in errors.items():
            for letter, child in self.children[node].items():
                cost = n + (letter != c)
                if cost <= 1:
                    after[child] = min(cost, after.get(child, 2))
            if n == 0:
                after[node] = min(1, after.get(node, 2))
        return self._state(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The stem that ``word`` begins with and the number of errors (0 before 1, longer before shorter), or None."""
        if word in self.known:
            return self.known[word]
        at, best = self.start, None
        for c in word:
            errors, steps, _ = self.states[at]
            at = steps[c] if c in steps else steps.setdefault(c, self._step(errors, c))
            errors, _, hit = self.states[at]
            if hit and (best is None or (hit[1], -len(hit[0])) < (best[1], -len(best[0]))):
                best = hit
            if not errors:
                break
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[word] = best
        return best


def _least_shingle(text: str) -> int:
    """Smallest hash of three words in a row, which most near copies of a text share."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    return min((xxh64_intdigest(" ".join(s)) for s in zip(words, words[1:], words[2:])), default=xxh64_intdigest(" ".join(words))) >> 1


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Find word stems that mark toxic documents among the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left
    out. Near copies (texts with the same smallest shingle hash) count once. Only words outside quotations
    count, so an insult that clean texts quote is still learned. A stem is accepted when the
    documents that use it are mostly toxic, and far more often than luck explains; with too few labels
    the lexicon is empty and every text scores 0. The lexicon grows with the words of the training documents only.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    # At most about `most` ids: small enough to send to every task, so no text is shuffled.
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 31)) < int(2 ** 31 * share))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"copy": [_least_shingle(t) for t in f["text"]], "doc_id": f["doc_id"], "toxic": f["toxic"],
                                "words": [sorted({w for w in _WORD.findall(_QUOTATION.sub(" ", t.lower())) if len(w) > 2}) for t in f["text"]]})

    read_docs = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                 .mapInPandas(read, "copy long, doc_id long, toxic boolean, words array<string>")
                 .groupBy("copy").agg(F.min(F.struct("doc_id", "toxic", "words")).alias("d")).select("d.toxic", "d.words").checkpoint())
    n = read_docs.agg(F.count("*").alias("all"), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0)).alias("toxic")).first()
    if not 0 < n.toxic < n["all"]:
        return Lexicon({})
    words = (read_docs.select("toxic", F.explode("words").alias("word"))
             .groupBy("word").agg(F.sum(F.col("toxic").cast("int")).alias("toxic"), F.count("*").alias("all")).checkpoint())
    stems = (words.withColumn("stem", F.explode(F.transform(F.sequence(F.lit(3), F.least(F.length("word"), F.lit(LONGEST_STEM))),
                                                             lambda k: F.substring("word", F.lit(1), k))))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")))
    # Bound on the chance of so many toxic documents among all with the stem (relative entropy), for every stem tried.
    base, rate = n.toxic / n["all"], F.col("toxic") / F.col("all")
    luck = F.col("all") * (rate * F.ln(rate / base) + F.when(rate < 1, (1 - rate) * F.ln((1 - rate) / (1 - base))).otherwise(0.0))
    tried = words.count()
    found = (stems.where((rate > max(LEAST_RATE, base)) & (luck > F.ln(F.lit(tried / LUCK))))
             .orderBy(luck.desc(), F.length("stem").desc(), "stem").collect())
    # Of stems that begin alike, the one with the most evidence is the term; of equals, the longest.
    kept: set[str] = set()
    beginnings: set[str] = set()
    for r in found:
        shorter = {r.stem[:k] for k in range(3, len(r.stem))}
        if r.stem not in beginnings and not shorter & kept:
            kept.add(r.stem)
            beginnings |= shorter
    matcher = Matcher(sorted(kept))

    def only_term(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            terms = [{h[0] for w in words if (h := matcher.match(w)) and not h[1]} for words in f["words"]]
            yield pd.DataFrame([(*t, int(toxic)) for t, toxic in zip(terms, f["toxic"]) if len(t) == 1], columns=["stem", "toxic"])

    def misspelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            hits = [(h[0], t, a) for w, t, a in zip(f["word"], f["toxic"], f["all"]) if (h := matcher.match(w)) and h[1]]
            yield pd.DataFrame(hits, columns=["stem", "toxic", "all"])

    # In abuse several terms come together. What one term says by itself shows where it is the only one.
    alone = {r.stem: r for r in read_docs.mapInPandas(only_term, "stem string, toxic long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).collect()}
    near = {r.stem: r for r in words.mapInPandas(misspelled, "stem string, toxic long, all long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).collect()}
    return Lexicon({s: ((alone[s].toxic + 1) / (alone[s]["all"] + 1.1) if s in alone else 0.9,
                        (near[s].toxic + 0.8) / (near[s]["all"] + 2) if s in near else 0.4) for s in sorted(kept)})


def toxicity_of(text: str | None, lexicon: Lexicon, matcher: Matcher) -> float:
    """Highest probability of abuse in any window of the text; 0 for null, empty and clean texts.

    Terms that lie close together add up; one in quotation marks counts little.
    """
    hits, lowered, quotations = [], (text or "").lower(), None
    match, known = matcher.match, matcher.known
    for n, m in enumerate(_WORD.finditer(lowered)):
        word = m[0]
        hit = known[word] if word in known else match(word)
        if hit and (p := lexicon.stems[hit[0]][hit[1]]) >= LEAST_WEIGHT:
            if quotations is None:
                quotations = [q.span() for q in _QUOTATION.finditer(lowered)]
            # The last quotation that starts before the word.
            at = bisect_left(quotations, m.span()) - 1
            hits.append((n, p * (QUOTED if at >= 0 and m.end() <= quotations[at][1] else 1.0)))
    best = clean = first = 0
    for n, p in hits:
        clean += math.log1p(-p)
        while hits[first][0] < n - WINDOW_WORDS:
            clean -= math.log1p(-hits[first][1])
            first += 1
        best = max(best, 1 - math.exp(clean))
    return float(best)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxicity`` (0 to 1), from the whole text of each row; null and empty texts score 0."""
    matchers: list[Matcher] = []

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if not matchers:
            matchers.append(Matcher(list(lexicon.stems)))
        return pd.Series([toxicity_of(t, lexicon, matchers[0]) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", scores("text"))
