"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from decklake.functions import sizing
from decklake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(words: list[str]) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


@pytest.mark.parametrize("max_bytes", [10**9, 0])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(spelling, "broadcast_if_small", lambda df: sizing.broadcast_if_small(df, max_bytes))
    rng = random.Random(4)
    words = ["élève"] * 9 + ["éleve"] * 4 + ["eleve"] * 3 + ["abcde"] * 50 + ["abcdef"] * 20 + ["abcdeg"] * 20 + ["abcdefg"] * 7 + ["ab"] * 9
    for _ in range(60):
        base = "".join(rng.choice("aeinrst") for _ in range(rng.randrange(4, 7)))
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(base))
            words += [base[:k] + rng.choice(["", "x", "e", base[k] * 2]) + base[k + 1:]] * rng.randrange(1, 30)
    df = spark.createDataFrame([(w, 1, "clash") for w in words + [None]], "word string, n int, form string").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df).collect()}
    assert got == expected(words)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't ÀB-c9d"), (2, None), (3, ""), (4, "数"), (5, "x" * 50000)], "doc_id long, text string")
    rows = spelling.words_of(docs).collect()
    assert [(r.doc_id, r.word) for r in rows] == [(1, "don"), (1, "t"), (1, "Àb"), (1, "c"), (1, "d"), (5, "x" * 50000)]
    assert spelling.spelling_variants(spelling.words_of(docs.where("doc_id = 2"))).count() == 0
