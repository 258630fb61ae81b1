"""Byte-level BPE and cross-tokenizer alignment on small made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from decklake.llm import alignment, byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made-up texts: white space in odd places, marks of several scripts, strings that look special, long runs.
ODD_TEXTS = ["", None, " ", "a", "it's  they'll\n\n x\t", "café ÄÖ ß naïve", "数据处理 データ", "🙂🙂 ok", "<|endoftext|> <s>", "x" * 5000, "ab" * 3001,
             " ".join(["word"] * 3000), "▁   \x00\x1f", "1234567890 " * 3]


def random_texts(n: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    letters = "aeinorst  ehlmu.,'\nÉß数1"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(n)]


def merge_one_by_one(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Plain BPE: merge the leftmost pair of least rank until none is left."""
    parts = [bytes([b]) for b in word]
    while True:
        pairs = [(ranks[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        n = min(pairs)[1]
        parts[n:n + 2] = [parts[n] + parts[n + 1]]


def test_ids_equal_plain_bpe_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + random_texts(150) + ["repeated row"] * 2
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    coded = docs.select("doc_id", byte_bpe.encode_text("text", RANKS).alias("ids"))
    rows = coded.select("doc_id", "ids", byte_bpe.decode_ids("ids", RANKS).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = [int.from_bytes(r.ids[k:k + 4], "little") for k in range(0, len(r.ids), 4)]
        assert ids == library.encode_ordinary(text) and bytes(r.back) == text.encode()
    both = docs.select("doc_id", byte_bpe.encode_and_decode("text", RANKS).alias("c")).select("doc_id", "c.ids", "c.bytes")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, rows))
    worker = byte_bpe.ByteBpe(RANKS, byte_bpe.SPLIT)
    for word in ("unbelievable", "aaaaaaa", "данные", "zzxxq"):
        merged = worker.merge_words([word.encode()])[0]
        assert [int.from_bytes(merged[k:k + 4], "little") for k in range(0, len(merged), 4)] == merge_one_by_one(word.encode(), ranks)


def test_bounds_of_a_query_do_not_change_ids(monkeypatch):
    texts = ["x" * 3000, *random_texts(30)]
    want = list(byte_bpe.ByteBpe(RANKS, byte_bpe.SPLIT).encode(texts))
    monkeypatch.setattr(byte_bpe, "QUERY_ROWS", 50)
    monkeypatch.setattr(byte_bpe, "STEP_ROWS", 1)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 5)
    small = byte_bpe.ByteBpe(RANKS, byte_bpe.SPLIT)
    again = [next(small.encode([t])) for t in texts]
    assert again == want and small.decode(again) == [t.encode() for t in texts]


def test_no_documents_give_no_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(byte_bpe.encode_text("text", RANKS)).count() == 0


A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def compared(texts: list[str | None]) -> list[tuple]:
    """Tokens, groups, links and their counts by comparing every pair of tokens of every whole text."""
    from tokenizers import Tokenizer

    pair = alignment.TokenPair(A_PATH, B_PATH)
    a_tokenizer = Tokenizer.from_file(A_PATH)
    a_tokenizer.encode_special_tokens = True
    docs = []
    for text in texts:
        a = a_tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.second.encode(text) if text else []
        if any(b"".join(t[n] for n in ids) != (" " + (text or "")).encode() for ids, t in ((a, pair.a_bytes), (b, pair.b_bytes))):
            a = b = []
        spans = []
        for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes)):
            at, own = 0, []
            for n in ids:
                own.append((at, at + len(table[n]), n))
                at += len(table[n])
            spans.append(own)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        shared = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = [tuple([s[2] for s in own if low < s[1] <= high] for own in spans) for low, high in zip([0, *shared], shared)]
        docs.append((len(a), len(b), groups, links))
    count = Counter(link for d in docs for link in set(d[3]))
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    return [(n_a, n_b, len(groups), len(links), sum(count[k] == most[k[0]] for k in links), sum(count[k] for k in links),
             hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, links in docs]


@pytest.mark.parametrize("chunk_chars, max_bytes", [(100_000, 10**9), (15, 0)])
def test_alignment_equals_comparing_all_tokens(spark, chunk_chars, max_bytes):
    texts = [t if t is None or len(t) < 2000 else t[:500] for t in ODD_TEXTS] + random_texts(60) + ["many words here, again and again. " * 9] * 3
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, A_PATH, B_PATH, chunk_chars, max_bytes).collect()}
    assert got == dict(enumerate(compared(texts)))


def test_fragments_compose_in_any_grouping():
    rng = random.Random(8)
    for _ in range(50):
        ends = [np.array(sorted(rng.sample(range(1, 60), 20)) + [60]) for _ in range(2)]
        ids = [np.array([rng.randrange(9) for _ in e], dtype="<u4") for e in ends]
        cuts = [0, *sorted(rng.sample(range(1, 60), 4)), 60]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            inside = [(e > low) & (e <= high) for e in ends]
            parts.append(alignment.make_fragment(ids[0][inside[0]], ids[1][inside[1]], ends[0][inside[0]], ends[1][inside[1]]))
        whole = alignment.make_fragment(*ids, *ends)
        p, q, r, s, t = parts
        for composed in ((((p + q) + r) + s) + t, p + (q + (r + (s + t))), (p + q) + ((r + s) + t)):
            assert all(np.array_equal(x, y) for x, y in zip(composed, whole))


def test_no_documents_to_align(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A_PATH, B_PATH).count() == 0
