"""Near-duplicates, decontamination, embeddings and tokens against brute force."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from decklake.llm.components import connected_components, merge_groups
from decklake.llm.decontamination import contaminated, decontaminate
from decklake.llm.embedding_dedup import near_duplicate_vectors
from decklake.llm.simhash import build_tree, drop_near_duplicates, fingerprint, local_groups, near_duplicates, route
from decklake.llm.token_counts import token_counts
from decklake.llm.token_files import decode_block, encode_block, read_token_files, write_token_files

ODD_TEXTS = [None, "", " ", "a", "don't  stop\n\nnow", "x<|endoftext|>y <|startoftext|>", "ÅNGSTRÖM İ é ẛ̣", "你好 世界 😀!",
             "tab\tand\x1cseparators\x85 　", "word, word; word.\nWord 123 4", "many " * 30_000, "n" * 3_000]


def _groups(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_components_of_a_random_graph_and_a_long_chain(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 480)] + [(500, k) for k in range(501, 560)]
    want = _groups(560, pairs)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs + [(None, 3)], "a long, b long")).collect()}
    assert got == {x: want[x] for p in pairs if p[0] != p[1] for x in p}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    groups = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2), (9, 9), (8, 9)], "node long, leader long")
    assert {tuple(r) for r in merge_groups(groups).collect()} == {(1, 1), (2, 1), (3, 1), (9, 9), (8, 9)}


def test_fingerprint_follows_its_definition():
    import xxhash

    for text in ODD_TEXTS[:-2] + ["A b C d e F", "one two", "same same same same same"]:
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_close_pair_meets_in_a_shard():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 63, (3, 3000)).astype(np.uint64)
    prints = np.unique(np.concatenate((base, base[:1000] ^ flips[0, :1000] ^ flips[1, :1000] ^ flips[2, :1000])))
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1))
    tree = build_tree(prints[::2], len(prints), 300, 3)
    rows, shard = route(tree, prints, 3)
    homes = {}
    for r, s in zip(rows.tolist(), shard.tolist()):
        homes.setdefault(r, set()).add(s)
    assert len(set(shard.tolist())) > 5 and all(homes[a] & homes[b] for a, b in near.tolist())
    assert local_groups(prints, 3).tolist() == _groups(len(prints), near.tolist())


def test_near_duplicates_agree_with_all_pairs(spark, documents):
    rng = random.Random(6)
    rows = [(n, " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.choice([3, 40, 400])))) for n in range(300)]
    for n in range(300, 700):
        words = rows[rng.randrange(40)][1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((n, " ".join(words)))
    rows += [(700, None), (701, ""), (702, " \n"), (5, rows[5][1])]
    prints = np.array([fingerprint(r[1]) for r in rows], dtype=np.uint64)
    root = _groups(len(rows), np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1)).tolist())
    smallest = {}
    for r, g in zip(rows, root):
        smallest[g] = min(r[0], smallest.get(g, r[0]))
    want = sorted((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints.tolist(), root))
    docs = documents(rows)
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(smallest.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_words_replaced(spark, documents):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(n, text(30)) for n in range(20)] + [(20, None), (21, "too short"), (22, "")]
    bench = spark.createDataFrame(items + [(99, items[0][1])], "item_id long, text string")
    rows, want = [(0, None), (1, ""), (2, "short text"), (None, items[0][1])], {}
    for n in range(10, 210):
        item = rng.randrange(20)
        own = items[item][1].split()
        if n % 4 == 0:
            for k in rng.sample(range(30), 4):
                own[k] = "other"
        leaked = n % 2 == 0
        want |= {n: item} if leaked else {}
        rows.append((n, text(50) + "\n" + (" ".join(own).upper() + "! " if leaked else " ".join(own[:6]) + " ") + text(50)))
    docs = documents(rows)
    assert {r.doc_id: r.item_id for r in contaminated(docs, bench).collect()} == want
    assert {r.doc_id for r in decontaminate(docs, bench).collect()} == {r[0] for r in rows} - set(want)
    assert contaminated(docs, bench.limit(0)).count() == 0 and decontaminate(docs.limit(0), bench).count() == 0


def test_part_of_a_long_benchmark_item_is_found_where_its_words_line_up(spark, documents):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = text(59).split()
    part = item[20:45]
    replaced = [w if k % 6 else "other" for k, w in enumerate(part)]
    shifted = item[:10] + ["new"] + item[10:20] + ["new", "new"] + item[20:30]
    scattered = " ".join(" ".join(item[k:k + 8]) + " " + text(100) for k in range(0, 48, 8))
    rows = [(1, " ".join(part)), (2, " ".join(replaced)), (3, " ".join(shifted)), (4, " ".join(item[:9])), (5, scattered)]
    docs = documents([(n, f"{text(40)} {t} {text(40)}") for n, t in rows])
    found = {r.doc_id: r for r in contaminated(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert set(found) == {1, 2, 3} and found[1].share == pytest.approx(25 / 59, abs=0.04)


def test_vector_links_agree_with_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    points = np.concatenate([rng.normal(size=(900, 16)), np.repeat(centres, 15, axis=0) + rng.normal(size=(600, 16)) * 0.25,
                             np.repeat(centres[:1], 400, axis=0) + rng.normal(size=(400, 16)) * 0.05])
    points[10] = points[11] = points[12]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = np.triu(unit @ unit.T >= 0.9, 1)
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [float("inf")] * 16), (5005, [None] + [1.0] * 15),
           (5006, [1.0, 2.0]), (5007, [2.0, 4.1])]
    table = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(points) + len(odd)
    want, found = links.sum(0) + links.sum(1), np.array([got[n].n_links for n in range(len(points))])
    assert found.sum() >= 0.97 * want.sum() and (found <= want).all()
    root = _groups(len(points), np.argwhere(links).tolist())
    assert np.mean([got[n].component_id == root[n] for n in range(len(points))]) > 0.97
    assert all(got[n].n_links == 0 and got[n].kept for n in range(5000, 5006)) and got[5007].component_id == 5006
    assert near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_are_those_of_the_library(spark, documents, tmp_path, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(9)
    bits = [" ", "  ", "\n", "\t", "a", "b'", "'s", "É", "ß", "́", "23", "<|endoftext|>", "!", "don't", "你", "\r\n", "Σ"]
    texts = ODD_TEXTS + ["".join(rng.choice(bits) for _ in range(rng.randint(0, 20))) for _ in range(500)]
    rows = [(3 * n, t) for n, t in enumerate(texts)]
    rng.shuffle(rows)
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t in rows}
    if name.startswith("word"):
        got = {r.doc_id: r for r in token_counts(documents(rows), path).collect()}
        assert {d: (r.n_bytes, r.n_tokens, r.over_limit) for d, r in got.items()} == \
            {d: (len((t or "").encode()), len(ids[d]), len(ids[d]) > 2048) for d, t in rows}
        return
    write_token_files(documents(rows), path, str(tmp_path / "files"))
    start = 0
    for r in sorted(read_token_files(spark, str(tmp_path / "files"), with_ids=True).collect(), key=lambda r: r.doc_id):
        want = ids[r.doc_id] + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(want), want)
        assert r.ids_crc32 == zlib.crc32(np.array(want, dtype="<u4").tobytes())
        start += len(want)
    write_token_files(documents(rows).where(F.lit(False)), path, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_blocks_decode_to_the_same_ids():
    rng = np.random.default_rng(2)
    for ids in ([], [7], rng.integers(0, 5, 1001), rng.permutation(70_000), rng.zipf(1.3, 50_000) % 2 ** 32):
        ids = np.asarray(ids, dtype="<u4")
        assert (decode_block(**encode_block(ids)) == ids).all()
