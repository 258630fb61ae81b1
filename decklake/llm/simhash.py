"""SimHash near-duplicate detection with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklake.llm.components import merge_groups
from decklake.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints in one shard of the distributed tree, at most about this many.
SHARD_ROWS = 16_384
# The tree's vantage points come from a hash sample of this many fingerprints.
SAMPLE_ROWS = 20_000
# The eight bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of one text (unsigned).

    A-Z count as a-z and words end at ASCII white space. A bit is set when it
    is set in more than half of the shingles' XXH64 hashes (seed 42), repeats
    included. A text of fewer words is one shingle; no words give 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - width + 1)
    ends = ends[min(width, len(words)) - 1:].tolist()
    starts = starts[:last].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, last, 65_536):
        part = zip(starts[at:at + 65_536], ends[at:at + 65_536])
        hashes = np.array([digest(joined[s:e], 42) for s, e in part], dtype=np.uint64)
        # Count the values of each byte position, then the bits those values set.
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * k:8 * k + 8] += np.bincount(column, minlength=256) @ BYTE_BITS
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def _distance(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def _split(prints: np.ndarray, seed: int, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that cut ``prints`` well, or None.

    The inner side takes everything within radius + reach, the outer side
    everything beyond the radius. Two prints within ``reach`` bits of each
    other then meet on at least one side, by the triangle inequality.
    """
    best, least = None, 0.95 * float(len(prints)) ** 2
    rng = np.random.default_rng(seed)
    for point in rng.choice(prints, size=min(4, len(prints)), replace=False):
        upto = np.cumsum(np.bincount(_distance(prints, point), minlength=65 + reach)[:65 + reach])
        inner, outer = upto[reach:65 + reach].astype(float), float(len(prints)) - upto[:65]
        cost = np.where(outer > 0, inner ** 2 + outer ** 2, np.inf)
        radius = int(cost.argmin())
        if cost[radius] < least:
            best, least = (point, radius), cost[radius]
    return best


def build_tree(sample: np.ndarray, total: int, shard_rows: int, reach: int) -> list[tuple]:
    """Vantage-point tree as a list of nodes (point, radius, inner, outer); leaves are (None, shard)."""
    nodes: list[tuple] = []
    shards = 0

    def grow(prints: np.ndarray) -> int:
        nonlocal shards
        at = len(nodes)
        nodes.append(())
        cut = None
        if len(prints) > 16 and len(prints) * total > shard_rows * len(sample):
            cut = _split(prints, at, reach)
        if cut is None:
            nodes[at], shards = (None, shards), shards + 1
        else:
            d = _distance(prints, cut[0])
            nodes[at] = (*cut, grow(prints[d <= cut[1] + reach]), grow(prints[d > cut[1]]))
        return at

    grow(sample)
    return nodes


def route(nodes: list[tuple], prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and the shards they belong to; a print near a boundary has several."""
    where, shard, waiting = [], [], [(0, np.arange(len(prints)))]
    while waiting:
        at, rows = waiting.pop()
        if nodes[at][0] is None:
            where.append(rows)
            shard.append(np.full(len(rows), nodes[at][1]))
        elif len(rows):
            point, radius, inner, outer = nodes[at]
            d = _distance(prints[rows], point)
            waiting += [(inner, rows[d <= radius + reach]), (outer, rows[d > radius])]
    return np.concatenate(where), np.concatenate(shard)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] in ``root``, which names the smallest member of each."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root[:] = up


def local_groups(prints: np.ndarray, reach: int) -> np.ndarray:
    """For each print the position of the first one in its group of linked prints."""
    root, waiting, step = np.arange(len(prints)), [(np.arange(len(prints)), 0)], 0
    while waiting:
        rows, depth = waiting.pop()
        step += 1
        cut = _split(prints[rows], step, reach) if len(rows) > 1_024 and depth < 40 else None
        if cut is not None:
            d = _distance(prints[rows], cut[0])
            waiting += [(rows[d <= cut[1] + reach], depth + 1), (rows[d > cut[1]], depth + 1)]
            continue
        own = prints[rows]
        height = max(1, 1_000_000 // max(1, len(rows)))
        for at in range(0, len(rows), height):
            near = np.bitwise_count(own[at:at + height, None] ^ own[None, at:]) <= reach
            i, j = np.nonzero(near)
            if len(i) > near.shape[0]:
                _unite(root, rows[at + i], rows[at + j])
    return root


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id`` (the smallest doc_id reachable, its own
    included). Null and empty texts have fingerprint zero and link like any
    other; rows with a null doc_id get a null component unless another
    document shares their group. An empty table gives no rows.

    Equal fingerprints count once. The others go to the leaves of a
    vantage-point tree, with copies of those near a boundary; each leaf finds
    its exact groups, and groups that share a fingerprint are joined. A group
    of any size leaves a task as one row per member, never as pairs.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, width).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    total = distinct.count()
    wanted = F.pmod(F.xxhash64("bits"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / max(total, 1)))
    sample = np.array([r.bits for r in distinct.where(wanted).select("bits").collect()], dtype=np.int64).view(np.uint64)
    sample.sort()
    nodes = build_tree(sample, total, max(256, min(shard_rows, total // 24)), max_bits)

    def to_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows, shard = route(nodes, f["bits"].to_numpy().view(np.uint64), max_bits)
            yield pd.DataFrame({"shard": shard, "bits": f["bits"].to_numpy()[rows]})

    def groups(f: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(f["bits"].to_numpy())
        root = local_groups(own.view(np.uint64), max_bits)
        linked = np.bincount(root, minlength=len(own))[root] > 1
        return pd.DataFrame({"node": own[linked], "leader": own[root[linked]]})

    members = (distinct.select("bits").mapInPandas(to_shards, "shard long, bits long")
               .groupBy("shard").applyInPandas(groups, "node long, leader long"))
    sets = merge_groups(members).toDF("bits", "set")
    named = distinct.join(sets, "bits", "left").withColumn("set", F.coalesce("set", "bits")).checkpoint()
    smallest = named.groupBy("set").agg(F.min("first_id").alias("component_id")).checkpoint()
    return (prints.join(named.join(smallest, "set").select("bits", "component_id"), "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group, all columns unchanged.

    Repeated rows of a kept doc_id all stay, as do rows without a doc_id.
    """
    dropped = near_duplicates(docs, **settings).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
