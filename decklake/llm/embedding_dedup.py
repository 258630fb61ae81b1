"""Embedding near-duplicates found with a robust-pruned neighbour graph."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklake.llm.components import merge_groups
from decklake.llm.simhash import _unite as unite
from decklake.session import checkpoint_dir

log = logging.getLogger("decklake.llm")

MIN_COSINE = 0.9
# Cluster centres are fitted to a hash sample of this many vectors.
SAMPLE_ROWS = 20_000
MOST_CLUSTERS = 1_024
# Vectors in one graph, at most about this many; larger clusters get several graphs.
GRAPH_ROWS = 2_000
MEMBER_OF, SEARCHED = 2, 4
CANDIDATES, NEIGHBOURS, SLACK = 48, 24, 1.2
BEAM = 16
# Recall on this many queries against all vectors must reach MIN_RECALL.
AUDITED = 200
MIN_RECALL = 0.9


def fit_centres(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means over unit vectors, a few passes; the same sample gives the same centres."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:clusters]]
    for _ in range(6):
        own = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def pruned_graph(points: np.ndarray) -> np.ndarray:
    """Out-neighbours of each unit vector, padded with -1.

    From its nearest candidates a point keeps the closest one and drops those
    that lie nearer to it, by a factor, than to the point; then the next, so
    that the edges spread in all directions.
    """
    n = len(points)
    width = min(CANDIDATES, n - 1)
    near = np.full((n, NEIGHBOURS), -1)
    for at in range(0, n if width > 0 else 0, 512):
        like = points[at:at + 512] @ points.T
        own = np.arange(len(like))
        like[own, at + own] = -2
        found = np.argpartition(-like, width - 1, axis=1)[:, :width]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(like, found, 1), axis=1, kind="stable"), 1)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(like, found, 1)))
        open_, vectors = np.ones(found.shape, dtype=bool), points[found]
        for k in range(min(NEIGHBOURS, width)):
            pick, some = open_.argmax(1), open_.any(1)
            near[at + own[some], k] = found[own, pick][some]
            between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ncd,nd->nc", vectors, vectors[own, pick])))
            open_ &= SLACK * between > far
            open_[own, pick] = False
    return near


def range_search(points: np.ndarray, near: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) with cosine >= ``least``, reached over the graph.

    Each query walks greedily from the medoid with a small beam, then spreads
    from everything in range over all its edges until nothing new is in range.
    """
    medoid = int((points @ points.mean(0)).argmax())
    seen = np.zeros((len(queries), len(points)), dtype=bool)
    rows = np.arange(len(queries))
    beam = np.full((len(queries), BEAM), -1)
    score = np.full(beam.shape, -3.0)
    done = np.ones(beam.shape, dtype=bool)
    beam[:, 0], score[:, 0], done[:, 0] = medoid, queries @ points[medoid], False
    seen[:, medoid] = True
    hit_q, hit_p = [], []

    def note(q: np.ndarray, p: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = s >= least
        hit_q.append(q[inside])
        hit_p.append(p[inside])
        return q[inside], p[inside]

    note(rows, beam[:, 0], score[:, 0])
    active = rows
    while len(active):
        best = np.where(done[active], -4, score[active]).argmax(1)
        done[active, best] = True
        next_ = near[beam[active, best]]
        fresh = (next_ >= 0) & ~seen[active[:, None], next_]
        like = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], points[next_]), -3)
        q, k = np.nonzero(fresh)
        seen[active[q], next_[q, k]] = True
        note(active[q], next_[q, k], like[q, k])
        ids, scores = np.hstack((beam[active], next_)), np.hstack((score[active], like))
        closed = np.hstack((done[active], ~fresh))
        top = np.argsort(-scores, axis=1, kind="stable")[:, :BEAM]
        beam[active], score[active], done[active] = (np.take_along_axis(x, top, 1) for x in (ids, scores, closed))
        active = active[~done[active].all(1)]
    q, p = np.concatenate(hit_q), np.concatenate(hit_p)
    while len(q):
        next_ = near[p]
        i, k = np.nonzero((next_ >= 0) & ~seen[q[:, None], next_])
        pairs = np.unique(q[i] * len(points) + next_[i, k])
        q, p = pairs // len(points), pairs % len(points)
        seen[q, p] = True
        q, p = note(q, p, np.einsum("nd,nd->n", queries[q], points[p]))
    return np.concatenate(hit_q), np.concatenate(hit_p)


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, least: float = MIN_COSINE, graph_rows: int = GRAPH_ROWS) -> DataFrame:
    """Link vectors with cosine >= ``least`` and group those that links connect.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable, its own included) and ``kept`` (it is that one).
    Null, empty and zero vectors, and those with a null or non-finite component,
    link with nothing; so do vectors of different length. An empty table gives
    no rows.

    Equal vectors count as one point with a weight. Points go to overlapping
    clusters; each cluster builds a robust-pruned graph, a point's edges from
    all its clusters are united, and every point searches the graphs of its
    nearest clusters. A sample of points is compared with all others: if the
    searches found less than ``MIN_RECALL`` of its links, they are repeated over
    twice as many clusters.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    own = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.aggregate(own, F.lit(0.0), lambda a, x: a + x * x)
    usable = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    given = vectors.select("vec_id", F.when(usable, own).alias("vector")).checkpoint()
    points = (given.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
              .where("id is not null").checkpoint())
    total = points.count()
    rows = max(256, min(graph_rows, total // 24))
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share)).orderBy("id").select("vector").toPandas()["vector"]
    centres = {}
    for size, same in sample.groupby(sample.map(len)):
        clusters = max(1, min(MOST_CLUSTERS, len(same) // 10, round(total * len(same) / len(sample) * MEMBER_OF / rows)))
        centres[int(size)] = fit_centres(_unit(same), clusters)

    searched = SEARCHED
    while True:
        found = _search(points, centres, rows, searched, least).checkpoint()
        recall = audit_recall(points, found, least)
        log.info("recall %.4f on audited vectors, %d clusters searched", recall, searched)
        if recall >= MIN_RECALL or searched >= max((len(c) for c in centres.values()), default=0):
            break
        searched *= 2
    if recall < MIN_RECALL:
        raise RuntimeError(f"graph searches found only {recall:.3f} of the links of audited vectors")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    sets = merge_groups(found.where("leader is not null").select(F.col("id").alias("node"), "leader")).toDF("id", "set")
    named = (points.join(links, "id", "left").join(sets, "id", "left")
             .select("vector", "id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("set", "id").alias("set")).checkpoint())
    smallest = named.groupBy("set").agg(F.min("id").alias("component_id")).checkpoint()
    known = named.join(smallest, "set").select("vector", "links", "component_id").checkpoint()
    return (given.join(known, "vector", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _search(points: DataFrame, centres: dict[int, np.ndarray], graph_rows: int, searched: int, least: float) -> DataFrame:
    """Links of each point by graph: ``id``, ``links`` (weighted) and ``leader`` (of its local group, null if alone)."""
    def nearest(vectors: pd.Series, width: int) -> np.ndarray:
        """The nearest clusters of each vector, nearest first, padded with -1; numbered apart by vector length."""
        out, sizes = np.full((len(vectors), width), -1), vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.nonzero(sizes == size)[0]
            own = centres.get(int(size))
            if own is None:
                out[rows, 0] = size * MOST_CLUSTERS
            else:
                top = np.argsort(-(_unit(vectors.iloc[rows]) @ own.T), axis=1, kind="stable")[:, :width]
                out[rows, :top.shape[1]] = size * MOST_CLUSTERS + top
        return out

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            clusters, sizes = np.unique(nearest(f["vector"], MEMBER_OF), return_counts=True)
            yield pd.DataFrame({"cluster": clusters, "n": sizes})

    # One number per cluster, of which there are a bounded number: graphs that a large cluster is split into.
    sizes = {r.cluster: -(-r.n // graph_rows) for r in points.mapInPandas(count, "cluster long, n long")
             .groupBy("cluster").agg(F.sum("n").alias("n")).collect()}

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            near = nearest(f["vector"], max(searched, MEMBER_OF))
            member_part = f["id"].to_numpy() * 2_654_435_761 % 2 ** 32
            for k in range(near.shape[1]):
                parts = np.array([sizes.get(c, 1) if c >= 0 else 0 for c in near[:, k]])
                for part in range(parts.max(initial=0)):
                    rows = np.nonzero(parts > part)[0]
                    yield pd.DataFrame({"cluster": near[rows, k], "part": part, "id": f["id"].to_numpy()[rows], "n": f["n"].to_numpy()[rows],
                                        "vector": f["vector"].to_numpy()[rows], "nearest": near[rows, 0], "searched": list(near[rows]),
                                        "member": (k < MEMBER_OF) & (member_part[rows] % parts[rows] == part)})

    routed = points.mapInPandas(route, "cluster long, part long, id long, n long, vector array<double>, nearest long, "
                                       "searched array<long>, member boolean").checkpoint()

    def build(f: pd.DataFrame) -> pd.DataFrame:
        ids, near = f["id"].to_numpy(), pruned_graph(_unit(f["vector"]))
        return pd.DataFrame({"id": ids, "near": [ids[row[row >= 0]] for row in near]})

    edges = routed.where("member").groupBy("cluster", "part").applyInPandas(build, "id long, near array<long>")
    united = edges.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("id", ignore_index=True)
        inside = np.nonzero(f["member"].to_numpy())[0]
        ids, everyone = f["id"].to_numpy(), _unit(f["vector"])
        if not len(inside):
            return pd.DataFrame({"id": ids, "links": 0, "leader": None})
        # Edges to points of this graph, both ways.
        begin = np.repeat(np.arange(len(inside)), [len(x) for x in f["near"].iloc[inside]])
        named = np.concatenate([np.empty(0, dtype=np.int64), *f["near"].iloc[inside]]).astype(np.int64)
        end = np.minimum(np.searchsorted(ids[inside], named), len(inside) - 1)
        here = ids[inside][end] == named
        both = np.unique(np.concatenate((begin[here] * len(inside) + end[here], end[here] * len(inside) + begin[here])))
        begin, end = both // len(inside), both % len(inside)
        degree = np.bincount(begin, minlength=len(inside))
        near = np.full((len(inside), max(1, degree.max(initial=0))), -1)
        near[begin, np.arange(len(begin)) - np.repeat(np.cumsum(degree) - degree, degree)] = end
        weight, first = f["n"].to_numpy()[inside], f["nearest"].to_numpy()[inside]
        targets, asked = np.stack(f["searched"].to_numpy()), int(f["cluster"].iloc[0])
        links, root = np.zeros(len(f), dtype=np.int64), np.arange(len(f))
        for at in range(0, len(f), 256):
            q, p = range_search(everyone[inside], near, everyone[at:at + 256], least)
            q, other = q + at, q + at != inside[p]
            q, p = q[other], p[other]
            unite(root, q, inside[p])
            # A pair that meets in two clusters counts in the one nearest to the point found.
            once = (first[p] == asked) | ~(targets[q] == first[p][:, None]).any(1)
            links += np.bincount(q[once], weights=weight[p[once]], minlength=len(f)).astype(np.int64)
        linked = np.bincount(root, minlength=len(f))[root] > 1
        return pd.DataFrame({"id": ids, "links": links, "leader": pd.array(np.where(linked, ids[root], 0), dtype="Int64").copy()}).assign(
            leader=lambda x: x["leader"].where(linked))

    return routed.join(united, "id").groupBy("cluster", "part").applyInPandas(search, "id long, links long, leader long")


def audit_recall(points: DataFrame, found: DataFrame, least: float, audited: int = AUDITED) -> float:
    """Share of the links of a sample of points that ``found`` has, against a comparison with all points; 1 if there are none."""
    total = points.count()
    sample = (points.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, audited / max(1, total))))
              .select("id", "vector").toPandas())
    if not len(sample):
        return 1.0

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            links = 0
            for size, same in f.groupby(f["vector"].map(len)):
                asked = sample[sample["vector"].map(len) == size]
                if len(asked):
                    near = _unit(asked["vector"]) @ _unit(same["vector"]).T >= least
                    near &= asked["id"].to_numpy()[:, None] != same["id"].to_numpy()
                    links += int((near * same["n"].to_numpy()).sum())
            yield pd.DataFrame({"links": [links]})

    true = points.mapInPandas(compare, "links long").agg(F.sum("links")).first()[0] or 0
    ids = points.sparkSession.createDataFrame(sample[["id"]])
    got = found.join(F.broadcast(ids), "id").agg(F.sum("links")).first()[0] or 0
    return min(1.0, got / true) if true else 1.0
