"""Alignment of two tokenizers' tokens over the same text, by the byte offsets where both end a token.

A stretch of text gives a :class:`Fragment`: tokens before the first shared end,
closed groups, and tokens after the last shared end. Fragments of neighbouring
stretches compose, in any grouping, to that of the whole, so a very long
document is tokenized in pieces by many tasks and put together in a tree.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklake.functions.sizing import MAX_BROADCAST_BYTES, frame_bytes, spread_lookup
from decklake.llm.pretokens import PieceMemory, load_tokenizer, pieces_with_space
from decklake.session import checkpoint_dir

# A longer text is cut into chunks of about so many characters.
CHUNK_CHARS = 100_000
# Fragments that one task composes at each level of the tree.
FAN_IN = 8

FRAGMENT_COLUMNS = "row long, chunk long, whole boolean, a binary, b binary, a_cells binary, b_cells binary"
SUMMARY_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
NO_TOKENS = (0, 0, 0, 0, "", [], [])


class Fragment(NamedTuple):
    """Token ids of both tokenizers, and how many of each lie in every cell.

    Shared ends divide the cells. The first cell is open to the left and the
    last one to the right; all between are closed groups. A stretch without a
    shared end has one cell, open on both sides.
    """

    a: np.ndarray
    b: np.ndarray
    a_cells: np.ndarray
    b_cells: np.ndarray

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both stretches: the open ends that meet become one cell."""
        def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.concatenate([left[:-1], left[-1:] + right[:1], right[1:]])

        return Fragment(np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]),
                        join(self.a_cells, other.a_cells), join(self.b_cells, other.b_cells))


def make_fragment(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of a stretch from the tokens that end in it and the byte offsets of these ends."""
    size = max(a_ends.max(initial=0), b_ends.max(initial=0)) + 1

    def cells(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        shared = np.flatnonzero(_marked(other, size)[own])
        return np.diff(shared + 1, prepend=0, append=len(own)).astype("<u4")

    return Fragment(a, b, cells(a_ends, b_ends), cells(b_ends, a_ends))


def _marked(places: np.ndarray, size: int) -> np.ndarray:
    """Marks at the given places of a text; for texts of any length this beats sorting or searching them."""
    marks = np.zeros(size, dtype=bool)
    marks[places] = True
    return marks


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each comes; for the few of one document this beats np.unique."""
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.diff(starts, append=len(values))


class TokenPair:
    """Both tokenizers in one worker, and the bytes of every id."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.first = PieceMemory(a_path, specials_as_text=True)
        self.second = SentencePieceProcessor(model_file=b_path)
        shown = {ord(c): b for b, c in self.first.table.items()}
        letters = load_tokenizer(a_path, True).get_vocab()
        names = dict(zip(letters.values(), letters))
        self.a_bytes = [names.get(n, "").translate(shown).encode("latin-1", "ignore") for n in range(max(names) + 1)]
        pieces = [self.second.id_to_piece(n) for n in range(self.second.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), dtype=np.int64) for t in (self.a_bytes, self.b_bytes))
        numbers = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.comma, self.bar, self.semicolon = (np.array([f"{n}{mark}" for n in numbers], dtype="S") for mark in ",|;")

    def fragment(self, text: str) -> Fragment | None:
        """The fragment of a text that begins with a space; None if either tokenizer's bytes differ from it."""
        encoded = text.encode()
        a = np.frombuffer(b"".join(map(self.first.__getitem__, pieces_with_space(text))), dtype="<u4")
        b = self.second.encode(text[1:])
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != encoded or b"".join(map(self.b_bytes.__getitem__, b)) != encoded:
            return None
        b = np.array(b, dtype="<u4")
        return make_fragment(a, b, np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))

    def summary(self, whole: Fragment | None) -> tuple:
        """What is reported of a document, in the order of ``SUMMARY_COLUMNS``.

        Between two neighbouring ends lies one pair of overlapping tokens, so
        the ends list all links.
        """
        if whole is None or not len(whole.a):
            return NO_TOKENS
        a, b = whole.a, whole.b
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        in_a, in_b = _marked(a_ends, a_ends[-1] + 1), _marked(b_ends, a_ends[-1] + 1)
        ends = np.flatnonzero(in_a | in_b)
        # The token that reaches an end comes after all those that ended before.
        links = (a[(np.cumsum(in_a) - in_a)[ends]].astype(np.int64) << 32) | b[(np.cumsum(in_b) - in_b)[ends]]
        pairs, times = _distinct(links)
        # The last cell is empty, as both tokenizers end with the text.
        a_upto, b_upto = np.cumsum(whole.a_cells[:-1], dtype=np.int64), np.cumsum(whole.b_cells[:-1], dtype=np.int64)
        written = np.empty(len(a) + len(b), dtype=self.comma.dtype)
        a_names, b_names = self.comma[a], self.comma[b]
        a_names[a_upto - 1], b_names[b_upto - 1] = self.bar[a[a_upto - 1]], self.semicolon[b[b_upto - 1]]
        written[np.arange(len(a)) + np.repeat(b_upto - whole.b_cells[:-1], whole.a_cells[:-1])] = a_names
        written[np.arange(len(b)) + np.repeat(a_upto, whole.b_cells[:-1])] = b_names
        # Shorter numbers are padded with zero bytes.
        digest = hashlib.sha256(written.tobytes().translate(None, b"\0")[:-1]).hexdigest()
        return len(a), len(b), len(a_upto), len(ends), digest, pairs, times


# Before a single space that a word follows: neither tokenizer has a token that reaches across such a place.
_SAFE_CUT = re.compile(r"(?<! ) (?=\S)")


def chunks_of(text: str, size: int) -> Iterator[str]:
    """Cut a text that begins with a space into stretches of about ``size`` characters that do so too."""
    start = 0
    while start < len(text):
        cut = _SAFE_CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


_loaded: dict[tuple[str, str], TokenPair] = {}


def _worker(paths: tuple[str, str]) -> TokenPair:
    if paths not in _loaded:
        _loaded[paths] = TokenPair(*paths)
    return _loaded[paths]


def align_short(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Summaries of texts that one task takes whole: ``doc_id`` and ``SUMMARY_COLUMNS``."""
    def align(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            pair = _worker(paths)
            rows = [pair.summary(pair.fragment(" " + t) if t else None) for t in f["text"]]
            yield pd.DataFrame(rows, columns=_names(SUMMARY_COLUMNS)).assign(doc_id=f["doc_id"])

    return docs.select("doc_id", "text").mapInPandas(align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SUMMARY_COLUMNS}")


def align_long(docs: DataFrame, paths: tuple[str, str], chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The same for very long texts: chunks become fragments in many tasks, and a tree of tasks composes them."""
    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for row, text in zip(f["row"], f["text"]):
                for n, chunk in enumerate(chunks_of(" " + text, chunk_chars)):
                    yield pd.DataFrame({"row": [row], "chunk": [n], "text": [chunk]})

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for row, n, text in zip(f["row"], f["chunk"], f["text"]):
                yield _pack(row, n, _worker(paths).fragment(text))

    def compose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        whole = reduce(Fragment.__add__, map(_unpack, group.itertuples())) if group["whole"].all() else None
        return _pack(group["row"].iloc[0], group["chunk"].iloc[0] // FAN_IN, whole)

    def finish(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = [_worker(paths).summary(_unpack(r) if r.whole else None) for r in f.itertuples()]
            yield pd.DataFrame(rows, columns=_names(SUMMARY_COLUMNS)).assign(row=f["row"])

    checkpoint_dir(docs.sparkSession)
    kept = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    chunks = kept.select("row", "text").mapInPandas(cut, "row long, chunk long, text string").checkpoint()
    last = chunks.agg(F.max("chunk")).first()[0] or 0
    fragments = chunks.repartition("row", "chunk").mapInPandas(encode, FRAGMENT_COLUMNS)
    while last > 0:
        fragments = fragments.groupBy("row", F.floor(F.col("chunk") / FAN_IN)).applyInPandas(compose, FRAGMENT_COLUMNS)
        last //= FAN_IN
    summaries = fragments.mapInPandas(finish, f"{SUMMARY_COLUMNS}, row long")
    return kept.select("doc_id", "row").join(summaries, "row").select("doc_id", *_names(SUMMARY_COLUMNS))


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _pack(row: int, chunk: int, fragment: Fragment | None) -> pd.DataFrame:
    cells = [part.astype("<u4").tobytes() for part in fragment] if fragment else [b""] * 4
    return pd.DataFrame([(row, chunk, fragment is not None, *cells)], columns=_names(FRAGMENT_COLUMNS))


def _unpack(packed) -> Fragment:
    return Fragment(*[np.frombuffer(part, dtype="<u4") for part in (packed.a, packed.b, packed.a_cells, packed.b_cells)])


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, chunk_chars: int = CHUNK_CHARS,
                     max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Compare how two tokenizers cut every text, and how usual each pair of overlapping tokens is in the corpus.

    ``a_path`` is a byte-level tokenizer of the tokenizers library, which gets a
    space before the text; ``b_path`` a sentencepiece model, which adds it.
    Both files must be readable on every executor. Strings of special tokens
    are ordinary text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, the tokens
    of each; ``n_groups``, the groups between offsets where both end a token;
    ``n_links``, the pairs of overlapping tokens; ``n_best``, the links whose pair
    is in more documents than, or as many as, any other of the same first token;
    ``count_sum``, the documents that hold each link's pair, added up; and
    ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    A text that is null, empty, or not given back byte for byte by both
    tokenizers has zeros and an empty digest.
    """
    spark = docs.sparkSession
    paths = (a_path, b_path)
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    path = f"{checkpoint_dir(spark)}/alignment-{uuid.uuid4().hex}"
    aligned = align_short(docs.where(~is_long), paths).unionByName(align_long(docs.where(is_long), paths, chunk_chars))
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    summaries = spark.read.parquet(path)
    # A document lists each of its pairs once, so the rows of a pair are the documents that hold it.
    counts = summaries.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = F.shiftright("pair", 32)
    # One row per token id of the first vocabulary.
    most = counts.groupBy(first.alias("token")).agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(most), first == F.col("token")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    links = summaries.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    if frame_bytes(counts) <= max_bytes:
        known = links.join(F.broadcast(counts), F.col("pairs") == F.col("pair"))
    else:
        # A pair that most documents hold is looked up by many tasks.
        known = spread_lookup(links.withColumnRenamed("pairs", "pair"), counts, "pair", "row")
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return summaries.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
