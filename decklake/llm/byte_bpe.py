"""Byte-level BPE from a rank file: encoding and decoding as relational queries inside each task.

Spark spreads the texts. In every task, the words not met before become rows of
token positions in an in-process DuckDB connection. A recursive query joins
neighbouring tokens with the table of merges until no pair is left to merge;
an ordered aggregation turns ids back into bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Where a text is split before encoding: contractions, words, numbers, other marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rows that one query takes at most, and position rows that its steps may add up to. A longer word goes
# alone, and a query that reaches its steps is continued by the next, so neither changes a result.
QUERY_ROWS = 200_000
STEP_ROWS = 6_000_000
# Characters of text that are held as single words at a time.
SPLIT_CHARS = 1_000_000
# Words a worker gathers before it drops those not met since the last time it had gathered as many.
REMEMBERED = 350_000

# Merging ends for each word when no two neighbours are in the table of merges.
MERGE_WORDS = """
WITH RECURSIVE tokens AS (
    SELECT word, pos, token, 0 AS step FROM unmerged
    UNION ALL ({step}))
SELECT word, list(token ORDER BY pos) AS ids, any_value(step) AS step
FROM tokens SEMI JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

# Contracts every word's leftmost pair of least rank.
LEFTMOST_PAIR = """
WITH neighbours AS (
    SELECT word, pos, token, lead(pos) OVER w AS next_pos, lead(token) OVER w AS next_token
    FROM tokens WHERE step < $steps WINDOW w AS (PARTITION BY word ORDER BY pos)),
least AS (
    SELECT word, min((merged, pos, next_pos)) AS pair FROM neighbours JOIN merges ON first = token AND second = next_token GROUP BY word)
SELECT word, pos, CASE WHEN pos = pair[2] THEN pair[1] ELSE token END, step + 1 FROM tokens JOIN least USING (word) WHERE pos <> pair[3]
"""

# The same for long words, which would take a step for every token: contracts the pair of least rank wherever
# it comes without overlap. In a run of overlapping pairs (aaaa) that is each second one, from the left.
EQUAL_PAIRS = """
WITH neighbours AS (
    SELECT word, pos, token, lead(pos) OVER w AS next_pos, lead(token) OVER w AS next_token, row_number() OVER w AS place
    FROM tokens WHERE step < $steps WINDOW w AS (PARTITION BY word ORDER BY pos)),
pairs AS (SELECT word, pos, next_pos, place, merged FROM neighbours JOIN merges ON first = token AND second = next_token),
least AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run FROM pairs SEMI JOIN least USING (word, merged)),
contracted AS (SELECT * FROM runs QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0),
changes AS (SELECT word, pos, merged FROM contracted UNION ALL SELECT word, next_pos, NULL FROM contracted)
SELECT t.word, t.pos, CASE WHEN c.pos IS NULL THEN token ELSE c.merged END, step + 1
FROM tokens t SEMI JOIN least USING (word) LEFT JOIN changes c ON c.word = t.word AND c.pos = t.pos
WHERE c.pos IS NULL OR c.merged IS NOT NULL
"""
# Bytes of a word from which it counts as long.
LONG_WORD = 64

JOIN_BYTES = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes FROM coded JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also the ids, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """One worker's vocabulary, its tables in DuckDB, and the ids (uint32 bytes) of the words met last."""

    def __init__(self, path: str, pattern: str):
        import duckdb
        import regex

        self.ranks = read_ranks(path)
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1})
        # Bytes travel as the characters of the same numbers, as text can be joined in order.
        vocabulary = pd.DataFrame({"token": list(self.ranks.values()), "bytes": [t.decode("latin-1") for t in self.ranks]})
        merges = pd.DataFrame([(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                               for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks],
                              columns=["first", "second", "merged"])
        for name, rows in (("vocabulary", vocabulary), ("merges", merges)):
            self.db.register("given", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, merged step by step until no pair of tokens is in the vocabulary."""
        query = MERGE_WORDS.format(step=EQUAL_PAIRS if max(map(len, words)) >= LONG_WORD else LEFTMOST_PAIR)
        done: list[bytes] = [b""] * len(words)
        rows = {n: self.byte_ids[np.frombuffer(w, dtype=np.uint8)] for n, w in enumerate(words)}
        while rows:
            sizes = [len(r) for r in rows.values()]
            tokens = np.concatenate(list(rows.values()))
            self.db.register("unmerged", pd.DataFrame({
                "word": np.repeat(np.fromiter(rows, dtype=np.int32), sizes), "pos": np.arange(len(tokens), dtype=np.int32), "token": tokens}))
            steps = max(16, STEP_ROWS // len(tokens))
            found = self.db.execute(query, {"steps": steps}).fetchnumpy()
            rows = {}
            for word, ids, step in zip(found["word"].tolist(), found["ids"], found["step"].tolist()):
                if step == steps:
                    rows[word] = np.asarray(ids, dtype=np.int32)
                else:
                    done[word] = np.asarray(ids, dtype="<u4").tobytes()
        self.db.unregister("unmerged")
        return done

    def learn(self, words: set[str]) -> None:
        """Bring all ``words`` into ``known``."""
        if len(self.known) >= REMEMBERED:
            self.known, self.older = {}, self.known
        new, size = [], 0
        for word in words:
            if word in self.known:
                continue
            encoded = word.encode()
            if word in self.older:
                self.known[word] = self.older[word]
            elif encoded in self.ranks:
                self.known[word] = np.array([self.ranks[encoded]], dtype="<u4").tobytes()
            else:
                if new and size + len(encoded) > QUERY_ROWS:
                    self.known.update(zip([w for w, _ in new], self.merge_words([b for _, b in new])))
                    new, size = [], 0
                new.append((word, encoded))
                size += len(encoded)
        if new:
            self.known.update(zip([w for w, _ in new], self.merge_words([b for _, b in new])))

    def encode(self, texts: pd.Series) -> Iterator[bytes]:
        split, size = [], 0
        for text in texts:
            split.append(self.split(text) if text else [])
            size += len(text or "")
            if size >= SPLIT_CHARS:
                yield from self.join_ids(split)
                split, size = [], 0
        yield from self.join_ids(split)

    def join_ids(self, split: list[list[str]]) -> list[bytes]:
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, coded: list[bytes]) -> list[bytes]:
        """The bytes of each list of ids; long lists are cut into several queries."""
        out: list[list[str]] = [[] for _ in coded]
        tokens = np.frombuffer(b"".join(coded), dtype="<i4")
        texts = np.repeat(np.arange(len(coded), dtype=np.int32), [len(c) // 4 for c in coded])
        for start in range(0, len(tokens), QUERY_ROWS):
            part = slice(start, start + QUERY_ROWS)
            self.db.register("coded", pd.DataFrame({
                "text": texts[part], "pos": np.arange(len(tokens[part]), dtype=np.int32), "token": tokens[part]}))
            for text, joined in self.db.execute(JOIN_BYTES).fetchall():
                out[text].append(joined)
        return ["".join(parts).encode("latin-1") for parts in out]


_loaded: dict[tuple[str, str], ByteBpe] = {}


def _worker(path: str, pattern: str) -> ByteBpe:
    if (path, pattern) not in _loaded:
        _loaded[path, pattern] = ByteBpe(path, pattern)
    return _loaded[path, pattern]


def encode_text(text: Column | str, path: str, pattern: str = SPLIT) -> Column:
    """Token ids of a text as one BINARY of little-endian unsigned 32-bit integers.

    Each match of ``pattern`` is encoded alone; no string is special. A null or
    empty text gives an empty binary. ``path`` must be readable on every executor.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_worker(path, pattern).encode(texts)), dtype=object)

    # Declared so that a plan which uses the ids twice still encodes once.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column | str, path: str, pattern: str = SPLIT) -> Column:
    """The bytes that ids written by :func:`encode_text` stand for; null counts as no ids."""
    @F.pandas_udf("binary")
    def decode(coded: pd.Series) -> pd.Series:
        return pd.Series(_worker(path, pattern).decode([c or b"" for c in coded]), dtype=object)

    return decode(ids)


def encode_and_decode(text: Column | str, path: str, pattern: str = SPLIT) -> Column:
    """A struct of ``ids``, as :func:`encode_text` gives them, and ``bytes``, what they decode to.

    One worker does both, which takes half the memory of two columns.
    """
    @F.pandas_udf("ids binary, bytes binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        worker = _worker(path, pattern)
        ids = list(worker.encode(texts))
        return pd.DataFrame({"ids": ids, "bytes": worker.decode(ids)}, dtype=object)

    return both.asNondeterministic()(text)
