"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklake.llm.pretokens import memory_of, pieces_with_space

END_OF_TEXT = 0
# A block is closed once it holds this many ids.
BLOCK_IDS = 2_000_000
BLOCK_SCHEMA = ("part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
                "by_rank binary, control binary, data binary")

# Extra bytes of the four values that one control byte describes, two bits each, lowest first.
EXTRA_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3


def encode_block(ids: np.ndarray) -> dict[str, object]:
    """Code ids as ranks by frequency within the block.

    ``by_rank`` lists the distinct ids, most frequent first (ties by id).
    Each value takes one to four little-endian bytes in ``data``; ``control``
    holds the number of extra bytes, two bits a value.
    """
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    order = np.argsort(-counts[distinct], kind="stable")
    rank = np.zeros(len(counts), dtype="<u4")
    rank[distinct[order]] = np.arange(len(order))
    values = rank[ids]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    fours = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    fours[:len(values)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return {"n_ids": len(ids), "by_rank": distinct[order].astype("<u4").tobytes(),
            "control": control.tobytes(), "data": data.tobytes()}


def decode_block(n_ids: int, by_rank: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ids of one block as uint32, looked up by control byte and then by rank."""
    extra = EXTRA_BYTES[np.frombuffer(control, dtype=np.uint8)].ravel()[:n_ids]
    at = np.cumsum(extra + 1) - extra - 1
    stream = np.frombuffer(data + bytes(3), dtype=np.uint8)
    values = stream[at].astype(np.uint32)
    for k in range(1, int(extra.max(initial=0)) + 1):
        longer = extra >= k
        values[longer] |= stream[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(by_rank, dtype="<u4")[values]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_OF_TEXT) -> None:
    """Encode every text and write its ids to a new folder ``path`` in ascending doc_id order.

    A null text is empty; every document ends with ``end_id``. Rows without a
    doc_id come first, rows that share one follow each other. The files are
    Parquet, one row per block, so Spark's commit keeps them whole when tasks
    are lost, on any storage. An empty table writes a readable empty folder.

    One pass does it all: each block carries its own frequency ranks, which
    need no count over the corpus beforehand and follow the text's language.
    """
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, end = memory_of(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        context = TaskContext.get()
        number, doc_ids, coded, size = 0, [], [], 0

        def block() -> pd.DataFrame:
            made = encode_block(np.frombuffer(b"".join(coded), dtype="<u4"))
            return pd.DataFrame([{"part": context.partitionId() if context else 0, "block": number,
                                  "doc_ids": doc_ids, "lengths": [len(c) // 4 for c in coded], **made}])

        for f in frames:
            for doc_id, text in zip(f["doc_id"].astype("Int64"), f["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                coded.append(b"".join(map(pieces.__getitem__, pieces_with_space(text))) + end if text else end)
                size += len(coded[-1])
                if size >= 4 * BLOCK_IDS:
                    yield block()
                    number, doc_ids, coded, size = number + 1, [], [], 0
        if coded:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInPandas(blocks, BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of the document's ids as little-endian 32-bit integers. With
    ``with_ids`` a column ``ids`` holds the ids themselves.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file part, then the blocks inside each part: no task sees more than one of the two lists.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    inside = Window.partitionBy("part").orderBy("block")
    starts = (stored.select("part", "block", (F.sum("n_ids").over(inside) - F.col("n_ids")).alias("skip"))
              .join(parts, "part").select("part", "block", (F.col("before") + F.col("skip")).alias("start")))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for b in f.itertuples():
                ids = decode_block(b.n_ids, b.by_rank, b.control, b.data)
                ends = np.cumsum(b.lengths)
                begins = ends - b.lengths
                whole = memoryview(ids.astype("<u4").tobytes())
                out = {"part": b.part, "block": b.block, "doc_id": pd.array(b.doc_ids, dtype="Int64"),
                       "offset": begins, "n_tokens": b.lengths,
                       "ids_crc32": [zlib.crc32(whole[4 * s:4 * e]) for s, e in zip(begins, ends)]}
                if with_ids:
                    out["ids"] = [ids[s:e].astype("int64") for s, e in zip(begins, ends)]
                yield pd.DataFrame(out)

    schema = "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    decoded = stored.mapInPandas(documents, schema + ", ids array<long>" * with_ids)
    return (decoded.join(starts, ["part", "block"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * with_ids))
