"""Token counts of whole documents without materialising token ids."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklake.llm.pretokens import memory_of, pieces_without_space

CONTEXT_TOKENS = 2048


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of every text, for tokenizers that drop white space.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null text
    counts as empty: 0 bytes, 0 tokens. ``tokenizer_path`` must be readable on
    every executor.

    Each batch of documents is reduced to frequencies of distinct pre-tokens
    per document. Every distinct pre-token is tokenized once per worker, its
    number of pieces is joined to the frequencies, and the products are
    summed, so no id list of a document ever exists. The join stays inside the
    task: frequencies are larger than the texts they come from, and shuffling
    them would cost several times the input.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        pieces = memory_of(tokenizer_path, counts=True)
        frequencies = (Counter(pieces_without_space(t)) if t else {} for t in texts)
        out = [sum(pieces[p] * n for p, n in f.items()) for f in frequencies]
        return pd.Series(out, dtype="int64")

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
