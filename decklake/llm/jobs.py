"""The operators applied to whole tables in a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklake.llm.alignment import align_tokenizers
from decklake.llm.byte_bpe import encode_and_decode
from decklake.llm.decontamination import contaminated
from decklake.llm.embedding_dedup import near_duplicate_vectors
from decklake.llm.language_id import identify_language, learn_profiles
from decklake.llm.mixing import draw_mix, plan_mix, word_count
from decklake.llm.packaging import ship_package
from decklake.llm.pseudonyms import pseudonymize
from decklake.llm.simhash import near_duplicates
from decklake.llm.token_counts import token_counts
from decklake.llm.token_files import read_token_files, write_token_files
from decklake.llm.toxicity import learn_lexicon, score_toxicity
from decklake.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix 1.5 times the corpus, sources weighing 5, 2, 1 in turn, and count the words it holds of each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    planned = plan_mix(docs)
    # Written as a mix is for use, so that the counts are those of the finished texts in their shards.
    path = f"{checkpoint_dir(spark)}/mix-{uuid.uuid4().hex}"
    draw_mix(planned, ["doc_id", "text"]).write.option("compression", "zstd").parquet(path)
    taken = (spark.read.parquet(path).groupBy(F.col("doc_id").alias("of")).agg(F.sum(word_count(F.col("text"))).alias("taken")))
    return (planned.join(taken, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                    F.col("mix_target").cast("double").alias("target"), F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned without the documents of one fold in five."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    lexicon = learn_lexicon(docs, _table(spark, folder, "labels").where(~held_out))
    return (score_toxicity(docs, lexicon)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the documents of one fold in four."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    found = identify_language(docs.select("doc_id", "text"), learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold of each document."""
    return encode_and_read(_table(spark, folder, "documents"))


def encode_and_read(docs: DataFrame) -> DataFrame:
    """Write token-id files to a new shared folder and read them back."""
    path = f"{checkpoint_dir(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(docs.sparkSession, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it is over 2048."""
    return token_counts(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced, under ``key``, else the one in PSEUDONYM_KEY, else a random one that nobody keeps."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids again, and return digests of both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = _table(spark, folder, "documents").select("doc_id", encode_and_decode("text", path).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.bytes", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, compared."""
    return align_tokenizers(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
