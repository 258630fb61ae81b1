"""From raw documents to token-id files for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame that is written as Parquet and read again as the next one's
documents; ``folder`` holds the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklake.llm.decontamination import decontaminate
from decklake.llm.jobs import encode_and_read
from decklake.llm.mixing import mix_sources
from decklake.llm.packaging import ship_package
from decklake.llm.simhash import drop_near_duplicates
from decklake.llm.toxicity import learn_lexicon, score_toxicity
from decklake.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score stays below one half."""
    ship_package(spark)
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, lexicon).where(F.col("toxicity") < 0.5).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    ship_package(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources in proportion to their weights; a document may come twice."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token-id files and return what they hold of each document."""
    ship_package(spark)
    return encode_and_read(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    work = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
