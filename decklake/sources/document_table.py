"""A document table keyed by tournament id that takes upserts in batches.

A merge writes only the batch's documents that are new or newer than the
stored ones, into a new folder, then publishes a new manifest (the list of
folders) as the newest pointer; earlier folders stay as they are. Reading keeps the
newest ``written_at`` of each id. Readers always see one complete version,
before or after a merge, and re-applying a batch gives the same content.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklake import schemas
from decklake.functions.sizing import broadcast_if_small
from decklake.operators.documents import latest_documents
from decklake.sources.fsutil import current, publish, read_text, write_text


def _folders(spark: SparkSession, root: str) -> list[str]:
    name = current(spark, root)
    folders = [] if name is None else json.loads(read_text(spark, name))["folders"]
    # Manifests of tables merged by bucket name one folder per bucket.
    return list(folders.values()) if isinstance(folders, dict) else folders


def _stored(spark: SparkSession, folders: list[str]) -> DataFrame:
    """All written documents, replaced ones too."""
    return spark.read.schema(schemas.STORED_DOCUMENT).parquet(*folders)


def read_document_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table (empty if nothing was merged yet)."""
    folders = _folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schemas.STORED_DOCUMENT)
    return latest_documents(_stored(spark, folders))


def merge_documents(batch: DataFrame, root: str, buckets: int = 16) -> None:
    """Upsert a batch of documents: insert new ids, replace older versions.

    Only ids and times are compared with the stored ones, in ``buckets`` tasks
    by id; documents are written where they are read.
    """
    spark = batch.sparkSession
    folders = _folders(spark, root)
    incoming = latest_documents(batch, schemas.STORED_DOCUMENT.fieldNames()).select(*schemas.STORED_DOCUMENT.fieldNames())
    if folders:
        known = (_stored(spark, folders).select("id", F.col("written_at").alias("_known")).repartition(buckets, "id")
                 .groupBy("id").agg(F.max("_known").alias("_known")))
        stale = incoming.select("id", "written_at").join(known, "id").filter("_known >= written_at").select("id")
        incoming = incoming.join(broadcast_if_small(stale), "id", "left_anti")
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    incoming.write.parquet(version)
    name = f"{root.rstrip('/')}/manifests/{uuid.uuid4().hex}.json"
    write_text(spark, name, json.dumps({"folders": [*folders, version]}))
    publish(spark, root, name)
