"""From raw documents to packed training windows, stage by stage.

1. Documents that the quality classifier rejects go.
2. Of each group of near copies one document stays.
3. Secrets in the texts are replaced by a placeholder.
4. What is left is tokenized and packed into training windows.

Every stage reads what the stage before it stored, so a lost executor costs no more
than the tasks it ran, and each stage can be looked at on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.llm.batches import table
from catalog_engine.llm.packing import pack_documents
from catalog_engine.llm.quality import keep_good
from catalog_engine.llm.secret_scan import redact_secrets
from catalog_engine.llm.simhash import keep_first
from catalog_engine.session import work_dir


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints of three-word shingles differ in at most three bits."""
    return keep_first(docs, shingle_words=3, radius=3)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the secrets in their texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenized documents in training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_bad),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the stored documents; what each one gives is stored in the working folder."""
    folder = f"{work_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
