"""From raw documents to training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and works on all documents that its predecessor kept.
All but the last return the columns of documents; what a stage returns is written before the next
one reads it, so a failed stage can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import decontamination, near_duplicates, packing, quality, secrets
from markbook.llm.common import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality model, learned from the labels table, accepts."""
    score = quality.scorer(quality.train(docs, read_table(spark, data_dir, "labels")))
    return docs.where(score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near-duplicate documents."""
    kept = near_duplicates.near_duplicates(docs, 5, 80).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")


def drop_leaked_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaked = decontamination.benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep all documents, with a mark in place of every secret."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024, neighbours alike."""
    return packing.pack_documents(docs, 1024)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmark),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
