"""Helpers shared by the corpus operations: written intermediates, split rule, document columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import new_location


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Cuts the lineage so that a lost executor costs one read, not a recomputation, and makes every
    later reader see the same rows.
    """
    path = new_location(df.sparkSession, f"corpus/{kind}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only the id and the text (null text: empty), so that other columns can't clash."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The third of the ids whose labels are kept for measuring and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with their 0/1 ``label``, none of them held out.

    The choice follows a hash of the id, so it is the same in every run and independent of the
    order and the content of the rows.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return texts(docs).join(chosen, "doc_id")
