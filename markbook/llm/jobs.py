"""Corpus jobs of (spark, data_dir): each reads whole tables and applies one operation to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import collocations, decontamination, near_duplicates, packing, personal, quality, repeats, secrets, sharding, token_counts, toxicity, vectors
from markbook.llm.common import held_out, read_table, stored
from markbook.session import new_location


def size_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 80 % the same."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), 4, 80)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return (quality.score(docs, quality.train(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return (toxicity.toxicity(docs, labels)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with the counts of the three basic kinds."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    basic = ("assign", "access", "hex")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, basic),
                        F.sha2(secrets.listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), 1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents by source and language: loaded with estimates, then revised by exact counts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "estimate", F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4))
    exact = stored(token_counts.count_tokens(docs, "byte-bpe-50k").select(*token_counts.KEYS, "n_tokens", "estimate"), "token-counts")
    estimated = exact.withColumns({"n_tokens": F.col("estimate"), "version": F.lit("estimate")})
    state = new_location(spark, "corpus/token-totals")
    token_counts.commit(token_counts.signed(estimated, 1), state, "load")
    token_counts.commit(token_counts.signed(estimated, -1).union(token_counts.signed(exact, 1)), state, "recount")
    return token_counts.totals(spark, state)


def leaked_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold benchmark items, word for word or with a few edits."""
    return decontamination.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language's phrases of two or three words that belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), 10, 2000)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with the counts of the strict kinds."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"))
    strict = personal.KINDS[:personal.STRICT]
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, strict),
                        F.sha2(secrets.listed(F.filter("spans", lambda s: s["kind"].isin(*strict))), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))
