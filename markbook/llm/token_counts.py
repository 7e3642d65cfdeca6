"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of inserted, deleted or recounted documents is reduced to a few signed sums and appended.
Totals are the sums over all batches.  Nothing is ever rewritten: committing a batch again, after a
failure or by mistake, adds a further attempt, and of each batch only one complete attempt counts.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from markbook.llm.tokens import encode, rank_file

KEYS = ["source", "lang", "version"]
STATE = "batch string, attempt string, source string, lang string, version string, documents long, tokens long, rows long"


def count_tokens(docs: DataFrame, version: str, path: str | None = None) -> DataFrame:
    """Add n_tokens and the tokenizer's ``version``; null texts have no tokens."""
    path = path or rank_file()

    @F.pandas_udf("long")
    def count(text: pd.Series) -> pd.Series:
        return text.map(lambda t: len(encode(t, path)))

    return docs.withColumns({"n_tokens": count(F.coalesce("text", F.lit(""))), "version": F.lit(version)})


def signed(counted: DataFrame, sign: int) -> DataFrame:
    """Changes that add (1) or take back (-1) counted documents; a revision is both."""
    return counted.select(*KEYS, F.lit(sign).alias("documents"), (sign * F.col("n_tokens")).alias("tokens"))


def commit(changes: DataFrame, state_dir: str, batch: str) -> None:
    """Append a batch of signed changes to the state; repeating a batch changes no total."""
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums = sums.coalesce(1).cache()
    (sums.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), "*",
                 F.lit(sums.count()).cast("long").alias("rows"))
     .write.mode("append").parquet(state_dir))
    sums.unpersist()


def totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """source, lang, version, documents and tokens over all batches committed so far.

    Null sources and languages form groups of their own; groups whose documents are all gone are
    left out; without any batch the result is empty.
    """
    try:
        state = spark.read.schema(STATE).parquet(state_dir)
    except AnalysisException:
        state = spark.createDataFrame([], STATE)
    whole = state.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("rows").alias("rows")).where("n = rows")
    one = whole.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (state.join(one, ["batch", "attempt"]).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0"))
