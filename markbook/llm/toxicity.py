"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned: word beginnings that labelled toxic documents use far more often than
others.  The trees see how dense those are, how often they stand near a second-person word, and
the rates of capitals, punctuation and characters swapped for letters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import labelled_sample, stored, texts
from markbook.llm.passages import KIND, N_KINDS

TRAINING_ROWS = 12_000  # labelled documents learned from, at most
STEMS = (4, 5, 6, 8)    # lengths in bytes of the word beginnings looked up
LEXICON_ENTRIES = 20_000
EVIDENCE = 8.0
NEAR = 6                # words between a lexicon word and a second-person word
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "te",
                 "ton", "ta", "vous", "votre", "vos", "ti", "tus", "usted", "ustedes", "vosotros"]
#: Characters often written for letters, and those letters.
SWAPPED = bytes.maketrans(b"013457@$!", b"oleastasi")


def _packed(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes from every start as one integer; bytes past the length are zero."""
    wide = np.frombuffer(buffer + b"\0" * 8, np.uint8)
    out = np.zeros(len(starts), np.uint64)
    for i in range(8):
        out |= np.where(i < lengths, wide[starts + i], 0).astype(np.uint64) << np.uint64(8 * i)
    return out


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed word beginnings, the words' lengths, and which words had swapped characters."""
    plain = text.lower().encode("utf-8", "surrogatepass")
    data = plain.translate(SWAPPED)
    raw = np.frombuffer(data, np.uint8)
    letter = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    edge = np.diff(np.concatenate(([0], letter.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    swapped = np.concatenate(([0], np.cumsum(raw != np.frombuffer(plain, np.uint8))))
    changed = swapped[ends] - swapped[starts]
    lengths = ends - starts
    return _packed(data, starts, lengths), lengths, (changed > 0) & (changed < lengths)


def _stems(first: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """For each length of STEMS the words' beginnings; 0 where the word is shorter."""
    out = []
    for n in STEMS:
        mask = np.uint64(2 ** (8 * n) - 1)
        out.append(np.where(lengths >= n, (first & mask) * np.uint64(8) + np.uint64(n % 8), 0))
    return out


_SECOND = _packed(b"".join(w.encode().ljust(8, b"\0") for w in SECOND_PERSON),
                  np.arange(0, 8 * len(SECOND_PERSON), 8), np.full(len(SECOND_PERSON), 8))


def features(text: str, lexicon: np.ndarray) -> list[float]:
    """Dense features of a whole text; all zero for a text without words."""
    first, lengths, swapped = _words(text)
    n = len(first)
    if not n:
        return [0.0] * 10
    hits = np.zeros(n, bool)
    for stems in _stems(first, lengths):
        hits |= np.isin(stems, lexicon)
    where, second = np.flatnonzero(hits), np.flatnonzero(np.isin(first, _SECOND))
    near = 0
    if len(where) and len(second):
        at = np.searchsorted(second, where)
        gap = np.minimum(np.abs(second[np.minimum(at, len(second) - 1)] - where),
                         np.abs(second[np.maximum(at - 1, 0)] - where))
        near = int((gap <= NEAR).sum())
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(KIND[raw], minlength=N_KINDS) / len(raw)
    return [float(x) for x in (
        len(where), len(where) / n, len(np.unique(first[hits])), near, near / n, kinds[1],
        kinds[7] + kinds[8], kinds[10], (swapped & hits).sum(), swapped.sum() / n)]


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Word beginnings that are far too frequent among toxic documents to be there by chance.

    With n documents that have a beginning, t of them toxic, the evidence is n times the divergence
    of t / n from the share of toxic documents; EVIDENCE is in natural-log units.
    """
    @F.pandas_udf("array<long>")
    def stems(text: pd.Series) -> pd.Series:
        return text.map(lambda t: np.unique(np.concatenate(_stems(*_words(t)[:2]))).view(np.int64).tolist())

    totals = sample.agg(F.sum("label"), F.count("*")).first()
    share = (totals[0] or 0.0) / max(1, totals[1])
    own = F.col("toxic") / F.col("n")
    clean = F.greatest(1 - own, F.lit(1e-12))
    evidence = F.col("n") * (own * F.log(own / F.lit(share)) + clean * F.log(clean / F.lit(1 - share)))
    found = (sample.select("label", F.explode(stems("text")).alias("stem")).where("stem <> 0")
             .groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
             .where(own >= 0.6).where(evidence >= EVIDENCE)
             .orderBy(F.desc("toxic"), "stem").limit(LEXICON_ENTRIES).collect())
    return np.sort(np.array([r.stem for r in found], np.int64).view(np.uint64))


def toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every whole text.

    Learns from at most TRAINING_ROWS labelled documents, none of them held out: all of them give
    the lexicon, half of them the trees, the other half the calibration.  Null and empty texts are scored
    as texts without any sign of toxicity.  Where the labelled rows don't hold both labels in both
    halves, every document gets their mean label, or 0 without any labelled row.
    """
    sample = stored(labelled_sample(docs, labels, label, TRAINING_ROWS)
                    .withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))), "toxicity-sample")
    counts = sample.groupBy("half", "label").count().collect()
    if len(counts) < 4:
        total = sum(r["count"] for r in counts)
        mean = sum(r["count"] * r["label"] for r in counts) / total if total else 0.0
        return texts(docs).select("doc_id", F.lit(mean).alias("score"))
    lexicon = learn_lexicon(sample)

    @F.pandas_udf("array<double>")
    def dense(text: pd.Series) -> pd.Series:
        return text.map(lambda t: features(t, lexicon))

    vector = array_to_vector(dense("text")).alias("features")
    known = stored(sample.select("half", "label", dense("text").alias("x")), "toxicity-features").coalesce(4)
    known = known.select("half", "label", array_to_vector("x").alias("features")).cache()
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("half = 0"))
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="score").fit(
        trees.transform(known.where("half = 1")).select("label", raw))
    known.unpersist()
    scored = trees.transform(texts(docs).select("doc_id", vector)).select("doc_id", raw)
    return calibration.transform(scored).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
