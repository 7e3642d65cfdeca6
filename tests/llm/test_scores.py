"""Models learned from small made-up corpora must tell held-out documents apart."""

import random

import pytest
from pyspark.sql import functions as F

from markbook.llm import quality, toxicity
from markbook.llm.common import held_out

from tests.llm.helpers import documents

rng = random.Random(11)
PLAIN = ["river", "stone", "winter", "window", "garden", "silver", "letter", "market", "simple", "morning"]


def prose(n):
    return " ".join(rng.choice(PLAIN) + rng.choice(["", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up insults and made-up junk; the last rows are odd ones without labels.
    texts, marks = [], []
    for i in range(240):
        text, bad, toxic = prose(rng.randrange(20, 400)), i % 4 == 0, i % 3 == 0
        if toxic:
            text += " you grobnik " + prose(9) + " such a flumpet"
        if bad:
            text += " ".join(["BUY", "!!!", "$$$"] * 150)
        texts.append(text)
        marks.append((i, int(not bad), int(toxic)))
    docs = documents(spark, [*texts, None, "", "a" * 200_000, prose(40_000)], score=0.5, label=3)
    labels = spark.createDataFrame([*marks, *marks[:9], (None, 1, 1), (241, None, None)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def accuracy(scores, labels, label):
    rows = scores.join(labels.distinct().select("doc_id", label), "doc_id").where(held_out()).where(F.col(label).isNotNull())
    rows = rows.collect()
    assert len(rows) > 50
    return sum((r.score >= 0.5) == bool(r[label]) for r in rows) / len(rows)


def test_quality(spark, corpus):
    docs, labels = corpus
    scores = quality.score(docs, quality.train(docs, labels))
    assert scores.count() == docs.count()
    assert scores.where("score IS NULL OR isnan(score) OR score NOT BETWEEN 0 AND 1").isEmpty()
    assert accuracy(scores, labels, "quality") > 0.9


def test_toxicity(spark, corpus):
    docs, labels = corpus
    scores = toxicity.toxicity(docs, labels)
    assert scores.count() == docs.count()
    assert scores.where("score IS NULL OR isnan(score) OR score NOT BETWEEN 0 AND 1").isEmpty()
    assert accuracy(scores, labels, "toxic") > 0.9


def test_without_labels(spark, corpus):
    docs, labels = corpus
    none = labels.where("false")
    assert toxicity.toxicity(docs, none).count() == docs.count()
    assert quality.score(docs.where("false"), quality.train(docs, none)).count() == 0
