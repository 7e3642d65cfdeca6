"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded; gated attention, learned from document
labels alone, decides how much each passage counts; the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm import passages
from markbook.llm.common import labelled_sample

TRAINING_ROWS = 4_000  # labelled documents learned from, at most
#: Passages learned from in one document, at most; spread evenly over longer ones.  With as many
#: documents as there may be, the training matrix takes 40 MB.
DOCUMENT_PASSAGES = 40_000_000 // (4 * passages.WIDTH * TRAINING_ROWS)
HIDDEN, GATES, STEPS, RATE = 16, 8, 150, 0.05


@dataclass
class AttentionModel:
    """Weights of the encoder, the two halves of the gate, the attention and the classifier."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``x`` has a row for each passage; a document's rows begin at each of ``starts``."""
        encode, tanh_gate, sigmoid_gate, attention, classify = self.weights
        x = np.column_stack([(x - self.center) / self.scale, np.ones(len(x))])
        h = np.tanh(x @ encode)
        t, s = np.tanh(h @ tanh_gate), 1 / (1 + np.exp(-(h @ sigmoid_gate)))
        e = np.exp(np.clip((t * s) @ attention, -30, 30))
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        a = e / np.add.reduceat(e, starts)[of]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ classify[:-1] + classify[-1], -30, 30)))
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "of": of, "z": z, "score": score}

    def gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, with both labels weighing the same in total."""
        _, tanh_gate, sigmoid_gate, attention, classify = self.weights
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        d = (f["score"] - labels) * np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        dz = d[:, None] * classify[:-1]
        da = (dz[f["of"]] * f["h"]).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[f["of"]])
        dt = de[:, None] * attention * f["s"] * (1 - f["t"] ** 2)
        ds = de[:, None] * attention * f["t"] * f["s"] * (1 - f["s"])
        dh = f["a"][:, None] * dz[f["of"]] + dt @ tanh_gate.T + ds @ sigmoid_gate.T
        return [f["x"].T @ (dh * (1 - f["h"] ** 2)), f["h"].T @ dt, f["h"].T @ ds,
                (f["t"] * f["s"]).T @ de, np.append(f["z"].T @ d, d.sum())]


def fit(bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
    """Learn from one passage matrix and one 0/1 label for each document."""
    rng = np.random.default_rng(7)
    shapes = [(passages.WIDTH + 1, HIDDEN), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN + 1,)]
    weights = [rng.normal(0, 1 / np.sqrt(s[0]), s) for s in shapes]
    if not bags:
        weights[4][:] = 0
        return AttentionModel(np.zeros(passages.WIDTH), np.ones(passages.WIDTH), weights)
    x = np.concatenate(bags).astype(float)
    starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
    model = AttentionModel(x.mean(0), x.std(0) + 1e-2, weights)
    first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, STEPS + 1):
        grads = model.gradients(model.forward(x, starts), starts, labels)
        for w, g, m, v in zip(model.weights, grads, first, second, strict=True):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g**2 - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AttentionModel:
    """Fit on at most TRAINING_ROWS labelled documents that aren't held out, and on at most
    DOCUMENT_PASSAGES of each."""
    def spread(bag: np.ndarray) -> np.ndarray:
        return bag[np.linspace(0, len(bag) - 1, min(len(bag), DOCUMENT_PASSAGES)).astype(int)]

    @F.pandas_udf("binary")
    def encoded(text: pd.Series) -> pd.Series:
        return text.map(lambda t: spread(passages.features(t)).tobytes())

    sample = labelled_sample(docs, labels, label, TRAINING_ROWS).select("doc_id", "label", encoded("text").alias("x"))
    rows = sorted(sample.collect(), key=lambda r: r.doc_id)
    bags = [np.frombuffer(r.x, np.float32).reshape(-1, passages.WIDTH) for r in rows]
    return fit(bags, np.array([r.label for r in rows]))


def scorer(model: AttentionModel) -> Callable[[Column], Column]:
    """The model as a function of a text column; null counts as empty."""
    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        out = []
        for first in range(0, len(text), 256):
            bags = [passages.features(t) for t in text.iloc[first:first + 256]]
            starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
            out.append(model.forward(np.concatenate(bags), starts)["score"])
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return lambda text: scored(F.coalesce(text, F.lit("")))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every whole text.

    Null and empty texts are scored as a document with one empty passage; repeated rows get equal
    scores; an empty table gives an empty result.
    """
    return docs.select("doc_id", scorer(model)(F.col("text")).alias("score"))
