"""Packing of documents into training sequences along a space-filling curve.

Every document's hashed token vector is projected to three dimensions; its place on a Hilbert curve
through that space orders the corpus, so that neighbours in a sequence are alike.  The documents'
ids then form one stream in that order, cut every ``length`` ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.common import stored, texts
from markbook.llm.tokens import encode, rank_file

END = 0            # id written after every document
DIMENSIONS, BITS = 3, 10
CELL_BITS = 12     # leading bits of the curve position that make a cell
ROWS_PER_CELL = 20_000
_PROJECT = np.random.default_rng(41).normal(size=(4096, DIMENSIONS))


def project(ids: np.ndarray) -> np.ndarray:
    """Grid coordinates of a document's hashed, length-normalised token vector."""
    counts = np.sqrt(np.bincount(ids & 4095, minlength=4096))
    point = counts @ _PROJECT / max(1e-9, np.sqrt((counts**2).sum()))
    return ((1 + np.tanh(point)) / 2 * (2**BITS - 1)).astype(np.int64)


def hilbert_position(points: np.ndarray) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates (BITS bits each).

    From the coarsest bit down, each coordinate's bit tells how the finer part of the curve is
    turned: mirrored in the first coordinate, or with two coordinates exchanged.
    """
    x = points.T.copy()
    for bit in (1 << b for b in range(BITS - 1, 0, -1)):
        for i in range(len(x)):
            mirrored = (x[i] & bit) > 0
            exchanged = np.where(mirrored, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(mirrored, bit - 1, exchanged)
            x[i] ^= exchanged
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(BITS - 1, 0, -1)):
        turn ^= np.where((x[-1] & bit) > 0, bit - 1, 0)
    x ^= turn
    position = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for axis in x:
            position = position << 1 | (axis >> b) & 1
    return position


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, a row number that never changes, the ids (16 bits each) and the curve position."""
    @F.pandas_udf("ids binary, n long, position long")
    def tokenize(text: pd.Series) -> pd.DataFrame:
        ids = [np.append(encode(t, path), np.uint32(END)) for t in text]
        points = np.array([project(i) for i in ids], np.int64).reshape(-1, DIMENSIONS)
        return pd.DataFrame({"ids": [i.astype("<u2").tobytes() for i in ids], "n": [len(i) for i in ids],
                             "position": hilbert_position(points)})

    return stored(texts(docs).select("doc_id", tokenize("text").alias("t")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "t.*"), "tokens")


def pack_documents(docs: DataFrame, length: int = 1024, path: str | None = None) -> DataFrame:
    """Cut the corpus into sequences of ``length`` ids; only the last one is shorter.

    Returns a row for each piece of a document: doc_id, start (ids of the document before it),
    length, ids (little-endian, 32 bits each), doc_tokens, sequence_id and offset (the piece's
    place in the sequence).  A document is its ids and a closing END.  Null and empty texts consist
    of END alone; repeated rows and rows without an id are packed like any other; an empty table
    gives an empty result.
    """
    tokens = tokenized(docs, path or rank_file())
    order = tokens.select("row", "n", "position", F.shiftright("position", DIMENSIONS * BITS - CELL_BITS).alias("cell"))
    # A cell that holds masses of documents, such as copies, is dealt out to several parts.
    parts = order.groupBy("cell").agg(F.ceil(F.count("*") / ROWS_PER_CELL).alias("parts"))
    order = order.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    sums = order.groupBy("cell", "part").agg(F.sum("n").alias("total"))
    before = sums.select("cell", "part", (F.sum("total").over(Window.orderBy("cell", "part")) - F.col("total")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("cell", "part").orderBy("position", "row")
                             .rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    begins = (order.withColumn("within", within).join(F.broadcast(before), ["cell", "part"])
              .select("row", (F.col("before") + F.col("within")).alias("begin")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, data, begin in zip(rows["doc_id"], rows["ids"], rows["begin"], strict=True):
                ids = np.frombuffer(data, "<u2").astype("<u4")
                edges = [0, *range(length - begin % length, len(ids), length), len(ids)]
                out += [(doc_id, a, b - a, ids[a:b].tobytes(), len(ids), (begin + a) // length, (begin + a) % length)
                        for a, b in zip(edges, edges[1:])]
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                               ).astype({"doc_id": "Int64"})

    return tokens.select("doc_id", "row", "ids").join(begins, "row").select("doc_id", "ids", "begin").mapInPandas(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
