"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``least`` bytes picks an anchor, the place inside it whose short string hashes
lowest, so equal windows pick equal anchors.  Only the strings around anchors that recur are
compared: sorted from the anchor on, they form a sparse suffix array; a stack scan over its common
prefixes gives the interval tree, and in every interval the texts before the anchor are scanned the
same way.  A group whose members also differ in what follows is a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored, texts
from markbook.llm.wordhash import span_hashes

GRAM = 64               # bytes of an anchor's own string
CHUNK = 60_000          # bytes of a text looked at at once
MOST_CONTEXTS = 8_000   # distinct strings around one anchor that one task sorts, about 6 MB
SPANS = "doc_id long, first long, last long"


def anchors(data: bytes, least: int) -> list[tuple[int, int, int, int, int]]:
    """(anchor, first window, last window, hash of the anchor's string, hash of all those windows)."""
    out = []
    for base in range(0, len(data) - least + 1, CHUNK):
        part = data[base:base + CHUNK + least - 1]
        at = np.arange(len(part) - GRAM + 1)
        grams = span_hashes(part, at, at + GRAM)
        # The place in the low bits makes the leftmost of equal strings the lowest.
        low = (grams & ~np.uint64(0xFFFF)) | at.astype(np.uint64)
        width, have = least - GRAM + 1, 1
        while have < width:
            step = min(have, width - have)
            low = np.minimum(low[:-step], low[step:])
            have += step
        anchor = (low & np.uint64(0xFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        whole = span_hashes(part, first, last + least)
        out += zip((anchor[first] + base).tolist(), (first + base).tolist(), (last + base).tolist(),
                   grams[anchor[first]].view(np.int64).tolist(), whole.view(np.int64).tolist(), strict=True)
    return out


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(strings: list[bytes]) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
    """The sorted order, common prefixes of neighbours, and (length, first, last) of every interval."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    shared = [common(strings[a], strings[b]) for a, b in zip(order, order[1:])]
    found, stack = [], []
    for i, length in enumerate([*shared, -1]):
        first = i
        while stack and stack[-1][0] > length:
            top, first = stack.pop()
            found.append((top, first, i))
        if not stack or stack[-1][0] < length:
            stack.append((length, first))
    return order, shared, found


def maximal_repeats(before: list[bytes], after: list[bytes], least: int) -> list[tuple[list[int], int, int]]:
    """(members, bytes before, bytes after the anchor) of every maximal repeat of ``least`` bytes.

    ``before`` holds the texts left of the anchors, reversed.
    """
    out = []
    order, shared, intervals = prefix_intervals(after)
    for right, first, last in intervals:
        members = order[first:last + 1]
        if right + max(len(before[m]) for m in members) < least:
            continue
        left_order, _, left_intervals = prefix_intervals([before[m] for m in members])
        for left, a, b in left_intervals:
            if left + right < least:
                continue
            places = sorted(left_order[a:b + 1])
            # With what follows the same for all, a longer repeat has the same occurrences.
            if min(shared[first + places[0]:first + places[-1]]) == right:
                out.append(([members[p] for p in places], left, right))
    return out


def repeated_spans(docs: DataFrame, least: int = 400) -> DataFrame:
    """doc_id, first, last (exclusive) of what strings of ``least`` bytes that start elsewhere too cover.

    Spans of a document may overlap.  Documents need distinct ids; rows without one are left out.
    """
    docs = texts(docs).where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("data"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [(i, *a) for i, d in zip(rows["doc_id"], rows["data"], strict=True) for a in anchors(bytes(d), least)]
            yield pd.DataFrame(out, columns=["doc_id", "anchor", "first", "last", "gram", "whole"])

    places = stored(docs.mapInPandas(scan, "doc_id long, anchor long, first long, last long, gram long, whole long"), "anchors")
    alike = places.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("one"))
    grams = alike.groupBy("gram").agg(F.sum("n").alias("total"), F.count("*").alias("contexts")).where("total > 1")
    alike = stored(alike.join(grams, "gram"), "recurring")
    # Equal surroundings: everything there is repeated.
    equal = places.join(alike.where("n > 1").select("gram", "whole"), ["gram", "whole"]).select(
        "doc_id", "first", (F.col("last") + least).alias("last"))

    wanted = (places.join(alike.where("contexts > 1").select("gram", "whole", "one", "contexts", (F.col("n") == 1).alias("single")), ["gram", "whole"])
              .where((F.col("doc_id") == F.col("one.doc_id")) & (F.col("first") == F.col("one.first")))
              .groupBy("doc_id").agg(F.collect_list(F.struct("gram", "anchor", "first", "last", "contexts", "single")).alias("places")))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame(
                [(i, p["gram"], p["contexts"], p["single"], p["anchor"], d[p["first"]:p["anchor"]][::-1], d[p["anchor"]:p["last"] + least])
                 for i, d, ps in zip(rows["doc_id"], rows["data"], rows["places"], strict=True) for p in ps],
                columns=["doc_id", "gram", "contexts", "single", "anchor", "before", "after"])

    around = stored(docs.join(wanted, "doc_id").mapInPandas(
        surroundings, "doc_id long, gram long, contexts long, single boolean, anchor long, before binary, after binary"), "surroundings")

    # All repeats around one anchor touch there, so together they cover one stretch.  Surroundings that
    # occur more than once are covered already.
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for places, before, after in zip(rows["places"], rows["befores"], rows["afters"], strict=True):
                reach = np.zeros((len(places), 2), np.int64)
                for members, left, right in maximal_repeats(list(map(bytes, before)), list(map(bytes, after)), least):
                    reach[members] = np.maximum(reach[members], (left, right))
                out += [(p["doc_id"], p["anchor"] - left, p["anchor"] + right)
                        for p, (left, right) in zip(places, reach.tolist(), strict=True) if p["single"] and right]
            yield pd.DataFrame(out, columns=["doc_id", "first", "last"])

    small = (around.where(F.col("contexts") <= MOST_CONTEXTS).groupBy("gram")
             .agg(F.collect_list(F.struct(F.struct("doc_id", "anchor", "single").alias("place"), "before", "after")).alias("x"))
             .select(F.col("x.place").alias("places"), F.col("x.before").alias("befores"), F.col("x.after").alias("afters"))
             .mapInPandas(compare, SPANS))

    # Around very common anchors every window is counted by its hash: no task holds them together.
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i, at, before, after in zip(rows["doc_id"], rows["anchor"], rows["before"], rows["after"], strict=True):
                data = bytes(before)[::-1] + bytes(after)
                starts = np.arange(len(data) - least + 1)
                yield pd.DataFrame({"doc_id": i, "first": at - len(before) + starts,
                                    "window": span_hashes(data, starts, starts + least).view(np.int64)})

    every = around.where(F.col("contexts") > MOST_CONTEXTS).mapInPandas(windows, "doc_id long, first long, window long")
    every = stored(every, "windows")
    again = every.groupBy("window").count().where("count > 1")
    common_ones = every.join(again, "window").select("doc_id", "first", (F.col("first") + least).alias("last"))
    return equal.union(small).union(common_ones)


def remove_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """Remove every byte covered by a ``least``-byte string that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the remaining bytes).
    Texts are judged as they come in, as UTF-8; null texts are empty.  Matches never cross
    documents, but may overlap within one.  Rows without an id are kept whole, and rows that share
    an id must be equal; an empty table gives an empty result.
    """
    spans = repeated_spans(docs, least).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(data, spans, strict=True):
            text, kept, end, runs, removed = bytes(text), [], 0, 0, 0
            for s in found if found is not None else ():
                if s["first"] > end or not runs:
                    kept.append(text[end:s["first"]])
                    runs, end = runs + 1, s["first"]
                removed += max(0, s["last"] - end)
                end = max(end, s["last"])
            out.append((removed, runs, b"".join([*kept, text[end:]])))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    data = F.col("text").cast("binary")
    return texts(docs).join(spans, "doc_id", "left").select(
        "doc_id", F.octet_length(data).cast("long").alias("n_bytes"), cut(data, "spans").alias("c")).select("doc_id", "n_bytes", "c.*")
