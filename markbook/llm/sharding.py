"""Sharding by size: best-fit-decreasing packing of groups of equal texts.

A group stays whole as long as it fits a shard.  Groups far smaller than a shard travel in
bundles, so the number of items to place depends on the number of shards and not on the corpus.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.common import stored, texts

ROW_OVERHEAD = 16        # bytes a row takes besides its text
GRAIN = 1024             # a group smaller than a shard / GRAIN is placed as part of a bundle
ROWS_PER_CELL = 100_000  # rows that one task numbers at once


class FreeSpace:
    """The bins ordered by free capacity: a treap, so balanced whatever the order of insertion."""

    def __init__(self) -> None:
        self.root = None
        self.random = random.Random(1)

    def add(self, free: int, number: int) -> None:
        low, high = self._split(self.root, (free, number))
        self.root = self._merge(self._merge(low, [(free, number), self.random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free capacity that still holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node, parent = high, None
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            high = node[3]
        else:
            parent[2] = node[3]
        self.root = self._merge(low, high)
        return node[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(items: list[tuple[str, int]], capacity: int) -> dict[str, int]:
    """Bin number of every item; bins are opened only when no open one has room."""
    free, placed, bins = FreeSpace(), {}, 0
    for key, size in sorted(items, key=lambda x: (-x[1], x[0])):
        found = free.take_tightest(size)
        if found is None:
            found, bins = (capacity, bins), bins + 1
        placed[key] = found[1]
        free.add(found[0] - size, found[1])
    return placed


def place(items: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Pack into at most ``shards`` bins of the least capacity that suffices."""
    if not items:
        return {}
    least = max(max(size for _, size in items), -(-sum(size for _, size in items) // shards))
    low, high, best = 0.0, 1.0, None
    for slack in (2.0 ** -k for k in range(12, -2, -1)):
        best = best_fit_decreasing(items, int(least * (1 + slack)))
        if max(best.values()) < shards:
            low, high = slack / 2, slack
            break
    for _ in range(3):
        middle = (low + high) / 2
        tried = best_fit_decreasing(items, int(least * (1 + middle)))
        if max(tried.values()) < shards:
            best, high = tried, middle
        else:
            low = middle
    return best


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal size.

    Returns doc_id, size (UTF-8 bytes of the text plus a fixed overhead), text_crc32, shard, and
    slot, which numbers a shard's rows from 0 without gaps.  Documents with equal texts share a
    shard unless together they exceed one shard's fair share; then they are dealt out evenly.
    A null text counts as empty; repeated and null ids are rows like any other; an empty table
    gives an empty result.  No document is cut, so one larger than the fair share fills a shard.
    """
    text = F.col("text").cast("binary")
    rows = stored(texts(docs).select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("copies_of"),
        F.pmod(F.xxhash64("doc_id"), F.lit(4 * shards)).alias("part"),
    ), "sized")
    total = rows.agg(F.sum("size"), F.count("*")).first()
    share = max(1, (total[0] or 0) // shards)

    parts = rows.groupBy("copies_of", "part").agg(F.sum("size").alias("size"))
    groups = parts.groupBy("copies_of").agg(F.sum("size").alias("group_size"))
    # At most shards * GRAIN groups can be this large.
    large = stored(groups.where(F.col("group_size") * GRAIN > share), "large-groups")

    def with_item(df: DataFrame) -> DataFrame:
        bundle = F.pmod(F.xxhash64("copies_of"), F.lit(shards * GRAIN)).cast("string")
        whole = F.hex("copies_of")
        return df.join(F.broadcast(large), "copies_of", "left").withColumn("item", (
            F.when(F.col("group_size").isNull(), bundle)
            .when(F.col("group_size") <= share, whole)
            .otherwise(F.concat_ws("/", whole, "part"))))

    items = with_item(parts).groupBy("item").agg(F.sum("size").alias("size")).collect()
    placed = place([(r["item"], r["size"]) for r in items], shards)
    lookup = rows.sparkSession.createDataFrame(list(placed.items()), "item string, shard int")

    cells = (total[1] or 0) // (shards * ROWS_PER_CELL) + 8
    dealt = with_item(rows).join(F.broadcast(lookup), "item").withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    before = dealt.groupBy("shard", "cell").count().select("shard", "cell", (
        F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("within", within).join(before, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("within") - 1).alias("slot")))
