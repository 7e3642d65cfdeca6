"""Near-duplicate documents by circulant MinHash.

Two permutations of the 32-bit universe make the whole signature: the first scatters a document's
shingles, the second, shifted circularly by k, gives coordinate k.  Bands of coordinates put
similar documents into shared buckets, and every proposed link is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored, texts
from markbook.llm.components import connected_components
from markbook.llm.wordhash import mix, shingles

#: With these a pair of similarity 0.8 shares no band with probability 8e-5.
BANDS, BAND_ROWS = 40, 7
#: The lowest bits of all coordinates, 64 to a column.  Two sets of similarity s differ in about
#: (1 - s) / 2 of the bits; a pair of similarity 0.8 misses the limit with probability 4e-5.
BITS = [f"bits_{i}" for i in range(-(-BANDS * BAND_ROWS // 64))]
MOST_BITS_APART = 48
BLOCK = 1 << 15  # shingles permuted at once, so that they stay in the processor's cache
#: What one task compares at once with as much again; a document weighs its shingles and ROW_WEIGHT.
MOST_WEIGHT, ROW_WEIGHT = 1_000_000, 1_000
PARTS_AT_ONCE = 4_096  # groups of one bucket whose bits one task compares with as many others


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BANDS * BAND_ROWS coordinates for each non-empty set."""
    out = np.empty((len(sets), BANDS * BAND_ROWS), np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= BLOCK):
            size += len(sets[last])
            last += 1
        block = sets[first:last]
        starts = np.cumsum([0] + [len(s) for s in block[:-1]])
        scattered = _permute((np.concatenate(block) >> np.uint64(32)).astype(np.uint32))
        for k in range(out.shape[1]):
            out[first:last, k] = np.minimum.reduceat(_permute(scattered + np.uint32(k)), starts)
        first = last
    return out


def _sketches(size: int):
    @F.pandas_udf(f"n_shingles long, low long, high long, bands array<long>, {' long, '.join(BITS)} long")
    def sketch(text: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, size) for t in text]
        full = [s for s in sets if len(s)]
        keys = np.zeros((len(full), BANDS), np.uint64)
        bits = np.zeros((len(sets), 8 * len(BITS)), np.uint8)
        if full:
            rows = signatures(full)
            packed = np.packbits((rows & 1).astype(np.uint8), axis=1)
            bits[[len(s) > 0 for s in sets], : packed.shape[1]] = packed
            rows = rows.reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
            keys += np.arange(1, BANDS + 1, dtype=np.uint64)
            for r in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
        bands = iter(keys.view(np.int64).tolist())
        return pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            "low": [int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets],
            "high": [int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))
                     if len(s) else 0 for s in sets],
            "bands": [next(bands) if len(s) else [] for s in sets],
        } | dict(zip(BITS, bits.view(np.int64).T, strict=True)))
    return sketch


def _alike(one: str, other: str) -> Column:
    """Whether the bits of the rows under two table aliases allow for the wanted similarity."""
    apart = sum((F.bit_count(F.col(f"{one}.{b}").bitwiseXOR(F.col(f"{other}.{b}"))) for b in BITS), F.lit(0))
    return apart <= MOST_BITS_APART


def links_between(hosts: list[np.ndarray], visitors: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(visitor, host) for every visitor's first host whose set is at least ``percent`` % similar."""
    sizes = np.array([len(h) for h in hosts])
    known, place = np.unique(np.concatenate(hosts), return_inverse=True)
    starts, out = np.cumsum(sizes) - sizes, []
    held = np.zeros(len(known) + 1, np.int64)
    for number, visitor in enumerate(visitors):
        at = np.searchsorted(known, visitor)
        at = at[known[np.minimum(at, len(known) - 1)] == visitor]
        if not len(at):
            continue
        held[at] = 1
        both = np.add.reduceat(held[place], starts)
        held[at] = 0
        close = np.flatnonzero(100 * both >= percent * (sizes + len(visitor) - both))
        if len(close):
            out.append((number, int(close[0])))
    return out


def _confirmed(hosts: DataFrame, visitors: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) from visiting documents to a group they visit, on full shingle sets.

    Both tables have the columns host (the group), doc_id and n_shingles.  A link to one member is
    enough to join a group.  Large groups, and groups with many visitors, are split into blocks;
    every block of a group's members meets every block of its visitors, and only links leave a task.
    """
    both = stored(hosts.withColumn("visits", F.lit(False)).union(visitors.withColumn("visits", F.lit(True)))
                  .withColumn("weight", F.col("n_shingles") + ROW_WEIGHT), "meetings")
    blocks = lambda side: F.ceil(F.sum(F.when(side, F.col("weight"))) / MOST_WEIGHT).cast("int")
    sizes = both.groupBy("host").agg(blocks(~F.col("visits")).alias("host_blocks"), blocks(F.col("visits")).alias("visitor_blocks"))
    bundles = (both.agg(F.sum("weight")).first()[0] or 0) // MOST_WEIGHT + 1
    all_of = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int"))
    split = (F.col("host_blocks") > 1) | (F.col("visitor_blocks") > 1)
    dealt = (both.join(sizes, "host")
             .withColumn("host_block", F.explode(F.when(F.col("visits"), all_of("host_blocks")).otherwise(own("host_blocks"))))
             .withColumn("visitor_block", F.explode(F.when(F.col("visits"), own("visitor_blocks")).otherwise(all_of("visitor_blocks"))))
             .select("host", "doc_id", "visits", "host_block", "visitor_block", split.alias("split"),
                     F.when(split, F.col("host")).otherwise(F.pmod(F.xxhash64("host"), F.lit(bundles))).alias("bundle")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("host"):
            here, there = group[~group["visits"]], group[group["visits"]]
            if len(here) and len(there):
                found = links_between([shingles(t, size) for t in here["text"]], [shingles(t, size) for t in there["text"]], percent)
                out += [(there["doc_id"].iloc[v], here["doc_id"].iloc[h]) for v, h in found]
        return pd.DataFrame(out, columns=["a", "b"])

    return stored(dealt.join(docs, "doc_id").groupBy("split", "bundle", "host_block", "visitor_block")
                  .applyInPandas(compare, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % similar.

    Returns doc_id, n_shingles, component_id (the smallest id reachable over links) and kept (the
    document is its group's smallest).  Words are split at ASCII white space, A-Z lower-cased.  A
    document shorter than a shingle has its whole word sequence as its only one; null, empty and
    blank texts have none and link to nothing.  Ids are expected to be distinct; rows without an
    id come back alone, with a null component.

    Equal sets are merged before anything else, so masses of copies cost one member.  Each member
    is first compared with one other, the smallest alike that leads one of its buckets.  Groups
    that then still share a bucket are compared member by member.
    """
    sketches = stored(texts(docs).select("doc_id", _sketches(shingle_words)("text").alias("s"))
                      .select("doc_id", "s.*"), "sketches")
    same = ["n_shingles", "low", "high"]
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = sets.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = stored(sets.join(firsts, sets.doc_id == firsts.first_id, "left_semi")
                     .select("doc_id", F.explode("bands").alias("bucket")), "buckets")
    heads = members.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(heads, "bucket").select("bucket", "head", "doc_id"), "shared")
    bits = sketches.select("doc_id", "n_shingles", *BITS)
    tried = stored(shared.where("doc_id <> head").select("doc_id", "head").distinct()
                   .join(bits.alias("x"), "doc_id").join(bits.alias("y"), (F.col("head") == F.col("y.doc_id")) & _alike("x", "y"))
                   .groupBy(F.col("x.doc_id").alias("doc_id"), "x.n_shingles")
                   .agg(F.min(F.struct("head", F.col("y.n_shingles").alias("n"))).alias("y"))
                   .select("doc_id", "n_shingles", F.col("y.head").alias("host"), F.col("y.n").alias("host_shingles")), "candidates")
    bucketed = stored(texts(docs).join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "bucketed")
    links = _confirmed(tried.select("host", F.col("host").alias("doc_id"), F.col("host_shingles").alias("n_shingles")).distinct(),
                       tried.select("host", "doc_id", "n_shingles"), bucketed, shingle_words, percent)

    groups = connected_components(links)
    placed = shared.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    parts = stored(placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")), "parts")
    mixed = (parts.groupBy("bucket").agg(F.count("*").alias("parts")).where("parts > 1")
             .select("bucket", F.ceil(F.col("parts") / PARTS_AT_ONCE).cast("int").alias("blocks")))
    parts = stored(parts.join(mixed, "bucket").join(bits, "doc_id")
                   .withColumn("block", F.pmod(F.xxhash64("component"), "blocks").cast("int")), "parts")
    # Each block of a bucket meets every block of it in a task of their own.
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ones = parts.withColumnRenamed("block", "one_block").withColumn("other_block", every_block)
    others = parts.withColumnRenamed("block", "other_block").withColumn("one_block", every_block)
    # A group with one member in a bucket stands for that member, so its bits decide at once.
    apart = stored(ones.alias("x").join(others.alias("y"), (F.col("x.bucket") == F.col("y.bucket"))
                                         & (F.col("x.one_block") == F.col("y.one_block"))
                                         & (F.col("x.other_block") == F.col("y.other_block"))
                                         & (F.col("x.component") < F.col("y.component"))
                                         & ((F.col("x.n") > 1) | (F.col("y.n") > 1) | _alike("x", "y")))
                   .select(F.col("x.component").alias("one"), F.col("y.component").alias("other")).distinct(), "apart")
    if not apart.isEmpty():
        people = (shared.select("doc_id").distinct().join(groups, F.col("doc_id") == F.col("id"), "left").join(bits, "doc_id")
                  .select(F.coalesce("component_id", "doc_id").alias("component"), "doc_id", "n_shingles"))
        people = stored(people, "members")
        counts = people.groupBy("component").agg(F.count("*").alias("n"))
        # The smaller group visits the larger one.
        visits = stored(apart.join(counts.toDF("one", "n_one"), "one").join(counts.toDF("other", "n_other"), "other")
                        .select(F.when(F.col("n_one") >= F.col("n_other"), F.col("one")).otherwise(F.col("other")).alias("host"),
                                F.when(F.col("n_one") >= F.col("n_other"), F.col("other")).otherwise(F.col("one")).alias("component")), "visits")
        hosts = people.join(visits.select(F.col("host").alias("component")).distinct(), "component", "left_semi").toDF("host", "doc_id", "n_shingles")
        visitors = visits.join(people, "component").select("host", "doc_id", "n_shingles")
        groups = connected_components(links.union(_confirmed(hosts, visitors, bucketed, shingle_words, percent)))

    firsts = (firsts.join(groups, F.col("first_id") == F.col("id"), "left")
              .select(*same, F.coalesce("component_id", "first_id").alias("component_id")))
    return (sketches.join(firsts, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
