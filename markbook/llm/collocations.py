"""Frequent phrases whose words belong together, by sorting suffixes only as far as phrases reach.

Every word of the corpus begins a suffix; a phrase's occurrences are the suffixes that begin with it.
Suffixes are routed to tasks by their leading words.  Each task sorts pointers to them by multikey
three-way quicksort: a pivot word splits a partition into smaller, equal and larger, and only the
equal part goes on to the next word.  The size of an equal part is a phrase's count; parts too small
to hold a frequent phrase are dropped at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored
from markbook.llm.wordhash import mix

DEPTH = 3                    # words of the longest phrase
TEXT_AT_ONCE = 2_000_000     # bytes of text that are split into words at once
SUFFIXES_PER_TASK = 500_000
TOP_PARTS = 64               # parts of a language that are ranked on their own first
END = b"\xff"                # stands where a piece ends; no UTF-8 text holds this byte
#: Lower-cases A-Z, makes tabs spaces, and marks what ends a piece: . , ; : ! ? and line breaks.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
PHRASES = "first long, second long, third long, a long"


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(lang, number of each word, distinct words) of blocks of texts; pieces end with the word END.

    Very long texts are cut where a piece ends.
    """
    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                data = text.encode("utf-8", "surrogatepass").translate(PLAIN)
                at = 0
                while at < len(data):
                    cut = data.find(END, at + TEXT_AT_ONCE) if len(data) - at > TEXT_AT_ONCE else -1
                    cut = len(data) if cut < 0 else cut
                    held += [data[at:cut], END]
                    size, at = size + cut - at, cut
                    if size >= TEXT_AT_ONCE:
                        yield lang, *_split(held)
                        held, size = [], 0
            if held:
                yield lang, *_split(held)


def _split(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = np.array(b" ".join(held).replace(END, b" " + END + b" ").split(), object)
    return pd.factorize(words)


def _keys(lang: str, words: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word of a language (SipHash); 0 for END.

    The language's hash is mixed first: otherwise the word "de" of "fr" would share its key with "fr" of "de".
    """
    language = mix(pd.util.hash_array(np.array([lang], object), categorize=False))
    keys = mix(pd.util.hash_array(words, categorize=False) ^ language)
    return np.where(words == END, np.uint64(0), keys | np.uint64(1))


def equal_parts(keys: np.ndarray, weights: np.ndarray, least: int, all_pairs: bool = False) -> list[tuple[np.ndarray, ...]]:
    """(pointer, number of words, count) of every phrase of at least two words and ``least`` occurrences.

    ``keys`` has a row for each of DEPTH words and a column for each suffix, which occurs ``weights``
    times; its words from the second on may be 0, for none.  Each pointer leads to one suffix that
    begins with the phrase.  All open partitions are split in the same steps.  With ``all_pairs``,
    phrases of two words are reported however rare.
    """
    pointer, weight = np.arange(keys.shape[1]), weights
    part, depth = np.zeros(len(pointer), np.int64), np.zeros(1, np.int64)  # partition of each pointer, its next word
    found = []
    while len(pointer):
        value = keys[depth[part], pointer]
        sizes = np.bincount(part)
        pivot = value[np.cumsum(sizes) - (sizes + 1) // 2][part]
        sides = [np.flatnonzero(value < pivot), np.flatnonzero(value == pivot), np.flatnonzero(value > pivot)]
        kept, parts, depths, number = [], [], [], 0
        for side, at in enumerate(sides):
            within = part[at]
            count = np.bincount(within, weight[at], len(sizes)).astype(np.int64)
            further = depth + (side == 1)
            going = count >= least
            if all_pairs:
                going |= (further < 2) & (count > 0)
            if side == 1:
                first = np.full(len(sizes), -1)
                first[within[::-1]] = at[::-1]
                # A suffix that has ended holds no longer phrase.
                going &= value[first] != 0
                report = going | (all_pairs & (further == 2) & (count > 0) & (value[first] != 0))
                report &= further >= 2
                found.append((pointer[first[report]], further[report], count[report]))
                going &= further < DEPTH
            stays = at[going[within]]
            kept.append(stays)
            parts.append((np.cumsum(going) - 1)[part[stays]] + number)
            depths.append(further[going])
            number += int(going.sum())
        kept = np.concatenate(kept)
        pointer, weight, part, depth = pointer[kept], weight[kept], np.concatenate(parts), np.concatenate(depths)
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """first, second, third and a: the keys of the words (third is 0 for two) and the count.

    ``words`` (key, f) tells how the suffixes are dealt out: those that begin with a word too frequent
    for one task go to several, by what follows; the counts of its pairs are added up afterwards.
    """
    total = words.agg(F.sum("f")).first()[0] or 0
    often = {r.key: -(-r.f // SUFFIXES_PER_TASK) for r in words.where(F.col("f") > SUFFIXES_PER_TASK).select("key", "f").collect()}
    usual = total // SUFFIXES_PER_TASK + 1
    heavy = np.array(sorted(often), np.int64).view(np.uint64)
    heavy.sort()
    shares = np.array([often[k] for k in heavy.view(np.int64).tolist()], np.uint64)
    begins = usual + np.cumsum(shares).astype(np.int64) - shares.astype(np.int64)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, codes, distinct in _blocks(batches):
            keys = _keys(lang, distinct)
            codes = np.append(codes, [int(np.flatnonzero(distinct == END)[0])] * 2)
            # Equal suffixes of a block travel once; after the end of a piece everything is equal.
            n, end = len(distinct), codes[-1]
            second, third = codes[1:-1], np.where(codes[1:-1] == end, end, codes[2:])
            begin = (codes[:-2] != end) & (second != end)
            tails, tail = np.unique(second[begin] * n + third[begin], return_inverse=True)
            packed, weight = np.unique(codes[:-2][begin] * len(tails) + tail, return_counts=True)
            tail = tails[packed % len(tails)] if len(packed) else packed
            suffix = np.array([keys[packed // max(1, len(tails))], keys[tail // n], keys[tail % n]])
            task = (mix(suffix[0]) % np.uint64(usual)).astype(np.int64)
            if len(heavy):
                at = np.minimum(np.searchsorted(heavy, suffix[0]), len(heavy) - 1)
                mine = heavy[at] == suffix[0]
                spread = mix(suffix[1] * np.uint64(0x9E3779B97F4A7C15) + suffix[2])
                task[mine] = (begins[at] + (spread % shares[at]).astype(np.int64))[mine]
            order = np.argsort(task, kind="stable")
            edges = np.append(np.flatnonzero(np.diff(task[order], prepend=-1)), len(order))
            bundles = [order[a:b] for a, b in zip(edges, edges[1:])]
            yield pd.DataFrame({"task": task[[b[0] for b in bundles]] if bundles else np.zeros(0, np.int64),
                                "suffixes": pd.Series([suffix[:, b].tobytes() for b in bundles], dtype=object),
                                "weights": pd.Series([weight[b].astype(np.int64).tobytes() for b in bundles], dtype=object)})

    def count(bundles: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(s, np.uint64).reshape(DEPTH, -1) for s in bundles["suffixes"]], axis=1)
        weights = np.concatenate([np.frombuffer(w, np.int64) for w in bundles["weights"]])
        at, length, a = equal_parts(keys, weights, least, all_pairs=bool(bundles["task"].iloc[0] >= usual))
        phrase = keys[:, at].view(np.int64)
        return pd.DataFrame({"first": phrase[0], "second": phrase[1], "third": np.where(length == 3, phrase[2], 0), "a": a})

    return (docs.mapInPandas(route, "task long, suffixes binary, weights binary").groupBy("task").applyInPandas(count, PHRASES)
            .groupBy("first", "second", "third").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language whose words belong together most.

    Texts are lower-cased (A-Z) and split into pieces at . , ; : ! ? and line breaks, and those into
    words at spaces and tabs.  A phrase that occurs a times, at least ``least``, and is cut into parts
    that occur l and r times scores 1,000,000 a a / (l r), rounded down, for its lowest-scoring cut
    (of equals the first).  A phrase within a longer one that occurs at least half as often is left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score; equals are ranked by a,
    then by phrase.  Null languages count as ``und``, null texts are empty, repeated rows count each.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, codes, distinct in _blocks(batches):
            rows = pd.DataFrame({"lang": lang, "word": distinct, "key": _keys(lang, distinct).view(np.int64),
                                 "f": np.bincount(codes, minlength=len(distinct))})
            yield rows[rows["key"] != 0]

    every = stored(docs.mapInPandas(count, "lang string, word binary, key long, f long").groupBy("lang", "word", "key")
                   .agg(F.sum("f").alias("f")), "words")
    sizes = every.groupBy("lang").agg(F.sum("f").alias("n"))
    words = every.where(F.col("f") >= least).select("lang", F.decode("word", "utf-8").alias("word"), "key", "f")
    phrases = stored(frequent_phrases(docs, every.select("key", "f"), least), "phrases")
    pairs, triples = phrases.where("third = 0").drop("third"), phrases.where("third <> 0")

    def of(name: str) -> DataFrame:
        return words.select(F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("f").alias(f"{name}_f"))

    score = lambda l, r: F.expr(f"(1000000 * CAST(a AS DECIMAL(38,0)) * a) DIV (CAST({l} AS DECIMAL(38,0)) * {r})")
    longer = triples.select("first", "second", "a").union(triples.select("second", "third", "a")).groupBy("first", "second").agg(F.max("a").alias("longer"))
    two = (pairs.join(longer, ["first", "second"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
           .join(of("first"), "first").join(of("second"), "second")
           .select("first", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a",
                   F.col("first_f").alias("l"), F.col("second_f").alias("r"), score("first_f", "second_f").alias("score")))
    cuts = (triples.join(pairs.toDF("first", "second", "head"), ["first", "second"]).join(pairs.toDF("second", "third", "tail"), ["second", "third"])
            .join(of("first"), "first").join(of("second"), "second").join(of("third"), "third")
            .withColumn("one", score("first_f", "tail")).withColumn("two", score("head", "third_f")))
    early = F.col("one") <= F.col("two")
    three = cuts.select("first", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
                        F.when(early, F.col("first_f")).otherwise(F.col("head")).alias("l"),
                        F.when(early, F.col("tail")).otherwise(F.col("third_f")).alias("r"), F.least("one", "two").alias("score"))
    found = two.union(three).join(words.select(F.col("key").alias("first"), "lang"), "first")

    # Ranked in parts first, so that no task sees all phrases of a language.
    order = "ORDER BY score DESC, a DESC, phrase"
    found = (found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)))
             .withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang, part {order})")).where(F.col("rank") <= top))
    return (found.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})").cast("long")).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
