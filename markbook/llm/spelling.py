"""Grouping of spelling variants by Bloom-guided neighbourhoods.

Every word of the corpus generates all words one edit away.  Each of those is probed against Bloom
filters of the vocabulary, one for each word length; only the few that may exist are shuffled, to an
exact join with the vocabulary that removes the false ones.  A rare word then points to its most
frequent neighbour, and following these pointers leads to the form that a group shares.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored, texts
from markbook.llm.wordhash import BASE, INVERSE, _powers, mix

#: The letters of a word: a-z, and the Latin-1 characters from U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint32)
_VALUES = np.random.default_rng(1_105).integers(1, 2**63, 0x100, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

HELD_WORDS = 100_000     # distinct words that a task counts before it passes the counts on
LONGEST = 64             # words of this length and longer share a filter
BITS_PER_WORD = 24
WORDS_AT_ONCE = 2_000_000  # vocabulary that one set of filters covers, about 6 MB
PLACES_AT_ONCE = 20_000    # letters whose replacements are probed in one go


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, its occurrences in all texts, for words of ``least_length`` letters and more.

    A word is a longest run of LETTERS after A-Z is lower-cased; null texts have none.
    """
    run = re.compile("[a-zÀ-ÿ]{%d,}" % least_length)
    frame = lambda counts: pd.DataFrame({"word": np.array(list(counts), object), "n": np.array(list(counts.values()), np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                counts.update(run.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(counts) >= HELD_WORDS:
                    yield frame(counts)
                    counts.clear()
        yield frame(counts)

    return (texts(docs).select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class _Letters:
    """The letters of many words in one row, with what is needed to hash any edited word.

    A word's hash is the sum of its letters' values, each times a power of BASE for its place.
    """

    def __init__(self, words: list[str]) -> None:
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.codes)) - self.starts[self.word]
        self.power = _powers(BASE, int(self.lengths.max(initial=1)))[self.place]
        sums = np.append(np.uint64(0), np.cumsum(_VALUES[self.codes] * self.power, dtype=np.uint64))
        self.before = sums[:-1] - sums[self.starts][self.word]
        self.whole = sums[self.starts + self.lengths] - sums[self.starts]


def _slots(hashes: np.ndarray, lengths: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the filters keep words of these hashes and lengths: a 64-bit block, and its bits."""
    spread = mix(hashes + lengths.astype(np.uint64))
    shard = np.minimum(lengths, LONGEST)
    slot = first[shard] + ((spread >> np.uint64(32)) * size[shard] >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << (spread >> np.uint64(6 * i) & np.uint64(63))
    return slot, bits


class Filters:
    """Blocked Bloom filters over words, one for each length; a word's bits lie in one block."""

    def __init__(self, words: DataFrame) -> None:
        """``words`` has a column word; only aggregates of it reach the driver."""
        counts = dict(words.groupBy(F.least(F.char_length("word"), F.lit(LONGEST)).alias("length")).count().collect())
        self.size = np.array([-(-counts.get(i, 0) * BITS_PER_WORD // 64) for i in range(LONGEST + 1)], np.uint64)
        self.first = np.append(0, np.cumsum(self.size)[:-1]).astype(np.int64)
        first, size = self.first, self.size

        @F.pandas_udf("slot long, bits long")
        def place(word: pd.Series) -> pd.DataFrame:
            letters = _Letters(word.tolist())
            slot, bits = _slots(letters.whole, letters.lengths, first, size)
            return pd.DataFrame({"slot": slot, "bits": bits.view(np.int64)})

        blocks = words.select(place("word").alias("p")).groupBy("p.slot").agg(F.bit_or("p.bits").alias("bits")).toArrow()
        self.blocks = np.zeros(int(self.size.sum()) + 1, np.uint64)  # the last one, always empty, serves lengths without words
        self.blocks[blocks["slot"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        slot, bits = _slots(hashes, lengths, self.first, self.size)
        return (self.blocks[slot] & bits == bits) & (self.size[np.minimum(lengths, LONGEST)] > 0)

    def neighbours(self, words: list[str]) -> list[tuple[int, str]]:
        """(number of the word, neighbour) for every edited word that may be in the filters.

        Edits are deletions, and replacements by a later letter; read from both ends, these are all
        insertions and replacements too.  A deletion within equal letters is generated once.
        """
        x, out = _Letters(words), []
        after = x.whole[x.word] - x.before - _VALUES[x.codes] * x.power
        shorter = x.before + after * INVERSE
        fresh = (x.place == 0) | (x.codes != np.roll(x.codes, 1))
        at = np.flatnonzero(fresh)
        for i in at[self.may_hold(shorter[at], x.lengths[x.word[at]] - 1)]:
            word, place = words[x.word[i]], x.place[i]
            out.append((int(x.word[i]), word[:place] + word[place + 1:]))
        for first in range(0, len(x.codes), PLACES_AT_ONCE):
            part = slice(first, first + PLACES_AT_ONCE)
            at, letter = np.nonzero(LETTERS > x.codes[part, None])
            at += first
            changed = x.whole[x.word[at]] + (_VALUES[LETTERS[letter]] - _VALUES[x.codes[at]]) * x.power[at]
            for i in np.flatnonzero(self.may_hold(changed, x.lengths[x.word[at]])):
                word, place = words[x.word[at[i]]], x.place[at[i]]
                out.append((int(x.word[at[i]]), word[:place] + chr(LETTERS[letter[i]]) + word[place + 1:]))
        return out


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart: word, n, near, near_n.

    ``words`` (word, n) must be stored and hold every word once.  Both directions of a pair are
    returned.  A vocabulary of any size is searched, with one pass for every WORDS_AT_ONCE words.
    """
    spark = words.sparkSession
    passes = -(-words.count() // WORDS_AT_ONCE)
    pairs = spark.createDataFrame([], "word string, n long, near string, near_n long")
    for number in range(passes):
        some = words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast(Filters(some))

        def probe(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = shared.value.neighbours(rows["word"].tolist())
                at = [i for i, _ in found]
                yield pd.DataFrame({"word": rows["word"].to_numpy()[at], "n": rows["n"].to_numpy()[at], "near": np.array([w for _, w in found], object)})

        hits = words.mapInPandas(probe, "word string, n long, near string")
        pairs = pairs.union(hits.join(some.toDF("near", "near_n"), "near").select("word", "n", "near", "near_n"))
    pairs = stored(pairs, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead every word of ``words`` (word, n) to the form that it is probably a variant of.

    Returns word, form, root, n, n_near and form_n.  n_near counts the words one edit away.  form is
    the most frequent of them (of equals the first in code-point order) if it occurs at least
    ``times`` as often as the word, else null, and form_n its count.  root is where the forms lead in
    the end: the word itself if it has none.  Repeated rows of a word are added up; null words are
    left out; an empty table gives an empty result.
    """
    words = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    best = stored(best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                              F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # A form occurs ``times`` as often as its word, which bounds the way to the root; every round doubles the step.
    roots = best.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(words.agg(F.max("n")).first()[0] or 1, times)
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.toDF("root", "next")
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (words.join(best, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
