"""Benchmark passages in documents, found with the CGK embedding.

A random walk over a word sequence copies each word once or more to its output; two sequences a few
edits apart soon walk in step again, so their outputs differ in few places.  Keys of a few sampled
output places, over several walks, therefore meet for nearly all near copies.  Items too short for
that are cut into one piece more than they may have edits, so that one piece of any copy is whole.
Every meeting is checked by exact edit distance between the whole item and the document around it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import texts
from markbook.llm.wordhash import mix, words

WALKS, STEPS = 3, 14
#: Output places that make a key, two keys for each walk.
PLACES = [[(0, 3, 6, 9, 12), (1, 4, 7, 10, 13)], [(0, 2, 5, 8, 11), (3, 5, 7, 9, 13)], [(0, 1, 3, 5, 7), (4, 6, 8, 10, 12)]]
LEAST_WORDS = 5            # shorter items can hardly be told from ordinary prose
EMBEDDED_WORDS = 20        # shorter items are looked up by their pieces
EDITS_PER_WORD = 0.2       # word edits allowed for each word of an item
ITEMS_AT_ONCE = 20_000     # items searched for in one pass over the documents
SHARED = 16                # a key of more windows belongs to a phrase that many items share
BLOCK = 1 << 14            # words embedded at once
FILTER_BITS = 20
MATCHES = "doc_id long, item_id long, first_word long, last_word long, edits int"


def embed(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the windows that begin at ``starts``, and how many words each key has read.

    Both have a row for each key of each walk.  ``symbols`` must go on for STEPS words after the
    last start.
    """
    keys, reach = [], []
    for walk in range(WALKS):
        at = starts.copy()
        sums = [np.full(len(at), 2 * walk + i + 1, np.uint64) for i in range(2)]
        read = [None, None]
        for step in range(STEPS):
            seen = symbols[at]
            for i, places in enumerate(PLACES[walk]):
                if step in places:
                    sums[i] *= np.uint64(0x9E3779B97F4A7C15)
                    sums[i] += seen
                    read[i] = at - starts + 1
            seen >>= np.uint64(20 * walk + step)
            seen &= np.uint64(1)
            at += seen.view(np.int64)
        keys += [mix(s) for s in sums]
        reach += read
    return np.array(keys), np.array(reach)


def pieces(item: np.ndarray) -> tuple[np.ndarray, int]:
    """Where equally long pieces of ``item`` begin, one more than its edits, and their length."""
    parts = int(EDITS_PER_WORD * len(item)) + 1
    size = len(item) // parts
    return np.arange(parts) * size, size


def _exact_keys(symbols: np.ndarray, n: int) -> np.ndarray:
    """A key for each run of exactly ``n`` words."""
    out = np.full(max(0, len(symbols) - n + 1), n, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + symbols[i:i + len(out)]
    return mix(out)


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some run within ``words``, and where that run ends."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for i, w in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate(([i], row[:-1] + (words != w))))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class Index:
    """Keys of all windows, or of the pieces, of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], least_words: int = LEAST_WORDS) -> None:
        self.items = [(i, w) for i, w in ((i, words(t)) for i, t in items) if len(w) >= max(1, least_words)]
        self.vocabularies = [frozenset(w.tolist()) for _, w in self.items]
        self._mark_items()
        keys, owners, offsets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.lengths = set()
        for number, (_, w) in enumerate(self.items):
            if len(w) < EMBEDDED_WORDS:
                starts, size = pieces(w)
                self.lengths.add(size)
                keys.append(_exact_keys(w, size)[starts])
                offsets.append(starts)
                owners.append(np.full(len(starts), number))
                continue
            starts = np.arange(len(w))
            found, reach = embed(np.append(w, np.zeros(STEPS, np.uint64)), starts)
            inside = reach + starts <= len(w)
            keys.append(found[inside])
            offsets.append(np.broadcast_to(starts, found.shape)[inside])
            owners.append(np.full(inside.sum(), number))
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners, self.offsets = keys[order], np.concatenate(owners)[order], np.concatenate(offsets)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._short(self.keys)] = True

    def _mark_items(self) -> None:
        """Choose each item's rarest words, one more than it may have edits.

        An edit takes away one different word at most, so every copy still holds one of them.
        """
        count = Counter(w for v in self.vocabularies for w in v)
        marks, owners = [], []
        self.unmarked = np.zeros(len(self.items), bool)
        for number, vocabulary in enumerate(self.vocabularies):
            needed = int(EDITS_PER_WORD * len(self.items[number][1])) + 1
            self.unmarked[number] = len(vocabulary) < needed
            marks += nsmallest(needed, vocabulary, key=lambda w: (count[w], w))
            owners += [number] * (len(marks) - len(owners))
        self.marks, self.mark_owners = np.array(marks, np.uint64), np.array(owners, np.int64)

    def possible(self, symbols: np.ndarray) -> np.ndarray:
        """For every item whether ``symbols`` can hold a copy, judged by its rarest words."""
        out = self.unmarked.copy()
        out[self.mark_owners[np.isin(self.marks, symbols)]] = True
        return out

    @staticmethod
    def _short(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def meetings(self, symbols: np.ndarray) -> set[tuple[int, int]]:
        """(item number, place where the item would begin) for every key that meets.

        A phrase that many items share leads only to those whose own words occur too.
        """
        padded = np.append(symbols, np.zeros(STEPS, np.uint64))
        rows = [*embed(padded, np.arange(len(symbols)))[0], *(_exact_keys(symbols, n) for n in self.lengths)]
        out, possible = set(), None
        for keys in rows:
            near = np.flatnonzero(self.filter[self._short(keys)])
            low = np.searchsorted(self.keys, keys[near], "left")
            high = np.searchsorted(self.keys, keys[near], "right")
            for place, a, b in zip(near[high > low], low[high > low], high[high > low], strict=True):
                owners, offsets = self.owners[a:b], self.offsets[a:b]
                if b - a > SHARED:
                    possible = self.possible(symbols) if possible is None else possible
                    owners, offsets = owners[possible[owners]], offsets[possible[owners]]
                out.update(zip(owners.tolist(), (place - offsets).tolist(), strict=True))
        return out

    def matches(self, document: np.ndarray, meetings: set[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
        """(item id, first word, last word, edits) of every confirmed copy in one document."""
        found, begun = set(), set()
        for number, begin in sorted(meetings):
            item_id, item = self.items[number]
            most = int(EDITS_PER_WORD * len(item))
            first = max(0, begin - most)
            around = document[first:max(0, begin + len(item) + most)]
            # Every edit takes away one different word at most.
            known = self.vocabularies[number]
            if (number, begin) in begun or len(known.intersection(around.tolist())) < len(known) - most:
                continue
            edits, end = best_match(item, around)
            if edits <= most:
                start = first + end - best_match(item[::-1], around[:end][::-1])[1]
                first = max(0, start - most)  # the meeting may have been off; now all of the copy is in view
                around = document[first:start + len(item) + most]
                edits, end = best_match(item, around)
                start = first + end - best_match(item[::-1], around[:end][::-1])[1]
                found.add((item_id, start, first + end - 1, edits))
                begun.update((number, start + d) for d in range(-most, most + 1))
        return sorted(found)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every occurrence of a benchmark item in a document, up to one word edit in five words.

    Returns doc_id, item_id, first_word, last_word (places in the document's words) and edits.
    Words are split at ASCII white space, A-Z lower-cased.  Null and empty texts match nothing, nor
    do items of fewer than ``least_words`` words; items under five words are found word for word only.
    Repeated documents are reported each; an item that
    occurs twice in a document gives two rows.  A benchmark of any size is searched for, with one
    pass over the documents for every ITEMS_AT_ONCE items.
    """
    found = docs.sparkSession.createDataFrame([], MATCHES)
    block: list[tuple[int, str]] = []
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").distinct()
    for row in items.toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == ITEMS_AT_ONCE:
            found, block = found.union(_search(docs, Index(block, least_words))), []
    return found.union(_search(docs, Index(block, least_words))) if block else found


def _search(docs: DataFrame, index: Index) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for rows in batches:
            out, block, size = [], [], 0

            def flush():
                symbols = np.concatenate([w for _, w in block])
                begins = np.cumsum([0] + [len(w) for _, w in block])
                hits: dict[int, set] = {}
                for number, begin in index.meetings(symbols):
                    # Where the item's middle lies tells the document.
                    middle = min(max(0, begin + len(index.items[number][1]) // 2), len(symbols) - 1)
                    at = int(np.searchsorted(begins, middle, "right")) - 1
                    hits.setdefault(at, set()).add((number, begin - int(begins[at])))
                for at, meetings in hits.items():
                    out.extend((block[at][0], *m) for m in index.matches(block[at][1], meetings))

            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                symbols = words(text)
                if len(symbols):
                    block.append((doc_id, np.append(symbols, np.zeros(STEPS, np.uint64))))
                    size += len(symbols)
                if size >= BLOCK:
                    flush()
                    block, size = [], 0
            if block:
                flush()
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "last_word", "edits"]).astype(
                {"doc_id": "Int64"})

    return texts(docs).mapInPandas(search, MATCHES)
