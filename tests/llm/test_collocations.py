import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from markbook.llm import collocations

from tests.llm.helpers import DOCS


def brute_force(docs, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        rows = []
        for p, a in frequent.items():
            if p not in longer or 100 * longer[p] < 50 * a:
                score, _, l, r = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return out


@pytest.mark.parametrize("per_task,at_once", [(500_000, 2_000_000), (300, 500)])
def test_phrases_match_plain_counts(spark, monkeypatch, per_task, at_once):
    # Invented words; "hot" begins a third of all phrases, so that it is dealt out to several tasks.
    monkeypatch.setattr(collocations, "SUFFIXES_PER_TASK", per_task)
    monkeypatch.setattr(collocations, "TEXT_AT_ONCE", at_once)
    rng = random.Random(5)
    vocabulary = [*"abcdefg", "É", "über", "x\x1cy", "\x00", "Don't", *["hot"] * 6]
    docs = []
    for i in range(300):
        words = [rng.choice(vocabulary) if rng.random() < 0.9 else "New York City" for _ in range(rng.randrange(60))]
        docs.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", "  ", "\t", " ", " ", ", ", "\n", "!"]) for w in words)))
    docs += [("en", None), ("en", ""), ("fr", " \t\n" * 1000), ("de", "one, two")] + [docs[0]] * 20
    table = spark.createDataFrame([(i, t, lang, "s", 0) for i, (lang, t) in enumerate(docs)], DOCS).selectExpr("*", "1 AS a", "2 AS first")
    found = sorted(map(tuple, collocations.collocations(table, 10, 50).collect()))
    assert found == sorted(brute_force(docs, 10, 50))
    assert len(found) > 100
    assert collocations.collocations(table.where("false")).count() == 0


def test_words_named_like_languages(spark):
    # Invented sentences: the codes of languages are also words, in their own language and in others.
    docs = [(lang, text) for lang in ("de", "en", "es", "fr", None) for text in ("es war de la en fr", "de fr es und en", "la en de")] * 12
    table = spark.createDataFrame([(i, t, lang, "s", 0) for i, (lang, t) in enumerate(docs)], DOCS)
    assert sorted(map(tuple, collocations.collocations(table, 10, 50).collect())) == sorted(brute_force(docs, 10, 50))


def test_equal_parts():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.integers(1, 9, (2, 3000)), rng.integers(0, 9, (1, 3000))]).astype(np.uint64)
    weights = rng.integers(1, 4, 3000)
    counts = Counter()
    for (a, b, c), w in zip(keys.T.tolist(), weights.tolist()):
        counts[a, b] += w
        if c:
            counts[a, b, c] += w
    for least, all_pairs in ((12, False), (12, True), (10_000, False)):
        at, length, found = collocations.equal_parts(keys, weights, least, all_pairs)
        got = {tuple(keys[:n, i].tolist()): int(a) for i, n, a in zip(at, length, found)}
        assert len(got) == len(at)
        assert got == {p: a for p, a in counts.items() if a >= least or all_pairs and len(p) == 2}
