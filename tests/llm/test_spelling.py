import random
from collections import Counter

import pytest

from markbook.llm import spelling

from tests.llm.helpers import documents


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (len(a) == len(b) and a[same + 1:] == b[same + 1:] or len(a) + 1 == len(b) and a[same:] == b[same + 1:])


def brute_force(counts, times):
    out = {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(word, w))
        form = around[0][1] if around and -around[0][0] >= times * n else None
        out[word] = (form, n, len(around), counts[form] if form else None)
    return out


@pytest.mark.parametrize("at_once", [2_000_000, 300])
def test_variants_match_all_pairs(spark, monkeypatch, at_once):
    # Words invented from few letters, so that many are one edit apart, with far-apart counts.
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)
    rng = random.Random(3)
    counts = {"".join(rng.choices("abzàÿ", k=rng.randrange(5, 8))): rng.choice([1, 2, 20, 300, 4000]) for _ in range(900)}
    counts |= {"a" * 70: 5, "a" * 71: 900, "a" * 3000: 1, "a" * 1500 + "b" + "a" * 1499: 10, "÷×aaaa": 1}
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 5, 1)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, form int")).collect()}
    want = brute_force(counts, 10)
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == want
    for word, r in found.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert r.root == root
    assert sum(1 for w in want if want[w][0] and want[want[w][0]][0]) > 20


def test_words_are_counted(spark):
    texts = ["Abcdefg ÀBCDEFG abcdefg,abcdefgh1abcdefgh short", None, "", "x" * 200_000 + " " + "x" * 200_000, "ABCDEFG"]
    found = dict(map(tuple, spelling.word_counts(documents(spark, texts, word=1, n=2)).collect()))
    assert found == Counter({"abcdefg": 3, "abcdefgh": 2, "x" * 200_000: 2})
    empty = spelling.word_counts(documents(spark, []))
    assert spelling.spelling_variants(empty).count() == 0
