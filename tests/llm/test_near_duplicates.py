import random
import re

import pytest

from markbook.llm import near_duplicates as module
from markbook.llm.near_duplicates import near_duplicates

from tests.llm.helpers import documents


def brute_force(texts, size, percent):
    sets = []
    for t in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("most_weight, parts_at_once", [(module.MOST_WEIGHT, module.PARTS_AT_ONCE), (3_000, 2)])
def test_groups_match_all_pairs(spark, monkeypatch, most_weight, parts_at_once):
    # The small ones split groups and buckets into blocks.
    monkeypatch.setattr(module, "MOST_WEIGHT", most_weight)
    monkeypatch.setattr(module, "PARTS_AT_ONCE", parts_at_once)
    # Made-up texts: chains of edited copies, exact copies, very short, blank and very long ones.
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["an", "or", "It", "é"]) + str(rng.randrange(30))
    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([6, 40, 90]))]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    texts += ["one two", "ONE\ttwo ", "one", None, "", " \n", " one two three four", "É a b c d", "é a b c d"]
    texts += [texts[3]] * 30 + [" ".join(word() for _ in range(30_000))]
    found = near_duplicates(documents(spark, texts, kept=1, id=2), 4, 80)
    assert sorted(map(tuple, found.collect())) == brute_force(texts, 4, 80)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
