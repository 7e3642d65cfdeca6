import random
from collections import Counter

import pytest

from markbook.llm import repeats

from tests.llm.helpers import documents

LEAST = 100


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + LEAST] for d in data for i in range(len(d) - LEAST + 1))
    out = []
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - LEAST + 1):
            if counts[d[at:at + LEAST]] > 1:
                gone[at:at + LEAST] = b"\1" * LEAST
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((i, len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("most", [repeats.MOST_CONTEXTS, 3])
def test_removal_matches_brute_force(spark, monkeypatch, most):
    # Made-up texts: shared passages at random places, near copies, periodic and short texts.
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", most)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdé fghij") for _ in range(n))
    passages = [prose(n) for n in (90, 101, 130, 300, 700)]
    texts = []
    for _ in range(60):
        parts = [prose(rng.randrange(200))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            parts += [p[a:] if rng.random() < 0.3 else p, prose(rng.randrange(150))]
        texts.append("".join(parts))
    texts += [texts[0], texts[1][:150] + "X" + texts[1][151:], "ab" * 150, "x" * 99, "y" * 101, "z" * 100, None, "", prose(70_000)]
    found = repeats.remove_repeats(documents(spark, texts, first=1, spans=2), LEAST).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == brute_force(texts)


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
