"""All addresses, names and numbers are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np

from markbook.llm import jobs, personal

from tests.llm.helpers import documents


def luhn_sum(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))


def plain_spans(text):
    """The strict kinds as they are defined, by one regular expression each."""
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(re.sub("[^0-9]", "", s)) <= 19 and luhn_sum(re.sub("[^0-9]", "", s)) % 10 == 0),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m.group()))


def test_strict_spans_match_their_definition():
    rng = random.Random(8)
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "@x.y", "1", "25", "255.1.2.3", "4111111111111111", "+1 (555) 010-9999", "é", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert personal.strict_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    begin = time.time()
    for run in ("a", "1", "1.", "+1", "a@", "A", "(", "1 ", "Aa "):
        text = run * (600_000 // len(run))
        personal.strict_spans(text)
        list(personal.loose_spans(text))
    assert time.time() - begin < 60


def test_reliabilities_are_recovered():
    # Five invented labelers, the last one wrong as often as right.
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.4
    right = np.array([0.95, 0.9, 0.8, 0.8, 0.5])
    votes = np.where(rng.random((20_000, 5)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = personal.estimate_reliabilities(patterns, counts.astype(float))
    # No judge can do better than one who knows how often each labeler is right.
    best = ((votes * np.log(right / (1 - right))).sum(1) + np.log(0.4 / 0.6) > 0) == truth
    majority = (votes.sum(1) > 0) == truth
    assert best.mean() > majority.mean() + 0.02
    assert ((chance[which.ravel()] > 0.5) == truth).mean() > best.mean() - 0.003
    weights = personal.fit_classifier(patterns, chance, counts.astype(float))
    assert ((votes @ weights[:-1] + weights[-1] > 0) == truth).mean() > best.mean() - 0.003


def test_query_on_small_corpus(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(12))
    texts = [f"{prose()} Mail a{i}.b@mail{i % 5}.example.com or call +1 (555) 010-{1000 + i} {prose()}" for i in range(60)]
    texts += [f"{prose()} phone 030 1234 {5000 + i}, ask for Anna Keller. {prose()}" for i in range(40)]
    texts += [f"{prose()} order {10**9 + 7919 * i} {prose()}" for i in range(40)] + [f"{prose()} token = {10**15 + 7 * i}" for i in range(40)]
    clean = len(texts)
    texts += [prose() for _ in range(40)] + ["", None, "xyz " * 100_000 + "10.0.0.1"]
    docs = documents(spark, texts, spans="clash", candidates=1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, r in found.items():
        strict = plain_spans(texts[i] or "")
        listed = ",".join(f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in strict)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in strict) for n in range(4)]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
    assert all("number:" in found[i].spans and "name:" in found[i].spans for i in range(60, 100))
    assert all(found[i].spans == "" for i in [*range(100, 180), *range(clean, clean + 42)])
    assert personal.find_personal_data(docs.where("false")).count() == 0
