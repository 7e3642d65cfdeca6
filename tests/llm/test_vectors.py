import numpy as np
import pytest

from markbook.llm import vectors
from markbook.llm.vectors import near_vectors


def brute_force(vectors, cosine):
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i], float) / np.linalg.norm(vectors[i]) for i in good}
    links = {i: set() for i in range(len(vectors))}
    for a in good:
        links[a] = {b for b in good if a != b and unit[a] @ unit[b] >= cosine}
    return links


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(60, 64))
    rows = [*base.tolist()]
    for spread in (0.05, 0.2, 0.3):
        rows += (np.repeat(base[:20], 4, 0) + spread * rng.normal(size=(80, 64))).tolist()
    rows += [rows[0]] * 25 + [None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] * 64]
    table = spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int, v int")
    rows = [r.embedding for r in table.orderBy("vec_id").collect()]
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    links = brute_force(rows, 0.9)
    assert sorted(found) == list(range(len(rows)))
    total = sum(map(len, links.values()))
    assert all(found[i].n_links <= len(x) for i, x in links.items())
    assert sum(r.n_links for r in found.values()) >= 0.95 * total
    for i, r in found.items():
        assert r.kept == (r.component_id == i)
        assert all(found[j].component_id == r.component_id for j in links[i]) or not links[i] or r.n_links < len(links[i])
    assert near_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("shared", [0.0, 0.5, 0.8])
def test_pairs_just_above_the_limit_are_found(spark, monkeypatch, shared):
    # Most vectors are none of those that the rotations are learned from, as in any large table.
    monkeypatch.setattr(vectors, "TRAINING_ROWS", 200)
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(rng.normal(size=(2000, 63)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    # All vectors have a part in common, of this length; the rest decides on the cosine.
    cosine = (rng.uniform(0.9001, 0.92, size=(2000, 1)) - shared**2) / (1 - shared**2)
    other = cosine * one + np.sqrt(1 - cosine**2) * aside
    one, other = (np.column_stack([np.full(2000, shared), np.sqrt(1 - shared**2) * x]) for x in (one, other))
    rows = [(i, v) for i, v in enumerate([*one.tolist(), *other.tolist()])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    met = [found[i + 2000].component_id == i for i in range(2000)]
    assert sum(met) >= 0.9 * len(met)
    if not shared:
        assert sum(r.n_links for r in found.values()) <= 2 * len(met)


def test_every_length_is_searched(spark):
    rng = np.random.default_rng(6)
    pairs = rng.normal(size=(80, 32))
    rows = [*rng.normal(size=(200, 64)).tolist(), *pairs.tolist(), *(2.5 * pairs).tolist(), [1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [3.0, -1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.component_id, r.n_links) for r in near_vectors(table).collect()}
    assert all(found[280 + i] == (200 + i, 1) for i in range(80))
    assert [found[i] for i in range(360, 364)] == [(360, 2), (360, 2), (360, 2), (363, 0)]


def test_every_row_gives_one_row(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (4, None), (4, None)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [
        (0, 0, 0), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (4, 0, 4)]


def test_codes_that_differ_in_the_sign_bit():
    codes = np.array([[-1], [-(2**63)], [0], [3]])
    assert vectors._ones(codes).tolist() == [[64], [1], [0], [2]]
