import zlib

from markbook.llm.sharding import best_fit_decreasing, shard_documents

from tests.llm.helpers import documents


def brute_force_best_fit(items, capacity):
    free, placed = [], {}
    for key, size in sorted(items, key=lambda x: (-x[1], x[0])):
        fitting = [(f, i) for i, f in enumerate(free) if f >= size]
        if not fitting:
            free.append(capacity)
            fitting = [(capacity, len(free) - 1)]
        i = min(fitting)[1]
        free[i] -= size
        placed[key] = i
    return placed


def test_tree_finds_the_tightest_bin():
    items = [(f"k{i}", (i * 7919) % 97 + 1) for i in range(400)]
    assert best_fit_decreasing(items, 100) == brute_force_best_fit(items, 100)


def test_shards_are_even_whole_and_gapless(spark):
    # Made-up texts: a third of the rows are copies of one, more than a shard holds.
    texts = [f"text {i} " + "x" * (i * 37 % 300) for i in range(400)] + ["copy " * 20] * 200 + [None, "", ""]
    rows = shard_documents(documents(spark, texts, size="clash", shard=1), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by_shard, by_text = {}, {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        by_shard.setdefault(r.shard, []).append(r)
        by_text.setdefault(data, set()).add(r.shard)
    sizes = [sum(r["size"] for r in x) for x in by_shard.values()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    assert all(len(s) == 1 for t, s in by_text.items() if not t.startswith(b"copy"))


def test_empty_table(spark):
    assert shard_documents(documents(spark, []), 4).count() == 0
