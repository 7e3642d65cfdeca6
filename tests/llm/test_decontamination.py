import random

from markbook.llm.decontamination import Index, benchmark_matches
from markbook.llm.wordhash import words

from tests.llm.helpers import documents


def test_edited_copies_are_found(spark):
    # Made-up words; items of 6 to 60 words are planted whole and with edits in every seventh word.
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 5)))
    items = [[word() for _ in range(n)] for n in (6, 9, 15, 20, 30, 60) for _ in range(8)]
    texts, planted = [], []
    for number, item in enumerate(items):
        copy = list(item)
        for at in range(3, len(item) - 1, 7) if len(item) >= 15 else ():
            copy[at:at + 1] = rng.choice([[], [word() + "x"], [copy[at], "new"]])
        for version in (item, copy):
            before = [word() for _ in range(rng.randrange(200))]
            texts.append(" ".join([*before, *version, *(word() for _ in range(rng.randrange(200)))]).replace("a", "A"))
            planted.append((len(texts) - 1, number, len(before), version == item))
    clean = len(texts)
    texts += [" ".join(word() for _ in range(300)) for _ in range(60)] + [None, "", " ".join(items[-1][:20])]
    benchmark = spark.createDataFrame(
        [*((i, " ".join(x)) for i, x in enumerate(items)), (900, None), (901, ""), (902, "a b"), (3, " ".join(items[3]))],
        "item_id long, text string")
    found = benchmark_matches(documents(spark, texts, item_id=1, edits=2), benchmark).collect()
    places = {(r.doc_id, r.item_id): r for r in found}
    assert all(places[d, i].first_word == at and places[d, i].edits == 0 for d, i, at, same in planted if same)
    missed = [p for p in planted if p[:2] not in places]
    assert len(missed) <= 0.05 * len(planted)
    assert not [r for r in found if r.doc_id >= clean]
    assert benchmark_matches(documents(spark, []), benchmark).count() == 0
    assert benchmark_matches(documents(spark, texts), benchmark.where("false")).count() == 0


def test_item_of_one_repeated_word(spark):
    # Made-up text: all windows of the item are the same.
    benchmark = spark.createDataFrame([(1, "la " * 20)], "item_id long, text string")
    found = benchmark_matches(documents(spark, ["before " + "la " * 20 + "after", "la la la"]), benchmark)
    assert [(r.doc_id, r.item_id, r.edits) for r in found.collect()] == [(0, 1, 0)]


def test_copies_at_the_edit_limit_are_found_at_every_length(spark):
    # Made-up words; each copy has one edit for every five words of its item, at random places.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    lengths = [n for n in (5, 7, 9, 10, 14, 15, 19, 20, 30) for _ in range(60)]
    items, texts = [[word() for _ in range(n)] for n in lengths], []
    for item in items:
        copy = [[w] for w in item]
        for at in rng.sample(range(len(item)), len(item) // 5):
            copy[at] = rng.choice([[], [word()], [item[at], word()]])
        texts.append(" ".join([*(word() for _ in range(30)), *sum(copy, []), *(word() for _ in range(30))]))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {r.doc_id for r in benchmark_matches(documents(spark, texts), benchmark).collect() if r.doc_id == r.item_id}
    missed = [n for i, n in enumerate(lengths) if i not in found]
    assert not [n for n in missed if n < 20]
    assert len(missed) <= 2, missed


def test_short_items_are_found_word_for_word(spark):
    # Made-up texts.
    benchmark = spark.createDataFrame([(1, "Grey owl"), (2, "seven"), (3, "a b c d"), (4, " ")], "item_id long, text string")
    docs = documents(spark, ["the grey owl and the grey  OWL", "grey old owl", "x seven", "a b d", None])
    found = benchmark_matches(docs, benchmark, least_words=1).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in found) == [(0, 1, 1, 2), (0, 1, 5, 6), (2, 2, 1, 1)]
    assert benchmark_matches(docs, benchmark).count() == 0


def test_shared_introduction_leads_only_to_items_that_can_match():
    # Made-up benchmark: 20,000 items begin with the same 25 words, and each goes on with words of its own.
    intro = " ".join(f"intro{i}" for i in range(25))
    item = lambda n: f"{intro} " + " ".join(f"own{n}x{i}" for i in range(10))
    index = Index([(n, item(n)) for n in range(20_000)])
    edited = item(7).replace("intro3 ", "").replace("own7x4", "other")
    for text, wanted in ((f"before {edited} after", [7]), (f"{intro} and nothing else", []), (item(19_999), [19_999])):
        document = words(text)
        meetings = index.meetings(document)
        assert {number for number, _ in meetings} == set(wanted)
        assert [m[0] for m in index.matches(document, meetings)] == wanted
