import random
import re

from markbook.llm.secrets import RULES, listed, scan_secrets, trigram_query

from tests.llm.helpers import documents


def plain_scan(text):
    spans = []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        spans += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text or "", re.A)
                  if len(m[group]) >= least]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))


def test_spans_match_a_plain_scan(spark):
    # All of these credentials are made up for the test.
    rng = random.Random(3)
    parts = ["password=", 'API_KEY": "', "token ", "secret=short ", "= 'abcdefghijklmnop'", "AKIA" + "Q7" * 8 + " ",
             "AKIA12 ", "0123456789abcdef0", "deadbeef ", "é😀 ", "ghp_" + "aB3" * 12 + " ", "xoxb-1234567890ab ",
             "-----BEGIN RSA PRIVATE KEY-----", "token=secret:abcdefghijklmnopq ", "passwd : ", "hunter2hunter2 ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(150)]
    texts += [None, "", "no secrets here", "x" * 100_000 + parts[7], parts[7]]
    docs = documents(spark, texts, spans="clash", rules=1)
    found = scan_secrets(docs).select("doc_id", listed("spans").alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: plain_scan(t) for i, t in enumerate(texts)}
    twice = scan_secrets(docs.union(docs).selectExpr("nullif(doc_id, 3) AS doc_id", "text"))
    assert twice.count() == 2 * len(texts)


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert trigram_query("[0-9a-f]{16,}") == []
    assert trigram_query("(token|pass)=") == [["ass", "pas", "ss="], ["en=", "ken", "oke", "tok"]]
    assert trigram_query("(token|[0-9]+)x") == []
    assert ["ken", "oke", "tok"] in trigram_query(RULES["assign"][0])
    assert len(trigram_query(RULES["assign"][0])) == 6


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
