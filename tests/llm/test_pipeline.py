import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from markbook.llm.tokens import rank_file

from tests.llm.helpers import documents


def test_every_stage_takes_effect(spark, tmp_path):
    # A made-up corpus: junk, copies, a leaked benchmark item and an invented credential.
    prose = [" ".join(f"w{(i * 31 + j * 7) % 997}x{j % 13}" for j in range(60 + i)) for i in range(80)]
    junk = ["$$$ BUY !!! " * (20 + i) for i in range(40)]
    item = "which of the seven rivers crosses the old border twice before it reaches the eastern sea"
    texts = prose + junk + [prose[0] + " end", prose[1] + " " + item, prose[2][:200] + " password=abcdefghijkl0 z", None, prose[3] + " " * 1_000_000 + prose[4]]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 80)) for i in range(120)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    rows = {r.doc_id: r for r in left.collect()}
    assert set(range(80)) - {0, 1} <= set(rows) and not set(range(80, 120)) & set(rows)
    assert len({0, 120} & set(rows)) == 1 and 121 not in rows
    assert rows[122].text.endswith(" [SECRET] z") and rows[122].n_chars == len(rows[122].text)

    decode = Tokenizer.from_file(rank_file("byte_bpe_50k.json")).decode
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).where("doc_id = 5").collect(), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4")
    assert decode(ids[:-1].tolist()) == texts[5]
