import numpy as np
import pytest
from tokenizers import Tokenizer

from markbook.llm import jobs, token_counts
from markbook.llm.packing import BITS, hilbert_position, pack_documents
from markbook.llm.tokens import encode, rank_file

from tests.llm.helpers import documents

TEXTS = ["One two  three.\n\nÉtude 12!", "", None, "<|endoftext|> x", "word " * 5000, "a　b \x1c c\x85", "x" * 3000,
         *["the same text again"] * 40, " " * 1_000_000, "\n" * 1_000_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(rank_file("byte_bpe_50k.json"))


def test_ids(tokenizer):
    for text in filter(None, TEXTS):
        assert encode(text, rank_file()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_curve_visits_neighbours():
    side = np.arange(8) << (BITS - 3)
    grid = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    along = grid[np.argsort(hilbert_position(grid))]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1 << (BITS - 3)).all()


def test_packing_round_trip(spark, tokenizer):
    rows = pack_documents(documents(spark, TEXTS, ids="clash", position=1), 64).collect()
    docs, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(docs.get(r.doc_id, []))
        docs.setdefault(r.doc_id, []).extend(ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert docs == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for number, pieces in sequences.items():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] == 64 or number == max(sequences)
    assert pack_documents(documents(spark, [])).count() == 0


def test_totals_follow_signed_batches(spark, tmp_path):
    state = str(tmp_path / "totals")
    assert token_counts.totals(spark, state).count() == 0
    docs = documents(spark, ["a b", "a b c", None]).drop("n_chars")
    old, new = (token_counts.count_tokens(docs, v) for v in ("1", "2"))
    token_counts.commit(token_counts.signed(old, 1), state, "load")
    token_counts.commit(token_counts.signed(old, 1), state, "load")
    read = lambda: sorted(tuple(r) for r in token_counts.totals(spark, state).collect())
    assert read() == [("s", "en", "1", 3, 5)]
    token_counts.commit(token_counts.signed(old, -1).union(token_counts.signed(new.where("doc_id = 1"), 1)), state, "recount")
    assert read() == [("s", "en", "2", 1, 3)]


def test_totals_cover_repeated_documents(spark, tmp_path, tokenizer):
    # The second source holds nothing but copies of the first one's texts.
    one = documents(spark, TEXTS)
    copies = one.selectExpr("doc_id + 1000 AS doc_id", "text", "lang", "'copies' AS source", "n_chars")
    one.union(copies).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS)
    found = sorted(tuple(r) for r in jobs.token_totals(spark, str(tmp_path)).collect())
    assert found == [(source, "en", "byte-bpe-50k", len(TEXTS), tokens) for source in ("copies", "s")]
