"""Numeric features of the passages of a text, used inside tasks."""

from __future__ import annotations

import numpy as np

from markbook.llm.wordhash import span_hashes, word_bounds

PASSAGE_WORDS = 128

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".",
          ",;:", "!", "?", "|", "#$%&*~^", "'\"-()", "/@_=<>\\{}[]+"]
KIND = np.full(256, len(_KINDS), np.int64)  # the rest: bytes of other scripts and control characters
for _i, _chars in enumerate(_KINDS):
    KIND[[ord(c) for c in _chars]] = _i
N_KINDS = len(_KINDS) + 1
WIDTH = N_KINDS + 5


def features(text: str) -> np.ndarray:
    """A row for each passage of PASSAGE_WORDS words; one row of zeros for a text without words.

    Shares of the kinds of characters, mean word length, how many words repeat their predecessor,
    how many occurred earlier in the text, the passage's length and whether it has any word.
    """
    data = text.encode("utf-8", "surrogatepass")
    joined, starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return np.zeros((1, WIDTH), np.float32)
    passages = -(-n // PASSAGE_WORDS)
    raw = np.frombuffer(data, np.uint8)
    # Words are looked up in the text itself, where case and line breaks are still there.
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    begins = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    cuts = np.append(begins[::PASSAGE_WORDS], len(raw))
    cuts[0] = 0
    at = np.repeat(np.arange(passages), np.diff(cuts))
    counts = np.bincount(at * N_KINDS + KIND[raw], minlength=passages * N_KINDS).reshape(passages, N_KINDS)
    hashes = span_hashes(joined, starts, ends)
    fresh = np.zeros(n)
    fresh[np.unique(hashes, return_index=True)[1]] = 1
    same = np.concatenate(([False], hashes[1:] == hashes[:-1])).astype(float)
    firsts = np.arange(0, n, PASSAGE_WORDS)
    size = np.diff(np.append(firsts, n))
    mean = lambda x: np.add.reduceat(x, firsts) / size
    return np.column_stack([counts / np.diff(cuts)[:, None], mean(ends - starts) / 10, mean(same),
                            1 - mean(fresh), size / PASSAGE_WORDS, np.ones(passages)]).astype(np.float32)
