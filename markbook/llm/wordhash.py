"""Vectorised hashing of words and word shingles with numpy, used inside tasks.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased.  A polynomial hash
over the whole buffer gives every substring's hash from two prefix sums.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20_240_229)
BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = {"up": _powers(BASE, 1 << 16), "down": _powers(INVERSE, 1 << 16)}


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; longer texts than the kept tables get their own."""
    if n <= len(_tables["up"]):
        return _tables["up"], _tables["down"]
    return _powers(BASE, n), _powers(INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_bounds(data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by single spaces, with each word's start and end in that buffer."""
    joined = b" ".join(data.lower().split())
    if not joined:
        return joined, np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate(([0], gaps + 1)), np.append(gaps, len(joined))


def span_hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``joined[start:end]``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _tables_for(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(BYTE[np.frombuffer(joined, np.uint8)] * up[: len(joined)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(text: str) -> np.ndarray:
    return span_hashes(*word_bounds(text.encode("utf-8", "surrogatepass")))


def shingles(text: str, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted; of the whole text if shorter."""
    joined, starts, ends = word_bounds(text.encode("utf-8", "surrogatepass"))
    if len(starts) > size:
        starts, ends = starts[: 1 - size], ends[size - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(span_hashes(joined, starts, ends))
