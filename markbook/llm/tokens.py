"""Token ids of whole texts by byte-level BPE.

Texts are encoded from the vocabulary's rank file.  Its regular expression engine gives up on very
long runs of white space; such texts go through the slower library that reads the same vocabulary
from its JSON file.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the ranks, and the one special token of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def rank_file(name: str = RANKS) -> str:
    """A file of the tokenizer folder, which every machine has at TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """Read once by each worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(text: str, path: str) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers; ``path`` is the rank file, with the
    vocabulary's JSON file beside it."""
    try:
        return encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        whole = tokenizer(os.path.splitext(path)[0] + ".json")
        return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
