"""The byte-level BPE tokenizer, loaded once in each Python process."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The same vocabulary for the slower tokenizer, which takes runs of any length.
FULL_FILE = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
# How this vocabulary splits a text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load(folder: str | None = None) -> tiktoken.Encoding:
    """The encoding in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _load_full(folder: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], FULL_FILE))


def encode(text: str, folder: str | None = None) -> np.ndarray:
    """Token ids of a whole text; the end-of-text string is its own token.

    The fast tokenizer refuses a text with a run of about a million blanks or letters; the slow
    one gives the same ids for it.
    """
    try:
        return load(folder).encode_to_numpy(text, allowed_special={END_OF_TEXT})
    except ValueError:
        return np.array(_load_full(folder).encode(text, add_special_tokens=False).ids, np.uint32)
