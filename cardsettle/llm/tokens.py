"""Byte-level BPE encoding inside tasks, with a vocabulary file given by path."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from pyspark import Broadcast, SparkContext

# The pattern that splits text before the vocabulary's merges apply.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Id that ends a document; the vocabulary leaves it free.
END_OF_TEXT = 50256


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the English vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def share_vocabulary(context: SparkContext, path: str | None = None) -> Broadcast:
    """The vocabulary file's content (under 1 MB) for all tasks, so only the driver needs the file."""
    with open(vocabulary_file(path), "rb") as file:
        return context.broadcast(file.read())


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def encoder(vocabulary: Broadcast) -> tiktoken.Encoding:
    """The encoder of a shared vocabulary, built once per Python worker."""
    return _encoding(vocabulary.value)
