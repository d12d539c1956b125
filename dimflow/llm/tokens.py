"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that a cut at single spaces would tear apart, or that ends a text.
RUN_OF_SPACE = re.compile(r"\s\s|\A\s|\s\Z")

#: Words whose ids are remembered between texts in one task.
MEMO = 300_000


def _byte_of_char() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder(dict):
    """Encodes texts; as a dict, remembers the ids (little-endian uint32 bytes) of words after a space."""

    def __init__(self, vocabulary: str):
        super().__init__()
        with open(vocabulary, encoding="utf-8") as f:
            described = json.load(f)
        self._special = special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._encode = self._encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) > MEMO:
            self.clear()
        self[word] = ids = self.packed(" " + word)
        return ids

    def packed(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian uint32. The strings of the vocabulary's added tokens get these tokens' ids."""
        if any(token in text for token in self._special):
            return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        if RUN_OF_SPACE.search(text):
            return self.packed(text)
        first, *rest = text.split(" ")  # a single space always begins a new word
        return self.packed(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a ``tokenizers`` JSON file, loaded once per process."""
    return Encoder(vocabulary)
