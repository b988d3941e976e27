"""Token ids from the vocabulary file of a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re

import numpy as np

# The split pattern that byte-level BPE vocabularies of this kind are made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space overflow the stack of the faster library.
LONGEST_BLANK = 100_000


class ByteLevelTokens:
    """Encodes texts with the vocabulary of a ``tokenizers`` byte-level BPE file.

    tiktoken gives the same ids as the file's own library in a quarter of the
    time; only texts with very long runs of white space go through the latter.
    With ``match_added`` the file's added tokens get their own ids wherever a
    text holds them; otherwise their strings are text like any other.
    """

    def __init__(self, vocabulary: str, match_added: bool):
        import tiktoken

        # Byte-level files write each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        described = json.loads(vocabulary)
        added = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in described["model"]["vocab"].items() if word not in added}
        self.vocabulary, self.match_added, self.own_library = vocabulary, match_added, None
        self.allowed = "all" if match_added else set()
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.token_bytes = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for word, i in ranks.items():
            self.token_bytes[i] = word

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= LONGEST_BLANK and any(m.end() - m.start() >= LONGEST_BLANK for m in re.finditer(r"\s+", text)):
            return self._ids_of_own_library(text)
        return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())

    def _ids_of_own_library(self, text: str) -> np.ndarray:
        if self.own_library is None:
            from tokenizers import Tokenizer

            self.own_library = Tokenizer.from_str(self.vocabulary)
            self.own_library.encode_special_tokens = not self.match_added
        return np.array(self.own_library.encode(text, add_special_tokens=False).ids, np.uint32)
