"""Incremental byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, 2023). Each prefix therefore has exactly one valid last
token: the one compatible with the last token of the preceding bytes. Storing that token per prefix
means an append processes only the new bytes, and an edit only the nearby bytes.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import Self

import ahocorasick

_START = -1
_MAX_CACHED_PAIRS = 2**18


class Vocabulary:
    """A byte-level BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.may_follow = lru_cache(_MAX_CACHED_PAIRS)(self._may_follow)
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self._finder.make_automaton()

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, content.strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def occurrences(self, data: bytes) -> Iterator[tuple[int, tuple[int, int]]]:
        """Iterate over all token matches as ``(last_byte_index, (rank, length))``, by index."""
        return self._finder.iter(data.decode("latin-1"))

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether merging two tokens' bytes, lowest rank first, reproduces the same pair."""
        pair = [self.tokens[rank] for rank in (left, right) if rank != _START]
        parts = [bytes([value]) for value in b"".join(pair)]
        while len(parts) > 1:
            merge_ranks = [
                self.ranks.get(first + second, inf) for first, second in pairwise(parts)
            ]
            if (min_rank := min(merge_ranks)) == inf:
                break
            index = merge_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == pair


class PrefixTable:
    """Stores the bytes of a text and the last token of each prefix's encoding."""

    __slots__ = ("data", "last", "vocabulary")

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = bytearray()
        self.last = [_START]
        self.append(data)

    def append(self, suffix: bytes) -> None:
        last_tokens = self.last
        may_follow = self.vocabulary.may_follow
        # A token that ends in the appended bytes may start in the existing data.
        lookback = min(len(self.data), self.vocabulary.longest)
        self.data += suffix
        next_position = lookback
        tail = self.data[len(last_tokens) - 1 - lookback :]
        for position, (token, length) in self.vocabulary.occurrences(tail):
            if position == next_position and may_follow(last_tokens[-length], token):
                last_tokens.append(token)
                next_position += 1

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace the byte range ``[start, end)`` and return the number of recomputed entries.

        An entry depends only on the preceding entries within the maximum token length. Once that
        many consecutive entries after the edit are unchanged, all later ones can be reused.
        """
        suffix = self.data[end:]
        suffix_entries = self.last[end + 1 :]
        del self.data[start:], self.last[start + 1 :]
        self.append(replacement)
        offset, stride = 0, self.vocabulary.longest
        while offset < len(suffix):
            self.append(suffix[offset : offset + stride])
            offset += stride
            if self.last[-stride:] == suffix_entries[offset - stride : offset]:
                break
        self.data += suffix[offset:]
        self.last += suffix_entries[offset:]
        return len(replacement) + min(offset, len(suffix))

    def tokens(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes, or for all bytes by default."""
        end = len(self.data) if length is None else length
        token_ids = []
        token_bytes = self.vocabulary.tokens
        while end:
            token_ids.append(token := self.last[end])
            end -= len(token_bytes[token])
        return token_ids[::-1]
