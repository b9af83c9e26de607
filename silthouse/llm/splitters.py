"""Sort keys and splitters for range-partitioning suffixes.

A suffix represents all the windows around its anchor, and its key starts with its leading gram.
When that key is a prefix of a splitter's key, the windows are split in half by their offset before
the anchor, and each half's key is extended with the additional bytes its windows share. As a
result, only suffixes with hot keys are split, and equal windows always get equal keys.
"""

import struct
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

from silthouse.llm.suffixes import gram_bytes

MAX_CACHED_CONTEXTS = 200_000


class Suffix(NamedTuple):
    """The suffix at an anchor. Its windows cover ``context``, starting ``before`` bytes earlier."""

    doc: int
    variant: int
    start: int
    before: int
    context: bytes

    def covers(self, other: Self) -> bool:
        """Return whether this context's byte range contains that of ``other`` in the same text."""
        max_offset = len(self.context) - len(other.context)
        return self[:2] == other[:2] and 0 <= other.start - self.start <= max_offset


class Branch(NamedTuple):
    """A suffix's windows that start ``low`` to ``high`` bytes before the anchor, and their key."""

    suffix: Suffix
    key: bytes
    low: int
    high: int

    @classmethod
    def root(cls, suffix: Suffix, length: int) -> Self:
        gram = gram_bytes(length)
        return cls(
            suffix,
            suffix.context[suffix.before : suffix.before + gram],
            0,
            length - gram,
        )

    def halves(self, length: int) -> Iterator[Self]:
        """Split the branch in two and yield each half that contains a window."""
        doc, variant, start, anchor, context = self.suffix
        middle = (self.low + self.high) // 2
        end = anchor + length
        for low, high, key_extension in (
            (self.low, middle, b">" + context[end - self.high : end - middle]),
            (
                middle + 1,
                self.high,
                b"<" + context[anchor - middle - 1 : anchor - self.low],
            ),
        ):
            before = min(high, anchor)
            if len(subcontext := context[anchor - before : end - low]) >= length:
                suffix = Suffix(
                    doc, variant, start + anchor - before, before, subcontext
                )
                yield Branch(suffix, self.key + key_extension, low, high)

    def leaf(self, length: int) -> Self:
        """Return one window, its location appended to its key so splitters can break ties."""
        if self.low < self.high:
            return next(self.halves(length)).leaf(length)
        return self._replace(key=self.key + struct.pack("<3q", *self.suffix[:3]))


class DuplicateContextTracker:
    """Flags a context's third and later occurrences, which are known repeats and need no sorting.

    A splitter may be one of them, so a bucket is not guaranteed to receive its lower splitter.
    """

    def __init__(self):
        self._seen = Counter()

    def __call__(self, context: bytes, depth: int = 0) -> bool:
        if len(self._seen) >= MAX_CACHED_CONTEXTS:
            self._seen.clear()
        self._seen[context, depth] += 1
        return self._seen[context, depth] > 2


class Splitters:
    """The boundary windows that start each key range. A range is hashed into ``parts`` buckets."""

    def __init__(self, leaves: Sequence[Branch], length: int, parts: int = 1):
        self.length = length
        self.buckets = (len(leaves) + 1) * parts
        self._parts = parts
        self._keys = [leaf.key for leaf in leaves]
        self._windows = [leaf.suffix for leaf in leaves]

    @classmethod
    def from_sample(
        cls, sample: Sequence[Suffix], length: int, step: int, parts: int
    ) -> Self:
        """Choose every ``step``-th suffix of a sample, in key order, as a splitter.

        A splitter that falls among a hot gram's suffixes splits them, creating more branches. The
        sample is routed the same way, and splitters are reselected until the ranges are balanced.
        """
        branches = [Branch.root(suffix, length) for suffix in sample]
        leaves, seen_states = [], set()
        while True:
            route, is_redundant = cls(leaves, length).route, DuplicateContextTracker()
            routed = [
                pair for branch in branches for pair in route(branch, is_redundant)
            ]
            bucket_sizes = Counter(bucket for bucket, _ in routed if bucket is not None)
            state = len(leaves), bucket_sizes.total()
            if (
                max(bucket_sizes.values(), default=0) <= 2 * step
                or state in seen_states
            ):
                return cls(leaves, length, parts)
            seen_states.add(state)
            branches = [branch for bucket, branch in routed if bucket is not None]
            ordered = sorted(
                (branch.leaf(length) for branch in branches), key=lambda x: x.key
            )
            leaves = ordered[step::step]

    def route(
        self, branch: Branch, is_redundant: DuplicateContextTracker
    ) -> Iterator[tuple[int | None, Branch]]:
        """Yield (bucket, branch) pairs, splitting only as needed. Bucket is None if redundant."""
        index = bisect_left(self._keys, branch.key)
        if is_redundant(branch.suffix.context, len(branch.key)):
            yield None, branch
        elif index == len(self._keys) or not self._keys[index].startswith(branch.key):
            yield self._bucket(index, branch), branch
        elif branch.low == branch.high:
            index = bisect_right(self._keys, branch.leaf(self.length).key)
            yield self._bucket(index, branch), branch
        else:
            for half in branch.halves(self.length):
                yield from self.route(half, is_redundant)

    def behind(self, bucket: int) -> Sequence[Suffix]:
        """Return the window at a bucket's lower boundary and the preceding splitter.

        The two may be equal with nothing routed between them, so no other bucket compares them.
        """
        range_index = bucket // self._parts
        return self._windows[max(0, range_index - 2) : range_index]

    def beyond(self, bucket: int) -> Sequence[Suffix]:
        """Return the first window past a bucket's upper boundary, if any."""
        range_index = bucket // self._parts
        return self._windows[range_index : range_index + 1]

    def _bucket(self, range_index: int, branch: Branch) -> int:
        return range_index * self._parts + zlib.crc32(branch.key) % self._parts
