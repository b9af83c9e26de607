"""Per-task suffix selection and sorting for detecting repeated passages.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its
minimizer, the gram with the smallest hash (Roberts et al., 2004), so equal windows have their
anchors at the same offset. Only suffixes that start at an anchor need sorting, as each represents
the windows around it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from silthouse.llm.texts import TextBuffer, concat_ranges, run_starts

MIN_LENGTH, MAX_LENGTH = 16, 2**15

_WORD_BYTES = 8
_WINDOWS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**17 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Each anchor's text index, gram hash and position, and the byte range its windows cover."""

    rows: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def gram_bytes(length: int) -> int:
    """Return a gram size large enough to make chance repeats rare, yet small enough for few anchors."""
    return min(32, 2 ** ((length // 2).bit_length() - 1))


def find_anchors(texts: TextBuffer, length: int) -> Anchors:
    """Return the anchors of all windows that lie within a single text, in order."""
    chunk_starts = range(0, len(texts.data) - length + 1, _WINDOWS_PER_CHUNK)
    chunks = [_find_chunk_anchors(texts.data, start, length) for start in chunk_starts]
    window_starts, positions, hashes = np.concatenate(
        [np.zeros((3, 0), np.int64), *chunks], axis=1
    )
    unique = run_starts(positions)
    window_starts = window_starts[unique]
    positions = positions[unique]
    hashes = hashes[unique]
    ends = np.append(window_starts, len(texts.data))[1:] - 1 + length
    rows = np.searchsorted(texts.bounds, positions, side="right") - 1
    text_starts = texts.bounds[rows]
    starts, ends = np.maximum(window_starts, text_starts), np.minimum(
        ends, texts.bounds[rows + 1]
    )
    fields = (
        rows,
        hashes,
        positions - text_starts,
        starts - text_starts,
        ends - text_starts,
    )
    return Anchors(*(field[ends - starts >= length] for field in fields))


def repeated_windows(
    contexts: Sequence[bytes], anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of contexts with a repeated window, and each repeat's start and end.

    A context is the bytes covered by an anchor's windows; ``anchor_offsets`` locates the anchor in
    each. Two windows are equal if their suffixes match far enough from the anchor, and the reversed
    bytes before it match for the remainder. Each kind of match is a contiguous run in a sort order.
    """
    count = len(contexts)
    max_offset = length - gram_bytes(length)
    pairs = list(zip(contexts, anchor_offsets.tolist(), strict=True))
    suffix_rank, suffix_lcp = _ranks_and_lcp(
        [text[pos:] for text, pos in pairs], length
    )
    prefix_rank, prefix_lcp = _ranks_and_lcp(
        [text[:pos][::-1] for text, pos in pairs], max_offset
    )
    min_offsets = (
        anchor_offsets + length - np.fromiter(map(len, contexts), np.int64, count)
    )
    starts = np.zeros(count, np.int64)
    ends = np.zeros(count, np.int64)
    for offset in range(max_offset + 1):
        candidates = np.flatnonzero(
            (min_offsets <= offset) & (offset <= anchor_offsets)
        )
        suffix_group = np.cumsum(suffix_lcp < length - offset)[suffix_rank[candidates]]
        prefix_group = np.cumsum(prefix_lcp < offset)[prefix_rank[candidates]]
        repeated = candidates[
            pd.Index(suffix_group << 32 | prefix_group).duplicated(keep=False)
        ]
        # All windows of a context overlap its anchor, so they merge into a single span.
        starts[repeated] = anchor_offsets[repeated] - offset
        ends[repeated] = np.maximum(ends[repeated], starts[repeated] + length)
    matches = np.flatnonzero(ends)
    return matches, starts[matches], ends[matches]


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows (Bentley and Sedgewick, 1997).

    Each pass partitions all unsorted ranges into rows less than, equal to and greater than a pivot
    in one column. Only rows equal to the pivot advance to the next column, so columns known to
    match are never compared again.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([0]), np.array([len(keys)]), np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts, sizes, depths = (
            starts[is_unsorted],
            sizes[is_unsorted],
            depths[is_unsorted],
        )
        positions, range_ids = concat_ranges(starts, sizes), np.repeat(
            np.arange(len(sizes)), sizes
        )
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        masks = [values < pivots, values == pivots, values > pivots]
        part_sizes = np.array(
            [np.bincount(range_ids[mask], minlength=len(sizes)) for mask in masks]
        )
        part_starts = starts + np.cumsum(part_sizes, axis=0) - part_sizes
        starts, sizes = part_starts.ravel(), part_sizes.ravel()
        order[concat_ranges(starts, sizes)] = np.concatenate(
            [rows[mask] for mask in masks]
        )
        depths = np.concatenate([depths, depths + 1, depths])
    return order


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _find_chunk_anchors(data: np.ndarray, start: int, length: int) -> np.ndarray:
    """Return the first window start, position and hash of each anchor in a chunk of windows."""
    data = data[start : start + _WINDOWS_PER_CHUNK + length - 1]
    gram = gram_bytes(length)
    hashes = _mix_hash(np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1))
    for step in (step for step in (_WORD_BYTES, 2 * _WORD_BYTES) if step < gram):
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered, grams_per_window = 1, length - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    window_starts = run_starts(minimizers)
    positions = (minimizers[window_starts] & _POSITION_MASK).astype(np.int64)
    return np.array(
        [start + window_starts, start + positions, hashes[positions].view(np.int64)]
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _ranks_and_lcp(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each zero-padded string's rank, and the longest common prefix (LCP) array by rank."""
    # Pad by at least one byte, used as a sentinel where even equal strings are marked as different.
    width = (width // _WORD_BYTES + 1) * _WORD_BYTES
    matrix = np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
    order = multikey_quicksort(matrix.view(">u8").astype(np.uint64))
    matrix = matrix[order]
    differs = matrix[1:] != matrix[:-1]
    differs[:, -1] = True
    return np.argsort(order), np.append(0, differs.argmax(axis=1))
