"""Word n-gram (shingle) sets, encoded as 63-bit hashes that also define their global order."""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from silthouse.llm.tasks import map_column
from silthouse.llm.texts import (
    list_array,
    sizes_to_offsets,
    run_starts,
    struct_array,
    split_words,
)

_HASH_UPPER_BOUND = 2**63
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    text: Column | str, width: int, fragments: int, limit: int | None = None
) -> Column:
    """Return a struct describing a text's distinct ``width``-word shingles, with A-Z lowercased.

    A text with fewer words yields one shingle, and a text without words yields none. ``size`` is
    the set's cardinality and ``digest`` is its fingerprint. ``segments`` holds the set partitioned
    into ``fragments`` equal hash ranges, or only the first ``limit`` segments if given.
    """
    borders = np.array(
        [_HASH_UPPER_BOUND * n // fragments for n in range(fragments + 1)], np.uint64
    )
    build = partial(
        _build_shingle_structs, width=width, borders=borders[: (limit or fragments) + 1]
    )
    return map_column(
        build, "size LONG, digest BINARY, segments ARRAY<ARRAY<LONG>>", text
    )


def _build_shingle_structs(
    column: pa.Array, width: int, borders: np.ndarray
) -> pa.Array:
    sets = _sorted_shingle_sets(column, width)
    offsets = np.array([shingles.searchsorted(borders) for shingles in sets])
    values = np.concatenate(
        [hashes[:end] for hashes, end in zip(sets, offsets[:, -1], strict=True)]
    )
    segments = list_array(
        sizes_to_offsets(np.diff(offsets).ravel()), values.view(np.int64)
    )
    return struct_array(
        size=[*map(len, sets)],
        digest=[blake2b(shingles, digest_size=16).digest() for shingles in sets],
        segments=list_array(np.arange(len(sets) + 1) * (len(borders) - 1), segments),
    )


def _sorted_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(column))
    vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so shingles never cross into the next and a short text fills one shingle.
    counts = words.count()
    starts = sizes_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.rows)) + words.rows * width] = word_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        hashes = (
            hashes ^ (hashes >> np.uint64(32)) ^ padded[step:][: len(hashes)]
        ) * _HASH_MULTIPLIER
    hashes >>= np.uint64(1)
    sizes = np.maximum(counts - width + 1, counts > 0)
    ordered = (
        np.sort(hashes[pos : pos + size])
        for pos, size in zip(starts, sizes, strict=False)
    )
    return [shingles[run_starts(shingles)] for shingles in ordered]
