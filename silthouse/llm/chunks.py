"""Word-level tokenization cache for byte-level BPE with the standard split pattern.

Texts are split into chunks with NumPy, only where that pattern always ends a match. Concatenating
the chunks' token IDs therefore gives the IDs of the full text, and most chunks are cache hits.
"""

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from silthouse.llm.tasks import release_memory
from silthouse.llm.texts import TextBuffer, list_array

# Pre-tokenization pattern. BPE only merges bytes within a single match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
TOKENIZING_BATCH_BYTES = 8 * 2**20
MAX_CACHED_CHUNKS = 400_000
_CHUNKS_PER_CALL = 10_000

# The characters with Unicode's White_Space property.
_ASCII_SPACES = "\t\n\v\f\r "
_OTHER_SPACES = (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_OTHER, _LETTER, _SPACE, _BEYOND_ASCII = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*ascii_letters.encode()]], _BYTE_CLASSES[[*_ASCII_SPACES.encode()]] = (
    _LETTER,
    _SPACE,
)
_BYTE_CLASSES[0x80:] = _BEYOND_ASCII
_SPACE_ENDINGS = [int.from_bytes(space.encode()[-2:]) for space in _OTHER_SPACES]


def read_tokenizer_file(name: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


class ChunkEncoder:
    """Encodes texts chunk by chunk, with a bounded cache of the most frequently used chunks."""

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], pa.ListArray],
        max_known: int = MAX_CACHED_CHUNKS,
    ):
        self._encode = encode_chunks
        self._max_known = max_known
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for null."""
        texts = TextBuffer.of(column)
        boundaries = find_chunk_boundaries(texts)
        cache_indices = self._learn(TextBuffer(texts.data, boundaries).to_arrow())
        ids = self._ids.take(cache_indices)
        self._forget()
        release_memory()
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.bounds)],
            ids.values,
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any new chunks, and return the cache index of every input chunk."""
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks, cache_indices = (
            dict_array.dictionary,
            dict_array.indices.to_numpy()[num_cached:],
        )
        batch_starts = range(num_cached, len(self._chunks), _CHUNKS_PER_CALL)
        new_ids = (
            self._encode(self._chunks.slice(start, _CHUNKS_PER_CALL).to_pylist())
            for start in batch_starts
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        use_counts = np.bincount(cache_indices, minlength=len(self._chunks))
        use_counts[:num_cached] += self._uses
        self._uses = use_counts
        return cache_indices

    def _forget(self) -> None:
        """Evict the least frequently used chunks when over capacity. Long chunks weigh more."""
        weights = 1 + self._ids.value_lengths().to_numpy() // 16
        if weights.sum() > self._max_known:
            order = np.argsort(-self._uses, kind="stable")
            keep_indices = order[np.cumsum(weights[order]) <= self._max_known * 3 // 4]
            self._chunks, self._ids = self._chunks.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices]


def find_chunk_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return offsets of text bounds, whitespace runs, and ASCII non-letters after ASCII letters."""
    byte_classes = _BYTE_CLASSES.take(texts.data)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary[1:-1] = (before != _SPACE) & (after == _SPACE) | (before == _LETTER) & (
        after == _OTHER
    )
    ambiguous_offsets = (
        np.flatnonzero((before == _BEYOND_ASCII) & (after == _SPACE)) + 1
    )
    preceding_bytes = (
        texts.data[ambiguous_offsets - 2].astype(np.int32) << 8
        | texts.data[ambiguous_offsets - 1]
    )
    is_boundary[ambiguous_offsets[np.isin(preceding_bytes, _SPACE_ENDINGS)]] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
