"""Text batches as flat NumPy arrays, for vectorized processing without a per-word Python loop."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 bytes of many texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


@dataclass(frozen=True)
class TextParts:
    """Dictionary-encoded words, lines or other parts of a batch of texts, in order.

    Part ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``. ``texts`` is the number
    of texts in the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    texts: int

    @classmethod
    def of(cls, lists: pa.Array) -> Self:
        """Build from one list of strings per text, skipping those that are only ASCII whitespace."""
        encoded = lists.flatten().dictionary_encode()
        is_nonblank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        codes = encoded.indices.to_numpy()
        rows = pc.list_parent_indices(lists).to_numpy()
        mask = is_nonblank[codes]
        return cls(encoded.dictionary, codes[mask], rows[mask], len(lists))

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the parts of each text, optionally restricted to ``selection``."""
        return np.bincount(self.rows[selection], minlength=self.texts)


def split_words(column: pa.Array) -> TextParts:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). Nulls yield no words."""
    return TextParts.of(pc.ascii_split_whitespace(column.fill_null("")))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return np.flatnonzero(differs)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
