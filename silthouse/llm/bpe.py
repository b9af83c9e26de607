"""Byte-level BPE column expressions for encoding, decoding and editing already encoded text."""

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.llm.chunks import (
    TOKEN_IDS_TYPE,
    SPLIT_PATTERN,
    TOKENIZING_BATCH_BYTES,
    ChunkEncoder,
    read_tokenizer_file,
    find_chunk_boundaries,
)
from silthouse.llm.prefix_table import PrefixTable, Vocabulary
from silthouse.llm.tasks import BATCH_BYTES, map_column, map_partitions, split_batches
from silthouse.llm.texts import TextBuffer, list_array, sizes_to_offsets


class BytePairCodec:
    """A BPE tokenizer defined by a rank file, without special tokens.

    A ``PrefixTable`` encodes each match of the split pattern separately, in linear time. Rows are
    processed independently with no shuffle, so duplicate rows produce identical output.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        self._ranks = spark.sparkContext.broadcast(read_tokenizer_file(rank_file))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs (empty for null or empty text). Invalid UTF-8 round-trips."""
        ranks = self._ranks
        return map_column(
            lambda texts: _get_codec(ranks.value).chunks.encode(texts),
            "array<int>",
            text,
            batch_bytes=TOKENIZING_BATCH_BYTES,
            once=True,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Return null for a null array or any null or unknown ID."""
        ranks = self._ranks
        return map_column(
            lambda id_lists: _get_codec(ranks.value).decode(id_lists), "binary", ids
        )

    def round_trip(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, token ``ids`` and ``decoded`` bytes for verification.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        ranks = self._ranks

        def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            codec = _get_codec(ranks.value)
            for doc_ids, texts in (batch.columns for batch in batches):
                encoded = pa.record_batch(
                    {"doc_id": doc_ids, "ids": codec.chunks.encode(texts)}
                )
                for doc_id, ids in (
                    sub_batch.columns
                    for sub_batch in split_batches([encoded], BATCH_BYTES)
                ):
                    yield {"doc_id": doc_id, "ids": ids, "decoded": codec.decode(ids)}

        texts_df = docs.select(F.col(id_column).cast("long"), text_column)
        output_schema = "doc_id LONG, ids ARRAY<INT>, decoded BINARY"
        return map_partitions(
            texts_df, encode_and_decode, output_schema, TOKENIZING_BATCH_BYTES
        )

    def splice(
        self, ids: Column | str, start: Column, end: Column, text: Column
    ) -> Column:
        """Replace the bytes from ``start`` to ``end`` with ``text`` and return the new token IDs.

        Only words affected by the edit are re-encoded. Offsets that are null or past the end refer
        to the end of the text, which appends. Null ``ids`` and null ``text`` are treated as empty.
        """
        ranks = self._ranks

        def splice_batch(*columns: pa.Array) -> pa.Array:
            edits = zip(*[column.to_pylist() for column in columns], strict=True)
            spliced = [_get_codec(ranks.value).splice(*edit) for edit in edits]
            return pa.array(spliced, TOKEN_IDS_TYPE)

        return map_column(
            splice_batch, "array<int>", ids, start, end, text.cast("binary")
        )


class _CachedCodec:
    """Tokenizer state for a rank file, cached across tasks in each Python worker."""

    def __init__(self, content: bytes):
        self.vocabulary = Vocabulary.parse(content)
        self.chunks = ChunkEncoder(
            lambda chunks: pa.array(map(self._encode_chunk, chunks), TOKEN_IDS_TYPE)
        )
        self._pieces = regex.compile(SPLIT_PATTERN).findall

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing null sentinel for unknown IDs."""
        tokens = self.vocabulary.tokens
        return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            id_lists.is_valid(), pc.binary_join(list_array(offsets, tokens), b""), None
        )

    def splice(
        self,
        ids: list | None,
        start: int | None,
        end: int | None,
        replacement: bytes | None,
    ):
        ids = ids or []
        tokens = [self.vocabulary.tokens[rank] for rank in ids]
        original = b"".join(tokens)
        start = len(original) if start is None else min(max(start, 0), len(original))
        end = len(original) if end is None else min(max(end, start), len(original))
        # A boundary depends on the two bytes before it and one after, so low and high stay valid.
        boundaries = find_chunk_boundaries(TextBuffer.of(pa.array([original])))
        low = boundaries[boundaries < start].max(initial=0)
        high = boundaries[boundaries > end + 1].min(initial=len(original))
        token_start, token_end = np.searchsorted(
            sizes_to_offsets([*map(len, tokens)]), [low, high]
        )
        reencoded_ids = self._encode_chunk(
            original[low:start] + (replacement or b"") + original[end:high]
        )
        return ids[:token_start] + reencoded_ids + ids[token_end:]

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        ids, vocabulary = [], self.vocabulary
        for match in self._pieces(chunk.decode(errors="surrogateescape")):
            piece = match.encode(errors="surrogateescape")
            # Use an exact vocabulary match directly, even if BPE merges would not produce it.
            if (token_id := vocabulary.ranks.get(piece)) is None:
                ids += PrefixTable(vocabulary, piece).tokens()
            else:
                ids.append(token_id)
        return ids


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> _CachedCodec:
    return _CachedCodec(content)
