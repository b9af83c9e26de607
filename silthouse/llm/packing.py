"""Pack tokenized documents into training sequences using bounded-space online bin packing.

Each task keeps a fixed number of windows (bins) open and assigns each piece by best fit. When a
piece fits in none, the fullest window is emitted (Csirik and Johnson, 2001). Windows still open at
the end are merged across tasks with a bounded fan-in. Only these leftover windows are shuffled.
"""

import json
import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial, reduce
from itertools import batched
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silthouse.llm.chunks import (
    TOKENIZING_BATCH_BYTES,
    ChunkEncoder,
    read_tokenizer_file,
)
from silthouse.llm.tasks import map_partitions, workspace
from silthouse.llm.texts import list_array, sizes_to_offsets
from silthouse.session import materialize_measured

# Token ids are stored as little-endian unsigned 32-bit integers, readable with ``np.frombuffer``.
ID_TYPE = np.dtype("<u4")
# Number of tasks whose leftover windows are merged by a single task at the next level.
MERGE_FAN_IN = 16

_PIECES_TYPE = "ARRAY<STRUCT<doc_id: LONG, start: LONG, length: LONG, doc_tokens: LONG, offset: LONG>>"
_WINDOW_SCHEMA = (
    f"task INT, number LONG, leftover BOOLEAN, ids BINARY, pieces {_PIECES_TYPE}"
)
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        length: Maximum number of tokens in a sequence.
        open_windows: Maximum number of sequences a task keeps open at once.
        max_padding: Maximum unused capacity in an emitted window. A window with more is first
            filled by splitting the piece that did not fit. Set this to ``length`` to never split
            documents that fit in one sequence.
        end_id: Token id appended to every document.
    """

    length: int = 1024
    open_windows: int = 64
    max_padding: int = 8
    end_id: int = 0


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length])
        return head, Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
        )


@dataclass
class OpenWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill_from(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


class Packer:
    """Best-fit packer for one task. Keeps open windows fullest first and yields closed ones."""

    def __init__(self, packing: PackingConfig):
        self.packing, self.windows = packing, []

    def place(self, piece: Piece, limit: int | None = None) -> Iterator[OpenWindow]:
        length = self.packing.length
        free_space = attrgetter("room")
        while len(piece.ids):
            best_fit_index = bisect_left(self.windows, len(piece.ids), key=free_space)
            can_open = len(self.windows) < (limit or self.packing.open_windows)
            if best_fit_index < len(self.windows):
                window = self.windows.pop(best_fit_index)
            elif can_open or len(piece.ids) >= length:
                window = OpenWindow(length)
            elif (window := self.windows.pop(0)).room <= self.packing.max_padding:
                yield window
                continue
            piece = window.fill_from(piece)
            if window.room:
                insort(self.windows, window, key=free_space)
            else:
                yield window

    def drain(self) -> Iterator[OpenWindow]:
        """Repack the emptiest windows into the others until at most one exceeds ``max_padding``."""
        while len(self.windows) > 1:
            if self.windows[0].room <= self.packing.max_padding:
                yield self.windows.pop(0)
                continue
            for piece in self.windows.pop().pieces:
                yield from self.place(piece, limit=1)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: ``sequence_id`` (consecutive from 0), unpadded ``ids`` and
    ``pieces``. Every token belongs to exactly one piece, which records its ``doc_id``, ``start``
    in the document, ``length``, the document's token count (``doc_tokens``) and its ``offset`` in
    the sequence. At most one sequence needs more than ``max_padding`` tokens of padding.

    Each text is tokenized in full and followed by ``end_id``, so a null or empty text produces only
    that id. Special token strings are encoded as ordinary text.

    Rows with null ids and duplicate rows are packed like any other. Best-fit ties go to the least
    recently updated window. Other columns are not read, and empty input returns no rows.
    """
    if min(packing.length, packing.open_windows, fan_in - 1) < 1:
        raise ValueError(
            "packing needs a positive length, an open window and a fan-in of two"
        )
    definition = read_tokenizer_file(tokenizer_path)
    _require_byte_level(definition)
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column)).toDF(
        "doc_id", "text"
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    pack = partial(_pack_texts, definition=broadcast_definition, packing=packing)
    windows = map_partitions(texts, pack, _WINDOW_SCHEMA, TOKENIZING_BATCH_BYTES)
    levels = []
    while True:
        last_task = F.max(F.when(F.col("leftover"), F.col("task")))
        with workspace(docs.sparkSession):
            windows, metrics = materialize_measured(windows, last_task=last_task)
        levels.append(
            windows.filter("NOT leftover").withColumn("level", F.lit(len(levels)))
        )
        if metrics["last_task"] is None:
            return _numbered(reduce(lambda acc, df: acc.union(df), levels))
        num_tasks = math.ceil((metrics["last_task"] + 1) / fan_in)
        leftovers = windows.filter("leftover").repartitionById(
            num_tasks, F.col("task") % num_tasks
        )
        merge = partial(_pack_leftovers, packing=packing, is_last=num_tasks == 1)
        windows = map_partitions(
            leftovers.sortWithinPartitions("number", "task"), merge, _WINDOW_SCHEMA
        )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    id_bytes = ID_TYPE.itemsize
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    piece_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return pieces.withColumn("ids", piece_ids)


def _require_byte_level(definition: bytes) -> None:
    """Validate that the tokenizer is plain byte-level, as word-by-word tokenization requires."""
    config = json.loads(definition)
    pre_tokenizer = {"use_regex": True} | (config.get("pre_tokenizer") or {})
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    has_added_words = any(
        not token["special"] for token in config.get("added_tokens", [])
    )
    if (
        config.get("normalizer")
        or has_added_words
        or not expected.items() <= pre_tokenizer.items()
    ):
        raise ValueError(
            "packing needs a plain byte-level tokenizer with the usual split pattern"
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> ChunkEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(chunks: list[bytes]) -> pa.ListArray:
        words = [chunk.decode(errors="replace") for chunk in chunks]
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(encoded.word_ids, minlength=len(words))
        return list_array(
            sizes_to_offsets(token_counts), np.array(encoded.ids, np.int32)
        )

    return ChunkEncoder(encode)


def _pack_texts(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast[bytes],
    packing: PackingConfig,
) -> Iterator[dict]:
    def tokenize_documents() -> Iterator[Piece]:
        for batch in batches:
            encoded = _get_encoder(definition.value).encode(batch["text"])
            doc_ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(
                encoded.values.to_numpy().astype(ID_TYPE), doc_ends, packing.end_id
            )
            ids_per_doc = np.split(ids, doc_ends[:-1] + np.arange(1, len(doc_ends)))
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), ids_per_doc, strict=True
            ):
                # Copy the slice so that an open window does not keep the whole batch in memory.
                yield Piece(doc_id, 0, len(token_ids), token_ids.copy())

    return _pack(tokenize_documents(), packing, is_last=False)


def _pack_leftovers(
    batches: Iterator[pa.RecordBatch], packing: PackingConfig, is_last: bool
) -> Iterator[dict]:
    def deserialize_pieces() -> Iterator[Piece]:
        for window in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(window["ids"], ID_TYPE)
            for piece in window["pieces"]:
                piece_ids = ids[piece["offset"] :][: piece["length"]]
                yield Piece(
                    piece["doc_id"], piece["start"], piece["doc_tokens"], piece_ids
                )

    return _pack(deserialize_pieces(), packing, is_last)


def _pack(
    pieces: Iterable[Piece], packing: PackingConfig, is_last: bool
) -> Iterator[dict]:
    """Pack a task's pieces into windows numbered from 0, emitting underfilled leftovers last."""
    packer = Packer(packing)
    partition_id = TaskContext.get().partitionId()

    def iter_windows() -> Iterator[tuple[OpenWindow, bool]]:
        for piece in pieces:
            yield from ((window, False) for window in packer.place(piece))
        if is_last:
            yield from ((window, False) for window in packer.drain())
        for window in packer.windows:
            yield window, window.room > packing.max_padding and not is_last

    columns = ("task", "number", "leftover", "ids", "pieces")
    for batch in batched(enumerate(iter_windows()), _WINDOWS_PER_BATCH):
        rows = [
            (partition_id, number, is_leftover, *_serialize_window(window))
            for number, (window, is_leftover) in batch
        ]
        yield dict(zip(columns, zip(*rows, strict=True), strict=True))


def _serialize_window(window: OpenWindow) -> tuple[bytes, list[tuple]]:
    piece_metadata, offset = [], 0
    for piece in window.pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return b"".join(piece.ids for piece in window.pieces), piece_metadata


def _numbered(windows: DataFrame) -> DataFrame:
    task_counts = windows.groupBy("level", "task").count()
    # The unpartitioned window and the broadcast are both small: one row per task.
    task_offset = F.sum("count").over(Window.orderBy("level", "task")) - F.col("count")
    with_offsets = windows.join(
        F.broadcast(task_counts.withColumn("before", task_offset)), ["level", "task"]
    )
    return with_offsets.selectExpr("before + number AS sequence_id", "ids", "pieces")
