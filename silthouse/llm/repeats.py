"""Exact substring deduplication of a corpus using a distributed suffix array.

Sampled splitters range-partition the suffixes into buckets of bounded size. Each bucket is sorted
by multikey quicksort together with the splitters at both of its boundaries, so equal strings are
adjacent even when a splitter falls between them. A passage shared by a third of all documents does
not overload any task: its copies are detected before the shuffle, and the suffixes at its edges are
spread across buckets.

The array is sparse (see ``suffixes``), and suffixes with a unique leading n-gram are filtered out
first. Neither optimization misses a duplicate, and every duplicate is verified byte for byte.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.functions.comparison import quote_identifier
from silthouse.llm import suffixes
from silthouse.llm.splitters import Branch, Splitters, Suffix, DuplicateContextTracker
from silthouse.llm.tasks import (
    map_column,
    map_partitions,
    shuffle_partitions,
    workspace,
)
from silthouse.llm.texts import TextBuffer, list_array, sizes_to_offsets, struct_array
from silthouse.session import materialize, materialize_measured

# Long texts are processed in overlapping sections of this many windows each.
SECTION_WINDOWS = 2**19
SUFFIXES_PER_BUCKET = 80_000
SAMPLES_PER_BUCKET = 32
# The sample is only used to pick splitters. If it yields too few, ranges are subdivided by hash.
MAX_SAMPLE = 1_000_000
MIN_SAMPLES_PER_BUCKET = 8

# Ids may be null or duplicated, so the row key also includes a hash of the text.
_ROW_KEYS = ["doc", "variant"]
_SECTION_KEYS = [*_ROW_KEYS, "offset"]
_SPAN_SCHEMA = "doc LONG, variant INT, start LONG, end LONG"
# Each row is a suffix to sort or, if its context is null, a known duplicate span.
_SUFFIX_SCHEMA = (
    "doc LONG, variant INT, start LONG, before INT, context BINARY, end LONG"
)


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    output: str = "repeats",
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Add a struct column ``output`` with each text's ``kept`` bytes and maximal ``removed`` spans.

    A byte is removed if it is part of a substring of ``length`` UTF-8 bytes that also occurs at
    another position, including in the same text. All occurrences are removed, so duplicate rows
    both lose their text, and a span boundary may split a multi-byte character. Texts are processed
    in full, matches never cross text boundaries, and null text is treated as empty.
    Ids may be null or duplicated. An existing ``output`` column is replaced, other columns are
    preserved, and empty input produces empty output.
    """
    if not suffixes.MIN_LENGTH <= length <= suffixes.MAX_LENGTH:
        raise ValueError(
            f"length must lie between {suffixes.MIN_LENGTH} and {suffixes.MAX_LENGTH}"
        )
    spark, text = docs.sparkSession, docs[text_column]
    keys = [F.coalesce(docs[id_column].cast("long"), F.xxhash64(text)), F.hash(text)]
    sections = _split_into_sections(
        docs.select(*keys, text.cast("binary")).toDF(*_ROW_KEYS, "text"), length
    )
    with workspace(spark) as scratch:
        unique_anchors = materialize(_find_unique_anchors(sections, length), scratch)
        extract = partial(_extract_suffixes, length=length)
        extracted = map_partitions(
            sections.join(unique_anchors, _SECTION_KEYS, "left"),
            extract,
            _SUFFIX_SCHEMA,
        )
        extracted, metrics = materialize_measured(
            extracted, scratch, suffixes=F.count("context")
        )
        candidates = extracted.filter("context IS NOT NULL").select(*Suffix._fields)
        splitters = _choose_splitters(
            candidates, metrics["suffixes"], bucket_suffixes, length
        )
        spans = _sort_buckets(candidates, splitters)
        spans = spans.union(extracted.filter("context IS NULL").select(spans.columns))
        aggregates = [
            F.collect_list("start").alias("starts"),
            F.collect_list("end").alias("ends"),
        ]
        spans = materialize(spans.groupBy(_ROW_KEYS).agg(*aggregates))
    joined = docs.join(
        spans, (keys[0] == spans["doc"]) & (keys[1] == spans["variant"]), "left"
    )
    other_columns = [docs[quote_identifier(name)] for name in docs.drop(output).columns]
    return joined.select(
        *other_columns,
        _remove_spans(text, spans["starts"], spans["ends"]).alias(output),
    )


def _split_into_sections(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping sections so that each window falls in exactly one section.

    Each section records its ``offset`` in the text. Texts shorter than one window are dropped.
    """
    last_start = F.length("text") - length
    offset = F.explode(
        F.when(
            last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(SECTION_WINDOWS))
        )
    )
    section = F.substring("text", F.col("offset") + 1, SECTION_WINDOWS + length - 1)
    return texts.withColumn("offset", offset).withColumn("text", section)


def _find_unique_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return, per section, the positions of anchors whose n-gram occurs at no other anchor."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            anchors = suffixes.find_anchors(TextBuffer.of(batch["text"]), length)
            hashes, first_indices, counts = np.unique(
                anchors.hashes, return_index=True, return_counts=True
            )
            keys = {
                name: batch[name].take(anchors.rows[first_indices])
                for name in _SECTION_KEYS
            }
            yield keys | {
                "place": anchors.places[first_indices],
                "gram": hashes,
                "count": counts,
            }

    schema = "doc LONG, variant INT, offset INT, place INT, gram LONG, count LONG"
    location_columns = [F.min(name).alias(name) for name in (*_SECTION_KEYS, "place")]
    return (
        map_partitions(texts, count_ngrams, schema)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"), *location_columns)
        .filter("count = 1")
        .groupBy(_SECTION_KEYS)
        .agg(F.collect_list("place").alias("lone"))
    )


def _extract_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[dict]:
    """Yield the suffixes to sort, plus known duplicate spans as rows with a null context.

    Identical contexts within a batch are duplicates in full, so only one is emitted for comparison
    with the rest. This keeps copies, and periodic text with an anchor every few bytes, out of the
    shuffle.
    """
    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        anchors, unique_anchors = suffixes.find_anchors(texts, length), batch["lone"]
        unique_anchors = (
            unique_anchors.value_parent_indices().to_numpy() << 32
            | unique_anchors.flatten().to_numpy()
        )
        is_shared = ~np.isin(
            anchors.rows << 32 | anchors.places, unique_anchors, assume_unique=True
        )
        rows, _, positions, starts, ends = (field[is_shared] for field in anchors)
        data, offsets, seen = texts.data.tobytes(), texts.bounds[rows], {}
        byte_ranges = zip(
            (offsets + starts).tolist(), (offsets + ends).tolist(), strict=True
        )
        first_indices = (
            seen.setdefault(data[a:b], i) for i, (a, b) in enumerate(byte_ranges)
        )
        first_indices = np.fromiter(first_indices, np.int64, len(rows))
        distinct = np.fromiter(seen.values(), np.int64, len(seen))
        contexts = {
            "before": positions[distinct] - starts[distinct],
            "context": list(seen),
        }
        yield _found(batch, rows[distinct], starts[distinct], ends[distinct]) | contexts
        is_duplicate = np.bincount(first_indices)[first_indices] > 1
        starts, ends = suffixes.merge_spans(
            *(rows[is_duplicate] << 32 | pos[is_duplicate] for pos in (starts, ends))
        )
        null_contexts = dict.fromkeys(contexts, [None] * len(starts))
        yield _found(batch, starts >> 32, starts % 2**32, ends % 2**32) | null_contexts


def _found(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert section-relative spans to document-relative spans with their row keys."""
    offsets = batch["offset"].to_numpy()[rows]
    keys = {name: batch[name].take(rows) for name in _ROW_KEYS}
    return keys | {"start": offsets + starts, "end": offsets + ends}


def _choose_splitters(
    candidates: DataFrame, count: int, size: int, length: int
) -> Splitters:
    """Choose splitters from a sample so that each bucket holds at most about ``size`` suffixes."""
    num_buckets = max(
        math.ceil(count / size), shuffle_partitions(candidates.sparkSession)
    )
    sample_interval = max(
        1, math.ceil(count / min(num_buckets * SAMPLES_PER_BUCKET, MAX_SAMPLE))
    )
    sample_df = candidates.filter(
        F.pmod(F.xxhash64(*_ROW_KEYS, "start"), F.lit(sample_interval)) == 0
    )
    sample = list(_iter_suffixes(sample_df.distinct().toArrow()))
    step = max(MIN_SAMPLES_PER_BUCKET, math.ceil(len(sample) / num_buckets))
    return Splitters.from_sample(
        sample, length, step, parts=max(1, round(step * sample_interval / size))
    )


def _sort_buckets(candidates: DataFrame, splitters: Splitters) -> DataFrame:
    """Partition suffixes into buckets, sort each one and return the spans of duplicate windows."""
    broadcast = candidates.sparkSession.sparkContext.broadcast(splitters)
    routed = map_partitions(
        candidates,
        partial(_route_to_buckets, shared=broadcast),
        f"bucket INT, {_SUFFIX_SCHEMA}",
    )
    buckets = routed.repartitionById(splitters.buckets, "bucket")
    return map_partitions(
        buckets, partial(_sort_bucket, shared=broadcast), _SPAN_SCHEMA
    )


def _iter_suffixes(rows: pa.RecordBatch | pa.Table) -> Iterator[Suffix]:
    return map(Suffix, *(rows[name].to_pylist() for name in Suffix._fields))


def _route_to_buckets(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[Splitters]
) -> Iterator[dict]:
    splitters = shared.value
    tracker = DuplicateContextTracker()

    def route_suffix(suffix: Suffix) -> Iterator[tuple]:
        duplicate_bounds = []
        for bucket, (piece, *_) in splitters.route(
            Branch.root(suffix, splitters.length), tracker
        ):
            if bucket is None:
                duplicate_bounds += [piece.start, piece.start + len(piece.context)]
            else:
                yield bucket, *piece, None
        # All pieces cover the anchor, so they merge into one span that any bucket can pass through.
        if duplicate_bounds:
            hash_bucket = hash(suffix[:3]) % splitters.buckets
            yield hash_bucket, suffix.doc, suffix.variant, min(
                duplicate_bounds
            ), None, None, max(duplicate_bounds)

    for batch in batches:
        columns = zip(
            *(row for suffix in _iter_suffixes(batch) for row in route_suffix(suffix)),
            strict=True,
        )
        yield dict(zip(("bucket", *Suffix._fields, "end"), columns, strict=True))


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[Splitters]
) -> Iterator[dict]:
    candidates, tracker = [], DuplicateContextTracker()
    for batch in batches:
        contexts, bucket = batch["context"].to_pylist(), batch["bucket"][0].as_py()
        is_duplicate = np.array(
            [context is None or tracker(context) for context in contexts]
        )
        candidates += _iter_suffixes(batch.filter(~is_duplicate))
        duplicates = batch.filter(is_duplicate)
        ends = pc.coalesce(
            duplicates["end"],
            pc.add(duplicates["start"], pc.binary_length(duplicates["context"])),
        )
        yield {name: duplicates[name] for name in (*_ROW_KEYS, "start")} | {"end": ends}
    if candidates:
        splitters = shared.value
        lower_splitters = shared.value.behind(bucket)
        # Skip splitters already in the bucket, which would otherwise match themselves.
        missing = [
            splitter
            for splitter in lower_splitters
            if not any(suffix.covers(splitter) for suffix in candidates)
        ]
        yield _repeated_spans(
            [*candidates, *missing, *splitters.beyond(bucket)], splitters.length
        )


def _repeated_spans(candidates: Sequence[Suffix], length: int) -> dict:
    *numeric_fields, contexts = zip(*candidates, strict=True)
    docs, variants, context_starts, anchor_offsets = map(np.array, numeric_fields)
    indices, starts, ends = suffixes.repeated_windows(contexts, anchor_offsets, length)
    spans = {
        "start": context_starts[indices] + starts,
        "end": context_starts[indices] + ends,
    }
    return {"doc": docs[indices], "variant": variants[indices]} | spans


def _remove_spans(text: Column, starts: Column, ends: Column) -> Column:
    return_type = "kept BINARY, removed ARRAY<STRUCT<start: LONG, end: LONG>>"
    return map_column(_remove_spans_batch, return_type, text, starts, ends)


def _remove_spans_batch(column: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    texts, rows = TextBuffer.of(column), starts.value_parent_indices().to_numpy()
    starts, ends = suffixes.merge_spans(
        *(rows << 32 | pos.flatten().to_numpy() for pos in (starts, ends))
    )
    rows, starts, ends = starts >> 32, starts % 2**32, ends % 2**32
    span_bounds = (texts.bounds[rows, None] + np.column_stack([starts, ends])).ravel()
    run_lengths = np.diff(span_bounds, prepend=0, append=len(texts.data))
    kept_bytes = texts.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    list_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(column)))
    bounds = texts.bounds - sizes_to_offsets(ends - starts)[list_offsets]
    removed = list_array(list_offsets, struct_array(start=starts, end=ends))
    return struct_array(
        kept=TextBuffer(kept_bytes, bounds).to_arrow().cast(pa.binary()),
        removed=removed,
    )
