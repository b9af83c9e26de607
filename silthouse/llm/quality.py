"""Filter documents by quality using two fixed rules and gradient-boosted trees on text statistics.

Statistics and scores are computed in one pass over the texts, without a shuffle.
"""

import string
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.llm.boosting import (
    BoostingParams,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from silthouse.llm.tasks import map_column
from silthouse.llm.texts import TextParts, TextBuffer, struct_array, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_TRAINING_ROWS = 20_000

# Characters are classified by the first byte of their UTF-8 encoding.
_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, _WHITE_SPACE) + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
STATISTICS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_lone_words",
)

# Model features, each defined as a (numerator, denominator) pair of statistics.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "lone_word_share": ("n_lone_words", "n_words"),
}
# The score is non-decreasing (1) or non-increasing (-1) in these features, regardless of labels.
MONOTONIC_CONSTRAINTS = {
    "letter_share": 1,
    "capital_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "stutter_share": -1,
}

_STATISTICS_SCHEMA = ", ".join(f"{name} LONG" for name in STATISTICS)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` over the full text, all 0 for a null or empty text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` words in trigrams that occur more than once. ``n_stutters``
    counts words equal to the previous word, and ``n_lone_words`` words that occur exactly once.
    """
    return map_column(
        lambda column: struct_array(**_compute_statistics(column)),
        _STATISTICS_SCHEMA,
        text,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    monotonic_constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> GradientBoostedTrees:
    """Train a quality classifier on the documents that ``labels`` marks as good (1) or bad (0).

    Samples at most ``max_rows`` labelled ids, those with the smallest hashes, and collects only
    their statistics to the driver. Null ids and labels are dropped, and duplicate ids count once
    with their lowest label. If there are no positive examples, the model rejects nothing.
    """
    if unknown := monotonic_constraints.keys() - FEATURES.keys():
        raise ValueError(f"not among the features: {sorted(unknown)}")
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    examples = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "label", text_statistics("text").alias("counts"))
        .groupBy("id", "label")
        .agg(F.max("counts").alias("counts"))
        .select("id", "label", "counts.*")
        .toArrow()
        .sort_by("id")
    )
    is_positive = examples["label"].to_numpy() > 0
    features = _build_features({name: examples[name].to_numpy() for name in STATISTICS})
    train_rows = slice(None if is_positive.any() else 0)
    constraints = [monotonic_constraints.get(name, 0) for name in FEATURES]
    return fit_boosted_trees(
        features[train_rows], is_positive[train_rows], constraints, params
    )


def assess_quality(
    text: Column | str, model: GradientBoostedTrees, min_score: float = 0.5
) -> Column:
    """Return a struct of the ``text_statistics`` fields, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or
    if more than half its words are in repeated trigrams. Any other text is kept if its model score
    is at least ``min_score``. Results depend only on the text, so duplicate rows get the same one.
    """
    schema = f"{_STATISTICS_SCHEMA}, base_failed BOOLEAN, score DOUBLE, kept BOOLEAN"
    return map_column(
        partial(_assess_batch, model=model, min_score=min_score), schema, text
    )


def _assess_batch(
    column: pa.Array, model: GradientBoostedTrees, min_score: float
) -> pa.Array:
    stats = _compute_statistics(column)
    word_counts = stats["n_words"]
    score = model.probability(_build_features(stats))
    base_failed = (word_counts < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
    )
    is_accepted = ~base_failed & (score >= min_score)
    return struct_array(**stats, base_failed=base_failed, score=score, kept=is_accepted)


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        stats[numerator] / np.maximum(stats[denominator], 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(ratios)


def _compute_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(column)
    lines = TextParts.of(pc.split_pattern(column.fill_null(""), "\n"))
    word_ids = _pair_ids(words.rows, words.codes)
    line_ids = _pair_ids(lines.rows, lines.codes)
    return {
        "n_words": words.count(),
        **_character_counts(TextBuffer.of(column)),
        "n_lines": lines.count(),
        "n_dup_lines": lines.count()
        - lines.count(np.unique(line_ids, return_index=True)[1]),
        "n_repeat_words": words.count(_in_repeated_window(words, word_ids)),
        "n_stutters": words.count(np.flatnonzero(np.diff(word_ids) == 0)),
        "n_lone_words": words.count(np.bincount(word_ids)[word_ids] == 1),
    }


def _character_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    byte_counts = [
        np.bincount(texts.data[start:end], minlength=256)
        for start, end in pairwise(texts.bounds)
    ]
    histograms = np.array(byte_counts, np.int64).reshape(-1, 256)
    return {
        name: histograms[:, [*lead_bytes]].sum(1)
        for name, lead_bytes in _CHARACTER_CLASSES.items()
    }


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit integers, assigning a dense id to each distinct pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _in_repeated_window(words: TextParts, word_ids: np.ndarray) -> np.ndarray:
    # An n-gram can repeat only if its (n-1)-gram prefix does, so most candidates are pruned early.
    starts = np.arange(len(word_ids))
    ngram_ids = word_ids
    doc_ends = np.cumsum(words.count())[words.rows]
    for offset in range(1, REPEAT_WINDOW):
        is_candidate = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
            starts + offset < doc_ends[starts]
        )
        starts = starts[is_candidate]
        ngram_ids = _pair_ids(ngram_ids[is_candidate], word_ids[starts + offset])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated
