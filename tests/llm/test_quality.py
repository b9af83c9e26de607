import re
from collections import Counter

import numpy as np
import pytest

from silthouse.llm import queries
from silthouse.llm.boosting import BoostingParams, fit_boosted_trees
from silthouse.llm.quality import assess_quality, fit_quality_model, text_statistics
from silthouse.music import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, to_multiset, create_df

BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id LONG, quality INT"


def compute_reference_features(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_text_statistics_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c", "a a a a", "a b c x a b c a b"]
    texts += ["x\n \nx\nx \n \nx\r\n<#>", generate_text(1, 400_000)]
    docs_df = create_documents_df(spark, [(None, text) for text in texts], partitions=1)
    counts_df = docs_df.select(text_statistics("text").alias("counts")).select(
        "counts.*"
    )
    assert_rows(
        counts_df.select(*BASE_FEATURES), *map(compute_reference_features, texts)
    )


def test_report_matches_reference_features_and_base_rules(
    spark, corpus_data, corpus_texts
):
    rows = queries.quality_verdicts(spark, corpus_data).collect()
    expected = [
        (doc_id, *compute_reference_features(text))
        for doc_id, text in corpus_texts.items()
    ]
    assert to_multiset(row[:6] for row in rows) == to_multiset(expected)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.score >= 0.5)


def test_holdout_predictions_match_labels(spark, large_data):
    docs_df, labels_df = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1500
    )
    holdout_df = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    predictions_df = holdout_df.select(
        "quality", assess_quality("text", model).alias("found")
    )
    confusion_matrix = to_multiset(
        predictions_df.filter("NOT found.base_failed").select("quality", "found.kept")
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False] > 0


@pytest.mark.parametrize("labels", [[], [(1, None), (None, 0), (2, 0), (2, 1)]])
def test_only_base_rules_apply_without_positive_examples(spark, labels):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(2, 49)), (2, None)]
    )
    model = fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, *labels))
    verdicts_df = docs_df.select("doc_id", assess_quality("text", model)["kept"])
    assert_rows(verdicts_df, (1, True), (2, False), (2, False))
    assert verdicts_df.filter("doc_id > 2").isEmpty()


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 2))
    labels = np.sin(9 * features[:, 0]) + 2 * features[:, 0] - features[:, 1] > 0.5
    steps = np.linspace(0, 1, 60)
    grid = np.column_stack([np.repeat(steps, 60), np.tile(steps, 60)])

    unconstrained = fit_boosted_trees(
        features, labels, [0, 0], BoostingParams(trees=30)
    )
    constrained = fit_boosted_trees(features, labels, [1, -1], BoostingParams(trees=30))

    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.97
    assert np.diff(unconstrained.probability(grid).reshape(60, 60), axis=0).min() < -0.1
    surface = constrained.probability(grid).reshape(60, 60)
    assert np.diff(surface, axis=0).min() >= 0 >= np.diff(surface, axis=1).max()
    assert np.ptp(surface) > 0.5
