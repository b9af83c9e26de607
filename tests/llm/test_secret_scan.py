"""Tests for secret detection and redaction. All credentials are fake test data."""

import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from silthouse.llm import queries, stages
from silthouse.llm.secret_scan import find_secrets, peak_entropy, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, to_multiset, get_executed_plan, create_df

HEX = "9f3a61c07be2d845a0c7e31b"
ACCESS = "AKIA" + "Q7" * 8
RANDOM = "x7Kq2Zp9Lm4Rw8Tb1Vc6Ny3Hd"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_spans(text):
    matches = sorted(
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in matches]


def apply(spark, column, texts):
    rows = (
        create_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_known_patterns_match_reference_regex_search(spark):
    rng = Random(2)
    fragments = ["token", "API_KEY", "Secret", "=", ": ", '"', " ", "abcde", "🎵", "\n"]
    fragments += [HEX, ACCESS, "AKIA"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefg",
        HEX[1:],
        "ſecret=abcdefg",
        HEX,
        HEX,
    ]
    texts.append(f"é {HEX} " * 3000 + generate_text(1, 100_000) + ACCESS)
    actual = apply(spark, find_secrets("text", classes=()), texts)
    assert [[(s.kind, s.start, s.end) for s in spans] for spans in actual] == [
        *map(find_reference_spans, texts)
    ]


def test_incremental_entropy_matches_brute_force(spark):
    def compute_entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = Random(3)
    texts = ["".join(rng.choices("abcdef"[: 1 + n % 6], k=8 + n)) for n in range(40)]
    expected = [
        max(compute_entropy(text[i : i + 8]) for i in range(len(text) - 7))
        for text in texts
    ]
    actual = apply(spark, peak_entropy("text", "abcdef", 8), [*texts, "abc", None])
    assert actual[:-2] == pytest.approx(expected)
    assert actual[-2:] == [None, None]


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    non_secrets = [
        "QuickBrownFoxJumpsOverLazyDog",
        "com/docs/2024/why-my_quick-fix-broke",
        "3f2b8c1d-9e4a-4c57-a6d0-b81f72e9c5a3",
        RANDOM + "EXAMPLE",
        "48151623429076538102947561",
    ]
    padded = "A" * 200 + RANDOM + "A" * 200
    texts = [f"é {RANDOM}.", padded, "Q7" * 30, *non_secrets]
    actual = apply(spark, find_secrets("text", forms=()), texts)
    assert actual == [
        [(2, 27, "entropy_base64")],
        [(0, 425, "entropy_base64")],
        *[[]] * 6,
    ]
    assert all(
        apply(
            spark, find_secrets("text", forms=(), allow_list=()), texts[3:5] + texts[6:]
        )
    )


def test_detects_nearly_all_random_keys(spark):
    keys_df = spark.range(300).select(
        F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 224)))
    )
    assert keys_df.toDF("text").filter(F.size(find_secrets("text")) > 0).count() >= 297


def test_detects_and_redacts_keys_shorter_than_window(spark):
    # These keys are fake test data.
    keys = {RANDOM[:size]: "entropy_base64" for size in range(20, 24)}
    keys |= {
        "9F3A61C07B9F3A61C07B": "entropy_hex",
        "K7QZ2MXW4RTB6K7QZ2MX": "entropy_base32",
    }
    non_secrets = [
        "internationalization",
        "QuickBrownFoxJumpsOver",
        "Q7" * 11,
        RANDOM[:19],
    ]
    texts = [f"é {word}==" for word in (*keys, *non_secrets)]
    spans = [[(2, 2 + len(key), kind)] for key, kind in keys.items()]
    assert apply(spark, find_secrets("text"), texts) == spans + [[]] * len(non_secrets)
    redacted_df = stages.redact_secrets(
        spark, create_documents_df(spark, list(enumerate(texts))), ""
    )
    expected = ["é [REDACTED]=="] * len(keys) + texts[len(keys) :]
    assert_rows(redacted_df.select("doc_id", "text"), *enumerate(expected))


def test_detects_most_random_128_bit_keys(spark):
    # These keys are fake test data.
    keys_df = spark.range(1000).select(
        F.base64(F.unhex(F.md5(F.col("id").cast("string"))))
    )
    assert keys_df.toDF("text").filter(F.size(find_secrets("text")) > 0).count() >= 900


def test_entropy_uses_entire_string_when_shorter_than_window(spark):
    texts = ["abc", "abcd", "aaaaa", "aabbcc", "aaaaaaaabbbb", None]
    actual = apply(spark, peak_entropy("text", "abcdef", 8, min_length=4), texts)
    assert actual == pytest.approx([None, 2, 0, math.log2(3), 1, None])


def test_overlapping_spans_are_redacted_once(spark):
    texts = [
        f'\ufeff🎵 token = "{HEX}" and {ACCESS}',
        f"{RANDOM} é {RANDOM}",
        *EDGE_CASE_TEXTS,
    ]
    expected = ['\ufeff🎵 #" and #', "# é #", *EDGE_CASE_TEXTS]
    assert apply(spark, redact("text", find_secrets("text"), "#"), texts) == expected
    assert_rows(create_df(spark, "text STRING").select(find_secrets("text")))


def test_report_avoids_python_udfs_and_false_positives(
    spark, corpus_data, corpus_texts
):
    def build_expected_row(doc_id, spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            bool(spans),
        )

    report_df = queries.document_secrets(spark, corpus_data)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    assert to_multiset(
        (*row[:5], bool(row.spans)) for row in report_df.collect()
    ) == to_multiset(
        build_expected_row(doc_id, find_reference_spans(text))
        for doc_id, text in corpus_texts.items()
    )
