"""Tests for URL filtering. All URLs and rules are synthetic test data."""

import pyarrow as pa
import pytest

from silthouse.llm import queries, queries_sql
from silthouse.llm.bloom import build_cascade
from silthouse.llm.url_filter import apply_url_rules
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows, get_executed_plan, create_df

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
LONG_PATH = "/en/" + "x" * 100_000
VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/x?q=/de/#top",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?next=http://a.net/", "example.net", "", None, "allow"),
    (
        f"x://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    ("http://É.bad.org", "É.bad.org", "", None, "block"),
    ("http://bad.org/fr/", "bad.org", "/fr/", "org/fr/", "allow"),
    ("http://tie.io/a", "tie.io", "/a", "tie.io", "block"),
]


def test_bloom_cascade_is_exact_over_universe_despite_first_level_false_positives(
    spark, folder
):
    universe_df = spark.range(40_000).selectExpr("string(id % 20000) AS key")
    members_df = spark.range(0, 24_000, 40).selectExpr("string(id) AS key")
    cascade = build_cascade(members_df, universe_df, folder)
    keys = pa.array(map(str, range(20_000)))
    assert cascade.contains(keys).tolist() == [
        number % 40 == 0 for number in range(20_000)
    ]
    assert cascade.levels[0].contains(keys).sum() > 500
    assert sum(level.words.nbytes for level in cascade.levels) < 5 * 600


@pytest.mark.parametrize("max_keys", [100, 4], ids=["whole", "sliced"])
def test_applies_longest_matching_rule_and_falls_back_to_domain_blocklist(
    spark, max_keys
):
    tied_rules = [("tie.io", None, "allow"), ("TIE.io", "", "block")]
    invalid_rules = [(None, "/", "block"), ("org", "fr", "block"), ("io", "/", None)]
    rules_df = create_df(
        spark, RULES_SCHEMA, *queries.URL_RULES, *tied_rules, *invalid_rules
    )
    pages_df = create_df(
        spark,
        "url STRING, host INT, rule INT",
        *[(row[0], 1, 2) for row in VERDICT_CASES],
    )
    blocklist_df = create_df(spark, "host STRING", ("bad.org",), (None,))
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages_df), rules_df, blocklist_df, max_keys=max_keys
    )
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), *VERDICT_CASES
    )
    assert set(CLASHING_COLUMNS) < set(verdicts_df.columns)
    assert "Join" not in get_executed_plan(verdicts_df)


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_df(spark, "url STRING", ("http://a.net/",))
    assert apply_url_rules(
        pages_df.limit(0), create_df(spark, RULES_SCHEMA, *queries.URL_RULES)
    ).isEmpty()
    assert_rows(
        apply_url_rules(pages_df, create_df(spark, RULES_SCHEMA)).select(
            "rule", "verdict"
        ),
        (None, "allow"),
    )


def test_report_matches_reference_sql(spark, corpus_data):
    assert_matches_sql(
        spark, queries.url_verdicts, queries_sql.URL_VERDICTS, [corpus_data]
    )
