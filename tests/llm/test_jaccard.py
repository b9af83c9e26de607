from itertools import combinations
from random import Random

import pytest

from silthouse.llm import jaccard, queries, queries_sql
from silthouse.llm.jaccard import JaccardJoin, group_documents, link_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_matches_sql, assert_rows, settings


def brute_force_clusters(texts, join):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - join.width + 1, bool(words)))
        return {tuple(words[start : start + join.width]) for start in starts}

    shingle_sets = [*map(get_shingles, texts)]
    clusters = [{doc_id} for doc_id in range(len(texts))]
    degrees = [0] * len(texts)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= join.percent * len(set_a | set_b):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for doc_id in merged:
                clusters[doc_id] = merged
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_near_duplicates(seed, num_words, num_variants):
    """Generate a base text and variants that each differ from an earlier text by at most one word."""
    rng = Random(seed)
    texts = [generate_text(seed, num_words).split()]
    for _ in range(num_variants):
        variant = [*rng.choice(texts)]
        variant[rng.randrange(num_words)] = rng.choice([variant[0], "other", ""])
        texts.append(variant)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 85, block_sets=16),
        JaccardJoin(2, 50, fragments=3, block_shingles=900),
    ],
)
def test_links_match_brute_force(spark, join):
    boilerplate = generate_text(9, 25)
    long_text = generate_text(8, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += (
        generate_near_duplicates(1, 90, 120)
        + generate_near_duplicates(2, 30, 30)
        + [generate_text(3, 40)] * 60
    )
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 12)}" for seed in range(100, 160)
    ]
    Random(0).shuffle(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        linked_df = link_documents(
            create_documents_df(spark, list(enumerate(texts))), join
        )
    assert_rows(linked_df, *brute_force_clusters(texts, join))


def test_duplicates_with_serial_numbers_skip_pairwise_comparison(spark, monkeypatch):
    original_tile_links = jaccard._tile_links
    member_counts = []

    def spy_tile_links(members_df, *args):
        member_counts.append(members_df.count())
        return original_tile_links(members_df, *args)

    monkeypatch.setattr(jaccard, "_tile_links", spy_tile_links)
    text = generate_text(1, 100)
    rows = [(0, text), *[(number, f"{text} no.{number}") for number in range(1, 3000)]]
    expected = [(number, 96 + bool(number), 0, 2999) for number in range(3000)]
    assert_rows(link_documents(create_documents_df(spark, rows)), *expected)
    assert member_counts == [2]


def test_clusters_are_complete_when_neighboring_blocks_miss_links(spark):
    join = JaccardJoin(4, 85, block_sets=3, near_blocks=1)
    boilerplate = generate_text(9, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(1, 60, 150),
        *[generate_text(3, 40)] * 5,
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 12)}" for seed in range(100, 160)
    ]
    Random(0).shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, boilerplate)]
    expected = [row[:3] for row in brute_force_clusters(texts, join)]
    assert_rows(group_documents(create_documents_df(spark, rows), join), *expected)


def test_near_duplicates_are_clustered_with_few_tiles_per_block(spark, monkeypatch):
    original_tile_links = jaccard._tile_links
    tile_stats = []

    def spy_tile_links(members_df, *args):
        tile_stats.append(
            tuple(
                members_df.selectExpr(
                    "max(blocks)", "max(highest - lowest + 1)"
                ).first()
            )
        )
        return original_tile_links(members_df, *args)

    def drop_random_words(seed):
        dropped = Random(seed).sample(range(200), 2)
        return " ".join(word for i, word in enumerate(words) if i not in dropped)

    monkeypatch.setattr(jaccard, "_tile_links", spy_tile_links)
    words = generate_text(1, 200).split()
    docs_df = create_documents_df(
        spark, [(seed, drop_random_words(seed)) for seed in range(1000)]
    )
    grouped_df = group_documents(docs_df, JaccardJoin(block_sets=16, near_blocks=1))
    assert_rows(grouped_df.groupBy("component_id").count(), (0, 1000))
    (num_blocks, first_pass_tiles), (_, second_pass_tiles) = tile_stats
    assert num_blocks > 50 and (first_pass_tiles, second_pass_tiles) == (3, None)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (2, "x"),
        (3, "a b c f"),
        (None, "x"),
    ]
    linked_df = link_documents(
        create_documents_df(spark, rows), JaccardJoin(width=1, percent=80)
    )
    assert_rows(linked_df, (1, 4, 1, 1), (2, 5, 1, 1), (3, 4, 3, 0))


@pytest.mark.parametrize("operator", [link_documents, group_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, corpus_data):
    sql = queries_sql.NEAR_DUPLICATE_GROUPS
    assert_matches_sql(spark, queries.near_duplicate_groups, sql, [corpus_data])
