import math
from collections import Counter

import numpy as np
import pytest
import regex

from silthouse.llm import queries, queries_sql
from silthouse.llm.search import Index, build_index, search
from silthouse.llm.wand import PostingLists, TopK
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_matches_sql


def terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_top_k(docs, query_terms, k):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None
    ]
    avg_doc_length = sum(counts.total() for _, counts in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        term: math.log((len(term_freqs) + 1) / (doc_freqs[term] + 0.5))
        for term in query_terms
    }

    def compute_bm25(counts):
        norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        return sum(w * counts[t] * 2.2 / (counts[t] + norm) for t, w in idf.items())

    ranked = sorted(
        (-round(compute_bm25(counts), 6), doc_id) for doc_id, counts in term_freqs
    )
    return [
        (rank, doc_id, -neg_score)
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        if neg_score
    ]


def test_pruning_skips_most_documents_and_preserves_top_k():
    rng = np.random.default_rng(0)
    num_docs = 4000
    num_scored = 0
    has_term = rng.random((300, num_docs)) < 0.9 / np.arange(1, 301)[:, None]
    impacts = has_term * rng.choice([0.5, 1.0, 1.5], has_term.shape)
    postings = PostingLists(
        np.arange(num_docs),
        has_term.sum(axis=1),
        np.nonzero(has_term)[1],
        impacts[has_term],
    )
    for _ in range(50):
        query = np.union1d([0, 1, 2], rng.integers(300, size=8))
        top_k = TopK(10)
        weights = np.log(num_docs / has_term[query].sum(axis=1))
        num_scored += postings.search(query, weights, top_k)
        all_scores = (weights @ impacts[query]).round(6)
        assert (
            top_k.doc_ids.tolist()
            == np.argsort(-all_scores, kind="stable")[:10].tolist()
        )
    assert num_scored < 0.1 * 50 * num_docs


def test_search_matches_brute_force_across_shards_and_query_blocks(spark, folder):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n % 70, 5 + n % 70) for n in range(200)),
    ]
    docs = [*enumerate(texts), (None, "one"), (3, "one")]
    query_rows = [*docs[:9], *docs[10:25], (3, "TWO"), (None, "one"), (900, "unheard")]
    build_index(
        create_documents_df(spark, docs), (folder / "index").path, shard_bytes=4000
    )
    index = Index.read(spark, (folder / "index").path)
    assert index.shards.count() > 8

    actual = sorted(
        search(
            index, create_documents_df(spark, query_rows), k=4, block_terms=70
        ).collect()
    )

    expected = []
    for query_id in sorted({query_id for query_id, _ in query_rows} - {None}):
        query_terms = {
            term
            for row_id, text in query_rows
            if row_id == query_id
            for term in terms(text)
        }
        expected += [
            (query_id, *hit) for hit in brute_force_top_k(docs, query_terms, 4)
        ]
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "...")]], ids=["no rows", "no terms"]
)
def test_empty_index_returns_no_hits(spark, folder, docs):
    index = build_index(create_documents_df(spark, docs), (folder / "index").path)
    assert search(index, create_documents_df(spark, [(1, "one")])).isEmpty()


def test_report_matches_reference_sql(spark, corpus_data):
    sql = queries_sql.SIMILAR_DOCUMENTS
    assert_matches_sql(spark, queries.similar_documents, sql, [corpus_data])
