import hashlib
import re
from collections import Counter
from itertools import combinations, compress, permutations
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from silthouse.llm import queries, repeats
from silthouse.llm.repeats import remove_repeats
from silthouse.llm.splitters import Branch, Splitters, Suffix, DuplicateContextTracker
from silthouse.llm.suffixes import multikey_quicksort
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import to_multiset


def brute_force_remove_repeats(texts, length):
    """Yield the retained bytes and removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for text, doc_hashes in zip(texts, window_hashes, strict=True):
        keep_mask = bytearray(b"\1" * len(text))
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            keep_mask[start : start + length] = bytes(length)
        yield bytes(compress(text, keep_mask)), tuple(
            run.span() for run in re.finditer(b"\0+", keep_mask)
        )


def assert_repeats_removed(spark, rows, length, **options):
    docs_df = create_documents_df(spark, rows)
    result_df = remove_repeats(docs_df, length, **options)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    expected = brute_force_remove_repeats([text for _, text in rows], length)
    assert to_multiset(
        (doc_id, retained, tuple(map(tuple, removed)))
        for doc_id, retained, removed in result_df.select(
            "doc_id", "repeats.*"
        ).collect()
    ) == to_multiset(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected, strict=True)
    )


@pytest.mark.parametrize("shape", [(0, 3), (1, 3), (500, 1), (3000, 7)])
def test_multikey_quicksort_orders_rows(shape):
    keys = np.random.default_rng(0).integers(3, size=shape)
    order = multikey_quicksort(keys)
    assert sorted(order) == [*range(len(keys))]
    assert keys[order].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize("section", [repeats.SECTION_WINDOWS, 333])
def test_handles_boundary_lengths_periodic_text_and_edge_case_rows(
    spark, monkeypatch, section
):
    monkeypatch.setattr(repeats, "SECTION_WINDOWS", section)
    passage = re.sub("[^a-z ]", "", generate_text(1, 200))
    long_text = generate_text(2, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + "é" + long_text[40_000:41_000],
        "ab" * 3000,
        "z" * 200,
        "y" * 201,
    ]
    texts += [f"A{passage[:199]}B", f"C{passage[:199]}D"]
    texts += [f"é{passage[300:499]}é", f"©{passage[300:499]}x"]
    texts += [passage[500:700], passage[500:600], passage[600:700]]
    texts += [passage[700:900], passage[700:901]]
    rows = [
        *enumerate(texts),
        (1, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (None, generate_text(4, 70)),
    ]
    assert_repeats_removed(spark, rows + [(77, generate_text(5, 60))] * 2, 200)


@pytest.mark.parametrize(("length", "max_sample"), [(16, 10_000), (37, 40)])
def test_removes_dense_random_repeats_across_many_buckets(
    spark, monkeypatch, length, max_sample
):
    monkeypatch.setattr(repeats, "MAX_SAMPLE", max_sample)
    rng = Random(length)
    alphabet = ["a", "b"] if length == 16 else ["aaab", "ba"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(150)]
    assert_repeats_removed(spark, list(enumerate(texts)), length, bucket_suffixes=100)


@pytest.mark.parametrize("shared_bytes", [85, 400])
def test_text_shared_by_all_documents_does_not_skew_buckets(
    spark, monkeypatch, shared_bytes
):
    original_sort_buckets = repeats._sort_buckets
    bucket_sizes = Counter()

    def spy_sort_buckets(suffixes_df, splitters):
        tracker = DuplicateContextTracker()
        roots = [Branch.root(Suffix(*row), 100) for row in suffixes_df.collect()]
        bucket_sizes.update(
            bucket for root in roots for bucket, _ in splitters.route(root, tracker)
        )
        del bucket_sizes[None]
        assert bucket_sizes.total() < 4 * len(roots)
        return original_sort_buckets(suffixes_df, splitters)

    monkeypatch.setattr(repeats, "_sort_buckets", spy_sort_buckets)
    shared_text = generate_text(0, 200)[:shared_bytes]
    texts = [
        f"{generate_text(seed, 8)} {shared_text} {generate_text(seed // 2 + 5000, 8)}"
        for seed in range(1, 1500)
    ]
    assert_repeats_removed(spark, list(enumerate(texts)), 100, bucket_suffixes=400)
    assert max(bucket_sizes.values()) < 1200


def test_detects_duplicate_windows_across_bucket_boundary():
    first, second = (
        Branch.root(Suffix(doc_id, 0, 0, 3, b"sixteen bytes ok"), 16)
        for doc_id in (1, 2)
    )
    splitters = Splitters([second.leaf(16)], 16)
    routed = [
        assignment
        for branch in (first, second)
        for assignment in splitters.route(branch, DuplicateContextTracker())
    ]
    assert [bucket for bucket, _ in routed] == [0, 1]
    assert [
        *repeats._repeated_spans([first.suffix, *splitters.beyond(0)], 16)["doc"]
    ] == [1, 2]


def find_docs_with_repeats(doc_ids_by_task, drawn, parts=1):
    """Route and sort a window shared by all documents, and return the IDs flagged as repeats.

    `drawn` lists the documents whose windows serve as splitters.
    """

    def create_suffix(doc_id):
        return Suffix(doc_id, 0, 0, 3, b"sixteen bytes ok")

    leaves = [Branch.root(create_suffix(doc_id), 16).leaf(16) for doc_id in drawn]
    broadcast, routed, repeated_doc_ids = (
        SimpleNamespace(value=Splitters(leaves, 16, parts)),
        [],
        set(),
    )
    for doc_ids in doc_ids_by_task:
        batches = [
            pa.RecordBatch.from_pylist([create_suffix(doc_id)._asdict()])
            for doc_id in doc_ids
        ]
        for columns in repeats._route_to_buckets(batches, broadcast):
            routed += pa.table(columns).to_pylist()
    schema = pa.schema(dict.fromkeys(routed[0], pa.int64()) | {"context": pa.binary()})
    for bucket in {row["bucket"] for row in routed}:
        bucket_batch = pa.RecordBatch.from_pylist(
            [row for row in routed if row["bucket"] == bucket], schema
        )
        for spans in repeats._sort_bucket([bucket_batch], broadcast):
            repeated_doc_ids.update(spans["doc"].tolist())
    return repeated_doc_ids


def test_detects_duplicates_on_both_sides_when_splitter_is_third_occurrence():
    assert find_docs_with_repeats([[1, 3, 2]], drawn=[2]) == {1, 2, 3}


def test_detects_duplicate_splitter_when_previous_splitter_is_third_occurrence():
    assert find_docs_with_repeats([[1, 2, 3], [4]], drawn=[3, 4]) == {1, 2, 3, 4}


@pytest.mark.parametrize("parts", [1, 3])
def test_detects_all_duplicates_regardless_of_order_and_splitters(parts):
    doc_ids = (1, 2, 3, 4)
    for order in permutations(doc_ids):
        for splitter_ids in (
            subset for count in range(5) for subset in combinations(doc_ids, count)
        ):
            assert find_docs_with_repeats([order], splitter_ids, parts) == set(
                doc_ids
            ), (order, splitter_ids)


def test_splitter_does_not_match_itself_unless_row_is_duplicated():
    assert find_docs_with_repeats([[1]], drawn=[1]) == set()
    assert find_docs_with_repeats([[1], [1]], drawn=[1]) == {1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, corpus_data, corpus_texts):
    def build_expected_row(doc_id, result):
        size, (retained, spans) = len(corpus_texts[doc_id].encode()), result
        return (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )

    report_df = queries.repeated_passages(spark, corpus_data)
    reference_results = brute_force_remove_repeats(corpus_texts.values(), 200)
    assert to_multiset(report_df) == to_multiset(
        map(build_expected_row, corpus_texts, reference_results)
    )
