import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from silthouse.llm import queries
from silthouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, get_data_file_mtimes, create_df


def get_checked_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == [*range(len(shard_slots))]
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


def test_shards_are_balanced_and_colocate_duplicates(spark, corpus_data, corpus_texts):
    rows = queries.document_shards(spark, corpus_data).collect()
    encoded = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded.items()
    )
    sizes = get_checked_shard_sizes(rows)
    max_row_size = max(row.size for row in rows)
    assert len(sizes) == 24
    assert all(abs(size - sum(sizes) / 24) <= max_row_size for size in sizes)
    rows_by_text = defaultdict(list)
    for row in rows:
        rows_by_text[encoded[row.doc_id]].append(row)
    small_groups = [
        group
        for group in rows_by_text.values()
        if len(group) * group[0].size <= max_row_size
    ]
    assert all(len({row.shard for row in group}) == 1 for group in small_groups)


def test_skewed_source_and_large_duplicate_group_are_split_to_target_size(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, repeat('x', 92), lpad(id, 92, '.')) AS text",
        "if(id % 3 < 2, 'hot', string(id % 7)) AS source",
    )
    sizes = get_checked_shard_sizes(
        assign_shards(docs_df, ["source"], target_bytes=130_000).collect()
    )
    assert len(sizes) == 7
    assert 127_000 < min(sizes) <= max(sizes) <= 130_000


def test_splits_alternate_between_equal_width_dimensions(spark):
    docs_df = spark.range(1600).selectExpr(
        "id AS doc_id",
        "lpad(id, 9) AS text",
        "id % 40 AS x",
        "date_from_unix_date(id DIV 40) AS y",
    )
    rows = assign_shards(docs_df, ["x", "y"], shards=4).collect()
    assert all(
        row.shard == row.doc_id % 40 // 20 * 2 + row.doc_id // 800 for row in rows
    )


def test_edge_case_rows_are_assigned_slots_and_written(spark, folder):
    rows = [(None, None, None), (None, "", float("nan")), (1, "a", 1.0), (1, "a", 1.0)]
    rows += [(1, "b", float("inf")), (2, "é" * 300_000, -5.0)]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id LONG, text STRING, weight DOUBLE", *rows)
    )
    assignments_df = assign_shards(docs_df, ["weight", "a.b"], shards=2)
    assert sum(get_checked_shard_sizes(assignments_df.collect())) == 600_003 + 6 * 8

    write_shards(docs_df, assignments_df, (folder / "shards").path)
    files = [pq.read_table(file).to_pydict() for file in get_data_file_mtimes(folder)]
    assert Counter(text for file in files for text in file["text"]) == Counter(
        r[1] for r in rows
    )
    assert all(file["slot"] == sorted(file["slot"]) for file in files)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    docs_df = create_df(spark, "doc_id LONG, text STRING, lang STRING")
    assert assign_shards(docs_df, ["lang"], shards=2).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(docs_df, ["lang"], shards=0)
