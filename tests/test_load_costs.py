"""Tests that load cost scales with the incoming batch, not with the size of the target table."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from silthouse.config import TableSpec
from silthouse.functions.hashing import concat_hash, shuffle_without_hash
from silthouse.functions.times import timestamp_literal
from silthouse.operators.key_filter import (
    join_sparse,
    deduplicate_sparse,
    split_by_bloom_filter,
)
from silthouse.operators.numbering import add_surrogate_keys
from silthouse.plans.audit import audit_history
from silthouse.plans.warehouse import Warehouse
from silthouse.sources import key_ranges, tables
from silthouse.sources.systems import DataFrameSource
from tests.support import (
    assert_rows,
    to_multiset,
    get_data_file_mtimes,
    day,
    get_executed_plan,
    create_df,
    settings,
    measure_shuffle_bytes,
)

ITEMS_SPEC = TableSpec("items", "id", "changed")
CHANGES_SCHEMA = "id INT, value STRING, _change STRING"
ROWS, ROW_BYTES = 2000, 2000


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffled(as_if_large, monkeypatch):
    """Record the shuffle bytes of each Parquet write as a fraction of the table size."""
    shuffle_ratios = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffle_ratios.append(measure_shuffle_bytes(writer._df) / (ROWS * ROW_BYTES))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_ratios


def items(spark, keys, letter):
    name = F.lit(letter * ROW_BYTES)
    ids_df = spark.range(keys.start, keys.stop, keys.step, 1)
    return ids_df.withColumns({"name": name, "changed": timestamp_literal(day(1))})


def write_bronze_items(warehouse, load_day, keys, letter):
    df = items(warehouse.spark, keys, letter).withColumn(
        "loaded_at", timestamp_literal(day(load_day))
    )
    df.write.parquet((warehouse.bronze("items") / f"batch_{load_day}").path)


def count_by_first_letter(df):
    return df.groupBy(F.substring("name", 1, 1)).count()


def count_carryover_increments(table):
    carryover_files = [
        file
        for file in get_data_file_mtimes(table.folder)
        if file.parent.name == "_change=carried"
    ]
    return len({file.parents[2] for file in carryover_files})


def test_sparse_updates_do_not_shuffle_existing_rows(spark, folder, shuffled):
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    write_bronze_items(warehouse, 1, range(ROWS), "a")
    warehouse.refresh()
    write_bronze_items(warehouse, 2, range(0, ROWS, 200), "b")
    shuffled.clear()
    warehouse.refresh()
    assert sum(shuffled) < 0.2
    assert_rows(
        count_by_first_letter(warehouse.silver("items").read()),
        ("a", ROWS - 10),
        ("b", 10),
    )
    assert_rows(
        count_by_first_letter(warehouse.gold("items").read()), ("a", ROWS), ("b", 10)
    )


def test_backlog_carries_rows_over_once_and_reads_stay_scan_only(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 20)
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    write_bronze_items(warehouse, 1, range(100), "a")
    for load_day, letter in enumerate("bcc", 2):
        write_bronze_items(warehouse, load_day, range(0, 200, 10), letter)
    warehouse.refresh()
    for table in (warehouse.silver("items"), warehouse.gold("items")):
        assert count_carryover_increments(table) == 1
        assert not re.search("Exchange|Join|Sort", get_executed_plan(table.read()))
    assert_rows(
        count_by_first_letter(warehouse.gold("items").read()),
        ("a", 100),
        ("b", 20),
        ("c", 20),
    )
    assert_rows(audit_history(warehouse).select("violations"), *[(0,)] * 4)


def test_reads_match_before_and_after_deferred_rewrite(spark, folder, as_if_large):
    table = tables.Table(folder / "unsettled", ["id"])
    for changes in (
        [(key, "first", "insert") for key in (None, 1, 2, 3)],
        [(None, "second", "update"), (1, None, "delete"), (2, None, "delete")],
        [(None, "third", "update"), (1, "back", "insert")],
    ):
        table.apply(create_df(spark, CHANGES_SCHEMA, *changes), more_follow=True)
    all_keys_df = create_df(spark, "id BIGINT", (None,), (1,), (2,), (3,))
    for expected_rewrites in (0, 1):
        assert count_carryover_increments(table) == expected_rewrites
        table.register("unsettled")
        for df in (
            table.read(),
            spark.table("unsettled"),
            table.read_matching(all_keys_df, ["id"]),
        ):
            assert_rows(df, (None, "third"), (1, "back"), (3, "first"))
        table.settle()


@pytest.mark.parametrize(
    ("own", "other"),
    [
        ("int(nullif(id, 7))", "nullif(id, 7)"),
        ("-double(id)", "float(-id)"),
        ("collate('a' || id, 'UTF8_LCASE')", "collate('A' || id, 'UTF8_LCASE')"),
    ],
)
def test_bloom_filter_has_no_false_negatives_when_over_capacity(
    spark, as_if_large, own, other
):
    df = spark.range(1000).selectExpr("id", f"{own} AS key")
    keys_df = spark.range(50).selectExpr(f"{other} AS key")
    candidates, unmatched = (
        to_multiset(split_df.select("id"))
        for split_df in split_by_bloom_filter(df, keys_df, ["key"], 20)
    )
    assert candidates >= to_multiset(
        spark.range(50)
    ) and candidates + unmatched == to_multiset(spark.range(1000))


def test_hashes_are_excluded_from_shuffle_and_restored(spark):
    digest = F.when(F.col("id") > 1, concat_hash(["id"])).when(
        F.col("id") == 1, "older"
    )
    df = spark.range(1000).withColumn("digest", digest)
    shuffled_df = shuffle_without_hash(
        df, "digest", ["id"], lambda stripped_df: stripped_df.repartition(2)
    )
    assert (
        measure_shuffle_bytes(shuffled_df)
        < measure_shuffle_bytes(df.repartition(2)) / 3
    )
    assert to_multiset(shuffled_df) == to_multiset(df)


def test_sparse_deletes_shuffle_only_keys_of_remaining_rows(spark, folder, shuffled):
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    write_bronze_items(warehouse, 1, range(ROWS), "a")
    warehouse.refresh()
    shuffled.clear()
    source = DataFrameSource(spark.range(ROWS).filter("id % 200 > 0"))
    assert warehouse.retire({"items": source}, day(2)) == {"items": 10}
    assert sum(shuffled) < 0.2
    assert_rows(
        count_by_first_letter(warehouse.gold("items").current()), ("a", ROWS - 10)
    )


def test_plain_extracts_shuffle_full_rows_only_for_duplicate_keys(
    spark, folder, shuffled
):
    warehouse = Warehouse(
        spark, folder.path, [replace(ITEMS_SPEC, plain_extracts=True)]
    )
    for name, keys, letter in (
        ("1", range(ROWS), "b"),
        ("2", range(0, ROWS, 200), "a"),
    ):
        items(spark, keys, letter).write.parquet(
            (warehouse.bronze("items") / name).path
        )
    warehouse.refresh(with_gold=False, run_time=day(2))
    assert sum(shuffled) < 0.2
    assert_rows(
        count_by_first_letter(warehouse.silver("items").read()),
        ("b", ROWS - 10),
        ("a", 10),
    )


def test_rebuild_writes_each_row_once(spark, folder, as_if_large, monkeypatch):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 20)
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    write_bronze_items(warehouse, 1, range(100), "a")
    write_bronze_items(warehouse, 2, range(0, 100, 10), "b")
    warehouse.rebuild()
    for table in (warehouse.silver("items"), warehouse.gold("items")):
        assert (
            len(table.head().key_ranges) > 1 and count_carryover_increments(table) == 0
        )
    assert_rows(
        count_by_first_letter(warehouse.gold("items").read()), ("a", 100), ("b", 10)
    )
    assert_rows(audit_history(warehouse).select("violations"), *[(0,)] * 4)


def test_large_gold_load_shuffles_once(spark, folder, shuffled, monkeypatch):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", ROWS // 4)
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    write_bronze_items(warehouse, 1, range(ROWS), "a")
    warehouse.refresh(with_gold=False)
    shuffled.clear()
    warehouse.catch_up_gold()
    assert sum(shuffled) < 1.3
    gold = warehouse.gold("items")
    assert (
        1 < len(gold.head().key_ranges) <= len(get_data_file_mtimes(gold.folder)) <= 12
    )
    assert_rows(count_by_first_letter(gold.read()), ("a", ROWS))


@pytest.mark.parametrize("stretches", [2, 7])
def test_surrogate_keys_are_independent_of_range_count(spark, stretches):
    df = spark.range(-9000, 9000).selectExpr(
        "nullif(id * id * id, 8) AS key", "id AS `a.b`"
    )
    actual_df = add_surrogate_keys(df, ["key"], "sk", 5, stretches)
    assert to_multiset(actual_df) == to_multiset(
        add_surrogate_keys(df, ["key"], "sk", 5)
    )


def test_gold_resumes_after_silver_loss_with_one_shuffle(
    spark, folder, shuffled, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", ROWS // 4)
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    write_bronze_items(warehouse, 1, range(600), "a")
    warehouse.refresh()
    (warehouse.root / "silver").publish_as(warehouse.root / "lost_silver")
    write_bronze_items(warehouse, 2, range(1024, 1024 + ROWS), "b")
    write_bronze_items(warehouse, 3, range(0, 3000, 500), "c")
    shuffled.clear()
    warehouse.rebuild()
    assert sum(shuffled) * ROWS < 1.15 * (
        warehouse.silver("items").head().live_rows + ROWS
    )
    gold = warehouse.gold("items")
    assert_rows(count_by_first_letter(gold.read()), ("a", 600), ("b", ROWS), ("c", 6))
    assert_rows(
        count_by_first_letter(gold.current()), ("a", 598), ("b", ROWS - 3), ("c", 6)
    )
    assert_rows(audit_history(warehouse).select("violations"), *[(0,)] * 4)


def test_archive_deduplication_shuffles_only_duplicate_keys(spark, folder, as_if_large):
    for keys, letter in ((range(ROWS), "a"), *[(range(0, ROWS, 200), "b")] * 2):
        items(spark, keys, letter).write.parquet(
            (folder / "archive").path, mode="append"
        )
    archive_df = spark.read.parquet((folder / "archive").path)
    latest_df = deduplicate_sparse(archive_df, ["id"], ["name"], folder / "scratch")
    assert measure_shuffle_bytes(latest_df) < 0.1 * ROWS * ROW_BYTES
    assert_rows(count_by_first_letter(latest_df), ("a", ROWS - 10), ("b", 10))


def test_bronze_is_smaller_than_default_parquet_copy(spark, folder):
    source_df = items(spark, range(ROWS), "a").withColumn(
        "name", F.md5(F.col("id").cast("string"))
    )
    source_df.write.parquet((folder / "copy").path)
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    warehouse.set_up()
    warehouse.ingest({"items": DataFrameSource(source_df)}, day(2))
    bronze_bytes, copy_bytes = (
        sum(file.stat().st_size for file in get_data_file_mtimes(location))
        for location in (warehouse.bronze("items"), folder / "copy")
    )
    assert bronze_bytes < 0.75 * copy_bytes


def test_sparse_join_does_not_shuffle_unmatched_rows(spark, folder, as_if_large):
    items(spark, range(ROWS), "a").withColumn(
        "id", F.nullif("id", F.lit(0))
    ).write.parquet((folder / "rows").path)
    df = spark.read.parquet((folder / "rows").path)
    lookup_df = spark.range(0, 2 * ROWS, 200).selectExpr(
        "nullif(id, 0) AS id", "'added' AS mark"
    )
    lookup_df = lookup_df.union(lookup_df)
    joined_df = join_sparse(df, lookup_df, ["id"])
    assert measure_shuffle_bytes(joined_df) < 0.1 * ROWS * ROW_BYTES
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "id", "left"))


def test_recovery_shuffles_each_table_once_and_preserves_keys(
    spark, folder, shuffled, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", ROWS // 4)
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    write_bronze_items(warehouse, 2, range(ROWS), "b")
    warehouse.refresh()
    gold = warehouse.gold("items")
    rows_before = to_multiset(gold.read())
    write_bronze_items(warehouse, 1, range(0, ROWS, 200), "a")
    shuffled.clear()
    assert warehouse.recover() == ["items"]
    assert max(shuffled) < 1.3
    assert to_multiset(gold.current()) == rows_before
    assert_rows(count_by_first_letter(gold.read()), ("a", 10), ("b", ROWS))
    assert_rows(audit_history(warehouse).select("violations"), *[(0,)] * 4)


def test_composite_key_backlog_is_shuffled_once_and_partitioned_once(
    spark, folder, shuffled, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", ROWS // 20)
    warehouse = Warehouse(
        spark, folder.path, [replace(ITEMS_SPEC, keys=["id", "changed"])]
    )
    write_bronze_items(warehouse, 1, range(300), "a")
    write_bronze_items(warehouse, 2, range(290, ROWS), "b")
    warehouse.refresh(with_gold=False)
    assert sum(shuffled) < 2.1
    silver = warehouse.silver("items")
    assert (
        len(silver.head().key_ranges) == 32 and count_carryover_increments(silver) == 1
    )
    assert not re.search("Exchange|Join|Sort", get_executed_plan(silver.read()))
    assert_rows(count_by_first_letter(silver.read()), ("a", 290), ("b", ROWS - 290))
