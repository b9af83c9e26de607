from dataclasses import replace
from datetime import datetime, timedelta
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException

from silthouse.config import TableSpec
from silthouse.functions.times import WATERMARK_FLOOR, timestamp_literal
from silthouse.plans.ingest import land_window
from silthouse.plans.warehouse import Warehouse
from silthouse.sources.bronze import (
    batch_watermark,
    has_files,
    list_landed,
    read_bronze,
    read_paths,
    select_file_and_load_time,
)
from silthouse.sources.systems import DataFrameSource, JdbcSource, ParquetSource
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    day,
    get_executed_plan,
    create_df,
    settings,
    corrupt_files,
)

SCHEMA = "id BIGINT, changed TIMESTAMP_NTZ"
ITEMS_SPEC = TableSpec("items", "id", "changed")
OTHERS_SPEC = replace(ITEMS_SPEC, name="others")


@pytest.fixture
def warehouse(spark, folder):
    warehouse = Warehouse(spark, folder.path, [ITEMS_SPEC])
    warehouse.set_up()
    return warehouse


def ingest(warehouse, *rows, until=None):
    source = DataFrameSource(create_df(warehouse.spark, SCHEMA, *rows))
    (result,) = warehouse.ingest({"items": source}, day(28), until)
    return result


def read_bronze_ids(warehouse):
    return sorted(row.id for row in read_bronze(warehouse.bronze("items")).collect())


def test_window_excludes_lower_bound_and_null_watermarks(warehouse):
    ingest(warehouse, (1, day(1)), (2, None), (3, WATERMARK_FLOOR))
    result = ingest(warehouse, (1, day(1)), (4, day(1)), (5, day(2)), (6, day(2)))
    assert read_bronze_ids(warehouse) == [1, 5, 6]
    assert result.batch_name == "items_20250102000000"
    assert warehouse.watermarks.fetch(ITEMS_SPEC).value == day(2)


def test_ingest_without_new_rows_is_noop(warehouse):
    ingest(warehouse, (1, day(1)))
    state_before = get_data_file_mtimes(warehouse.root), warehouse.watermarks.fetch(
        ITEMS_SPEC
    )
    assert ingest(warehouse, (1, day(1))).batch is None
    assert (
        get_data_file_mtimes(warehouse.root),
        warehouse.watermarks.fetch(ITEMS_SPEC),
    ) == state_before


def test_backlog_can_be_ingested_in_subsecond_windows(warehouse):
    rows = [(row_id, day(1) + timedelta(microseconds=row_id)) for row_id in (1, 2)]
    ingest(warehouse, *rows, until=rows[0][1])
    assert read_bronze_ids(warehouse) == [1]
    ingest(warehouse, *rows)
    assert read_bronze_ids(warehouse) == [1, 2]


def test_retry_reuses_existing_batch_and_advances_watermark(spark, warehouse):
    source = DataFrameSource(create_df(spark, SCHEMA, (1, day(1))))
    land_window(
        ITEMS_SPEC, source, warehouse.watermarks, warehouse.bronze("items"), day(27)
    )
    assert warehouse.watermarks.fetch(ITEMS_SPEC).value == WATERMARK_FLOOR
    ingest(warehouse, (1, day(1)))
    assert read_bronze_ids(warehouse) == [1]
    assert warehouse.watermarks.fetch(ITEMS_SPEC).value == day(1)


def test_retry_ingests_rows_added_to_window_between_attempts(spark, warehouse):
    for rows in ([(1, day(5))], [(1, day(5)), (2, day(3))]):
        source = DataFrameSource(create_df(spark, SCHEMA, *rows))
        land_window(
            ITEMS_SPEC, source, warehouse.watermarks, warehouse.bronze("items"), day(27)
        )
    ingest(warehouse, *rows, (3, day(5)))
    assert read_bronze_ids(warehouse) == [1, 2, 3]
    assert_rows(
        read_bronze(warehouse.bronze("items")).select(batch_watermark()),
        *[(day(5),)] * 3,
    )


def test_watermark_reset_reloads_even_if_high_watermark_is_unchanged(warehouse):
    ingest(warehouse, (1, day(2)))
    warehouse.watermarks.seed([ITEMS_SPEC])
    ingest(warehouse, (1, day(2)), (2, day(1)))
    assert read_bronze_ids(warehouse) == [1, 1, 2]


def test_watermarks_are_per_table_and_monotonic(warehouse):
    store = warehouse.watermarks
    archive_spec = replace(ITEMS_SPEC, schema="archive")
    with pytest.raises(KeyError):
        store.fetch(archive_spec)
    store.advance(ITEMS_SPEC, day(5))
    store.advance(ITEMS_SPEC, day(3))
    store.seed([archive_spec])
    store.seed([archive_spec])
    warehouse.set_up()
    assert store.fetch(archive_spec).entry == 1
    assert_rows(
        store.read(),
        ("dbo", "items", "changed", day(5)),
        ("archive", "items", "changed", WATERMARK_FLOOR),
    )


def test_lookback_ingests_late_arriving_rows_once(spark, folder):
    warehouse = Warehouse(
        spark, folder.path, [replace(ITEMS_SPEC, lookback=timedelta(days=3))]
    )
    warehouse.set_up()
    rows = [(1, day(9))]
    ingest(warehouse, *rows)
    for late_row in [(2, day(7)), (3, day(8)), (4, day(6))]:
        rows.append(late_row)
        last_result = ingest(warehouse, *rows)
    assert last_result.batch is None
    assert read_bronze_ids(warehouse) == [1, 2, 3]
    assert warehouse.watermarks.fetch(ITEMS_SPEC).value == day(9)


def test_failed_table_commits_nothing_and_other_tables_are_still_ingested(
    spark, folder
):
    warehouse = Warehouse(spark, folder.path, [OTHERS_SPEC, ITEMS_SPEC])
    valid_df = spark.range(50).selectExpr("id", "TIMESTAMP_NTZ '2025-01-01' AS changed")
    failing_df = valid_df.selectExpr(
        "*", "if(id = 49, raise_error('lost'), '') AS value"
    )
    with pytest.raises(PySparkException):
        warehouse.run(
            {"others": DataFrameSource(failing_df), "items": DataFrameSource(valid_df)}
        )
    assert not has_files(warehouse.bronze("others"))
    assert warehouse.watermarks.fetch(OTHERS_SPEC).value == WATERMARK_FLOOR
    assert warehouse.watermarks.fetch(ITEMS_SPEC).value == day(1)
    assert not warehouse.silver("items").exists()


def test_parquet_source_discovers_new_files_without_rereading_old_files(spark, folder):
    def write_partition(name, *rows):
        create_df(spark, SCHEMA, *rows).coalesce(1).write.parquet(
            f"{source_folder.path}/part={name}"
        )

    source_folder = folder / "source"
    write_partition("a", (0, None))
    write_partition("old", (1, day(1)), (2, None))
    source = ParquetSource(source_folder, folder / "memory")
    assert source.high_watermark("changed") == day(1)
    corrupt_files(get_data_file_mtimes(source_folder / "part=old"))

    write_partition("new", (3, day(1)), (4, day(3)))
    assert source.high_watermark("changed") == day(3)
    window_df = source.window("changed", day(1), day(3))
    assert_rows(window_df, (4, day(3), "new"))
    assert "part-0" not in get_executed_plan(window_df)

    corrupt_files(get_data_file_mtimes(source_folder / "part=new"))
    mtimes_before = get_data_file_mtimes(folder)
    assert ParquetSource(source_folder, folder / "memory").high_watermark(
        "changed"
    ) == day(3)
    assert get_data_file_mtimes(folder) == mtimes_before


def test_list_landed_returns_batch_folder_unless_shared_by_multiple_loads(
    spark, folder
):
    def write_load(path, loaded_at, num_files):
        df = spark.range(0, 50, 1, num_files).withColumn(
            "loaded_at", timestamp_literal(loaded_at)
        )
        df.write.parquet((folder / path).path, mode="append")

    write_load("whole batch", day(1), num_files=20)
    write_load("shared", day(2), num_files=3)
    write_load("shared", day(3), num_files=1)
    landed = list_landed(select_file_and_load_time(read_bronze(folder)))
    assert landed.row_counts == {day(1): 50, day(2): 50, day(3): 50}
    assert [len(paths) for _, paths in sorted(landed.paths.items())] == [1, 3, 1]
    assert all(
        read_paths(spark, paths).count() == 50 for paths in landed.paths.values()
    )


def test_rejects_load_time_earlier_than_previous_run(spark, warehouse):
    warehouse.run(
        {"items": DataFrameSource(create_df(spark, SCHEMA, (1, day(1))))}, day(30)
    )
    with pytest.raises(ValueError, match="already holds"):
        ingest(warehouse, (2, day(2)))
    assert read_bronze_ids(warehouse) == [1]


def test_jdbc_source_partitions_read_and_pushes_down_window_predicates(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    max_timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    expected = [(-5, day(2), None), (7, day(3), ""), (2**62, max_timestamp, " ß🎵 ")]
    df = create_df(
        spark,
        f"{SCHEMA}, name STRING",
        (0, day(1), "old"),
        (1, None, "never"),
        *expected,
    )
    df.write.jdbc(f"{url};create=true", "items")
    source = JdbcSource(spark, url, "items", split_by="id", connections=3)

    assert source.high_watermark("changed") == max_timestamp
    assert source.high_watermark("changed", until=day(2)) == day(2)
    window_df = source.window("changed", day(1), max_timestamp)
    assert_rows(window_df, *expected)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(window_df.select("*"))
    assert "numPartitions=3" in plan
    assert "*GreaterThan(changed" in plan and "*LessThanOrEqual(changed" in plan
