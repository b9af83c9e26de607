import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from silthouse.operators.merge import with_change_type, upsert_changes
from silthouse.sources import key_ranges
from silthouse.sources.tables import Table
from tests.support import (
    assert_rows,
    to_multiset,
    get_data_file_mtimes,
    get_executed_plan,
    create_df,
    settings,
    corrupt_files,
)

CHANGES_SCHEMA = "id INT, value STRING, _change STRING"
SECOND_INCREMENT = (None, "second", "update"), (1, None, "delete"), (3, "new", "insert")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def table(spark, folder):
    table = Table(folder / "a table", ["id"])
    table.apply(
        create_df(
            spark, CHANGES_SCHEMA, *[(key, "first", "insert") for key in (None, 1, 2)]
        )
    )
    table.apply(create_df(spark, CHANGES_SCHEMA, *SECOND_INCREMENT))
    return table


def test_updates_and_deletes_supersede_earlier_rows(table):
    assert_rows(table.read(), (None, "second"), (2, "first"), (3, "new"))
    head = table.head()
    assert (head.inserted, head.updated, head.deleted, head.live_rows) == (1, 1, 1, 3)


def test_deleted_key_can_be_reinserted(spark, table):
    table.apply(create_df(spark, CHANGES_SCHEMA, (1, "back", "insert")))
    assert_rows(table.read().filter("id = 1"), (1, "back"))


def test_time_travel_reads_earlier_snapshot(table):
    *_, first_commit = table.receipts()
    assert_rows(table.read(first_commit), (None, "first"), (1, "first"), (2, "first"))


def test_read_changes_skips_older_files(table):
    changes_df = table.read_changes(1, table.head())
    assert_rows(changes_df, *SECOND_INCREMENT)
    assert all("_increment=00000002" in file for file in changes_df.inputFiles())


def test_unchanged_rows_write_no_data(spark, table):
    files_before = get_data_file_mtimes(table.folder)
    assert (
        table.apply(
            create_df(spark, CHANGES_SCHEMA, (2, "first", "unchanged"))
        ).unchanged
        == 1
    )
    assert get_data_file_mtimes(table.folder) == files_before


def test_failed_write_leaves_no_partial_output(spark, table):
    paths_before = sorted(Path(table.folder.path).iterdir())
    failing_df = spark.range(100).selectExpr(
        "int(id)", "if(id = 99, raise_error('x'), '') AS value"
    )
    with pytest.raises(PySparkException):
        table.apply(failing_df.withColumn("_change", F.lit("insert")))
    assert sorted(Path(table.folder.path).iterdir()) == paths_before


def test_write_json_does_not_overwrite_existing_file(folder):
    folder.write_json("state.json", 1)
    with pytest.raises(FileExistsError):
        folder.write_json("state.json", 2)
    assert folder.read_json("state.json") == 1


def test_other_table_instance_sees_new_commits_and_metadata(spark, table):
    reader = Table(table.folder, ["id"])
    assert reader.head().number == 2
    table.apply(create_df(spark, CHANGES_SCHEMA), cursor=7)
    table.apply(create_df(spark, CHANGES_SCHEMA))
    assert (reader.head().number, reader.head().notes) == (4, {"cursor": 7})


def test_compaction_merges_files_and_preserves_rows_and_change_feed(table):
    rows_before = to_multiset(table.read())
    compaction_commit = table.compact()
    assert to_multiset(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read_changes(1, compaction_commit), *SECOND_INCREMENT)


def test_direct_and_catalog_reads_are_scan_only(spark, table):
    table.register("scanned")
    with settings(spark, NO_BROADCAST_CONF):
        for df in (table.read(), spark.table("scanned")):
            assert not re.search("Exchange|Join|Sort", get_executed_plan(df))


def test_small_load_reads_and_rewrites_only_affected_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 150)
    table = Table(folder / "large", ["id"])
    table.apply(
        with_change_type(
            spark.range(1024).selectExpr("id", "'first' AS value"), "insert"
        )
    )
    assert table.head().key_ranges == {f"keys-{index}" for index in range(8)}
    files_before = get_data_file_mtimes(folder)
    corrupt_files(
        file
        for file in files_before
        if not re.search("00002/_partition=keys-[05]/", str(file))
    )

    batch_df = create_df(
        spark, "id INT, value STRING", (3, "first"), (700, "later"), (5000, "new")
    )
    with settings(spark, NO_BROADCAST_CONF):
        commit = table.apply(upsert_changes(table.read_for(batch_df), batch_df, ["id"]))

    assert (commit.inserted, commit.updated, commit.unchanged) == (1, 1, 1)
    written_partitions = {
        file.parent.parent.name
        for file in get_data_file_mtimes(folder).keys() - files_before
    }
    assert written_partitions == {"_partition=keys-5", "_partition=keys-39"}
    counts_df = table.read_for(batch_df).groupBy("value").count()
    assert_rows(counts_df, ("first", 255), ("later", 1), ("new", 1))


@pytest.mark.parametrize(
    "rows_per_range", [20, 10**6], ids=["many ranges", "one range"]
)
def test_composite_key_supports_type_widening(
    spark, folder, monkeypatch, rows_per_range
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", rows_per_range)
    table = Table(folder / "pairs", ["a", "b"])
    table.apply(
        with_change_type(
            spark.range(100).selectExpr("'x' AS a", "int(id) AS b", "0 AS n"), "insert"
        )
    )
    batch_df = create_df(
        spark, "a STRING, b BIGINT, n INT", ("x", 7, 1), ("x", 2**40, 1)
    )
    table.apply(upsert_changes(table.read_for(batch_df), batch_df, table.keys))
    assert_rows(
        table.read(), *[("x", b, int(b in (7, 2**40))) for b in (*range(100), 2**40)]
    )


def test_catalog_view_reflects_updates_schema_evolution_and_compaction(spark, table):
    evolved_df = create_df(
        spark, f"{CHANGES_SCHEMA}, extra INT", (2, "wide", "update", 1)
    )
    for step in (lambda: None, lambda: table.apply(evolved_df), table.compact):
        step()
        table.register("followed")
        assert spark.table("followed").columns == table.read().columns
        assert to_multiset(spark.table("followed")) == to_multiset(table.read())


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        Table(folder / "missing").read()
