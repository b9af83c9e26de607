from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from silthouse.operators.quality import ForeignKey
from silthouse.operators.star import ViewPart, star_view
from silthouse.plans.quarantine import quarantine_orphans
from silthouse.sources.snapshots import cluster_table, write_snapshot
from tests.support import (
    assert_rows,
    to_multiset,
    get_data_file_mtimes,
    get_executed_plan,
    create_df,
)


def test_write_snapshot_can_overwrite_its_source_table(spark, folder):
    write_snapshot(spark.range(3), folder, "numbers")
    write_snapshot(spark.table("numbers").filter("id > 0"), folder, "numbers")
    assert_rows(spark.table("numbers"), (1,), (2,))


def test_partitioned_snapshot_preserves_nulls_supports_pruning_and_uses_codec(
    spark, folder
):
    df = create_df(spark, "id INT, month INT", (1, 7), (2, 8), (3, None))
    for _ in range(2):
        snapshot_df = write_snapshot(
            df, folder, "months", partition_by=["month"], codec="zstd"
        )
    assert (
        to_multiset(snapshot_df)
        == to_multiset(spark.table("months"))
        == to_multiset(df)
    )
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(
        snapshot_df.filter("month = 7")
    )
    assert all(
        file.name.endswith(".zstd.parquet") for file in get_data_file_mtimes(folder)
    )


def test_write_snapshot_does_not_overwrite_managed_table(spark, folder):
    spark.range(2).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="external"):
        write_snapshot(create_df(spark, "other STRING"), folder, "managed")
    assert spark.table("managed").count() == 2


def test_clustering_sorts_compacts_and_splits_skewed_key(spark, folder):
    df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 50, id % 97) AS country", "id % 3 AS plan"
    )
    unclustered_df = write_snapshot(df.repartition(20), folder, "scattered")
    total_bytes = sum(file.stat().st_size for file in get_data_file_mtimes(folder))

    cluster_table(
        "scattered", ["country", "plan"], folder, file_bytes=total_bytes // 8 + 1
    )

    assert (
        to_multiset(spark.table("scattered"))
        == to_multiset(unclustered_df)
        == to_multiset(df)
    )
    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in sorted(get_data_file_mtimes(folder / "v00000002"))
    ]
    assert len(rows_by_file) == len(spark.table("scattered").inputFiles()) == 8
    assert max(map(len, rows_by_file)) < 6000 / 6
    rows_in_file_order = [
        tuple(row.values()) for file_rows in rows_by_file for row in file_rows
    ]
    assert all(
        previous <= current for previous, current in pairwise(rows_in_file_order)
    )


def test_clustering_compacts_small_files(spark, folder):
    write_snapshot(spark.range(1230).repartition(6), folder, "few")
    cluster_table("few", ["id"], folder)
    assert len(spark.table("few").inputFiles()) == 1
    assert spark.table("few").count() == 1230


def test_z_order_narrows_per_file_range_of_both_columns(spark, folder):
    grid_df = spark.range(40_000).selectExpr("id % 200 AS x", "id DIV 200 AS y")
    write_snapshot(grid_df.repartition(20), folder, "grid")
    total_bytes = sum(file.stat().st_size for file in get_data_file_mtimes(folder))

    cluster_table(
        "grid", ["x", "y"], folder, z_order=True, file_bytes=total_bytes // 16 + 1
    )

    assert to_multiset(spark.table("grid")) == to_multiset(grid_df)
    data_by_file = [
        pq.read_table(file).to_pydict()
        for file in get_data_file_mtimes(folder / "v00000002")
    ]
    for column in "xy":
        total_range = sum(
            max(data[column]) - min(data[column]) + 1 for data in data_by_file
        )
        assert total_range / len(data_by_file) < 200 / 2


def test_every_row_is_either_accepted_or_quarantined(spark, folder):
    df = create_df(spark, "a INT, b INT", (1, 1), (1, 1), (1, 2), (None, 2))
    foreign_keys = [
        ForeignKey(name, create_df(spark, f"{name} INT", (1,), (1,), (None,)))
        for name in "ab"
    ]
    quarantine_orphans(df, foreign_keys, folder, "accepted", "quarantined")
    assert_rows(spark.table("accepted"), (1, 1), (1, 1))
    assert_rows(spark.table("quarantined"), (1, 2, "b"), (None, 2, "a,b"))


def test_star_view_requires_join_condition(spark):
    parts = [ViewPart(spark.range(2), alias, [f"{alias}.id"]) for alias in "ab"]
    with pytest.raises(ValueError, match="condition"):
        star_view(spark, parts)
