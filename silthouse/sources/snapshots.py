"""Versioned full-table snapshots, with compaction and clustering for faster reads."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silthouse.operators.skew import with_range_bucket
from silthouse.sources.catalog import register_folder, sql_string_literal
from silthouse.sources.folders import Folder

TARGET_FILE_BYTES = 128 * 1024 * 1024
Z_ORDER_BITS = 10


def write_snapshot(
    df: DataFrame,
    folder: Folder,
    name: str | None = None,
    partition_by: Sequence[str] = (),
    codec: str = "snappy",
) -> DataFrame:
    """Write ``df`` as the next snapshot version in ``folder`` and read it back.

    Each write creates a new version rather than overwriting, so a job can read the table it is
    replacing and readers never see a row twice. If ``name`` is given, that catalog table is
    pointed at the new version.
    """
    version_folder = write_version(df, folder, partition_by, codec)
    if name:
        register_folder(name, version_folder, df.schema, partition_by)
    return folder.spark.read.schema(df.schema).parquet(version_folder.path)


def write_version(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    codec: str = "snappy",
) -> Folder:
    """Atomically publish ``df`` as the next numbered version and return its folder."""
    latest_folder = last_version(folder)
    version_folder = (
        folder / f"v{int(latest_folder.name[1:]) + 1 if latest_folder else 1:08d}"
    )
    with folder.draft() as staging:
        df.write.parquet(
            staging.path, partitionBy=list(partition_by), compression=codec
        )
        staging.publish_as(version_folder)
    return version_folder


def last_version(folder: Folder) -> Folder | None:
    return folder.last("v[0-9]*")


def cluster_table(
    name: str,
    columns: Sequence[str],
    folder: Folder,
    z_order: bool = False,
    file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
) -> None:
    """Compact an unpartitioned Parquet table and sort it for data skipping.

    The files are written to a new version in ``folder``, then the table location is switched in one
    step. A skewed value that exceeds one file is split across files to avoid overloading one task.

    Args:
        z_order: Use Z-ordering to weight the columns equally, for filters on any one of them. The
            default is a lexicographic sort, which favours filters on the first column.
        min_files: Minimum number of files to target. Filters skip whole files, so even a table
            that fits in one file can benefit from being split.
    """
    spark = folder.spark
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        raise ValueError(
            f"{name} is partitioned; write it again with write_snapshot instead"
        )
    table_df = spark.table(name)
    files_df = table_df.select("_metadata.file_path", "_metadata.file_size").distinct()
    total_bytes = files_df.agg(F.zeroifnull(F.sum("file_size"))).first()[0]
    num_files = max(min_files, math.ceil(total_bytes / file_bytes))
    keyed_df = table_df.withColumn(
        "_origin", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    if z_order:
        keyed_df = _with_z_value(keyed_df, columns)
        columns = ["_z", *columns]
    clustered_df = keyed_df.repartitionByRange(
        num_files, *columns, "_origin"
    ).sortWithinPartitions(*columns)
    version_folder = write_version(clustered_df.drop("_origin", "_z"), folder)
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {sql_string_literal(version_folder.uri)}"
    )
    spark.catalog.refreshTable(name)


def _with_z_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the Z-order value ``_z`` by bit-interleaving the columns' evenly distributed ranks."""
    num_columns = len(columns)
    bits = min(Z_ORDER_BITS, 63 // num_columns)
    bit_spread_lookup = [
        int(("0" * (num_columns - 1)).join(f"{rank:b}"), 2) for rank in range(2**bits)
    ]
    spread_bits = F.expr(
        f"array({', '.join(f'{value}L' for value in bit_spread_lookup)})"
    )[F.col("_rank")]
    result_df = df.withColumn("_z", F.lit(0).cast("long"))
    for column in columns:
        ranked_df = with_range_bucket(
            result_df, [column], "_rank", 2**bits, unjoined=df
        )
        result_df = ranked_df.withColumn("_z", 2 * F.col("_z") + spread_bits).drop(
            "_rank"
        )
    return result_df
