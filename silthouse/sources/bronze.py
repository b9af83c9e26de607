"""Bronze layer: append-only raw Parquet extracts, with a folder per table and subfolder per batch."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silthouse.config import LOADED_AT
from silthouse.sources.folders import Folder

LOAD_TIME_SCHEMA = f"{LOADED_AT} TIMESTAMP_NTZ"

_VISIBLE_FILES_GLOB = "[^_.]*"


class BronzeListing(NamedTuple):
    """Bronze paths keyed by their (min, max) load time, and row counts per load."""

    paths: dict[tuple[datetime, datetime], list[str]]
    row_counts: dict[datetime, int]

    def mixed_paths(self, since: datetime) -> list[str]:
        """Return paths that contain multiple loads, with at least one at or after ``since``."""
        load_ranges = [
            (first, last)
            for first, last in self.paths
            if first != last and last >= since
        ]
        return [path for load_range in load_ranges for path in self.paths[load_range]]


def batch_folder(
    bronze: Folder, table: str, watermark: datetime, entry_id: int
) -> Folder:
    """Return an extract's batch folder: ``<table>_<yyyyMMddHHmmss>/<microseconds>-<entry_id>``.

    A retry starts from the same stored watermark entry, so it resolves to the same folder. A reload
    after a reset, or a second extract within the same second, always gets a different folder.
    """
    return (
        bronze / f"{table}_{watermark:%Y%m%d%H%M%S}" / f"{watermark:%f}-{entry_id:08d}"
    )


def batch_watermark() -> Column:
    """Parse the full-precision batch watermark from a bronze row's file path."""
    watermark_str = F.regexp_extract(
        "_metadata.file_path", r"_(\d{14}/\d{6})-[-\d]+/[^/]+$", 1
    )
    return F.to_timestamp_ntz(
        F.nullif(watermark_str, F.lit("")), F.lit("yyyyMMddHHmmss/SSSSSS")
    )


def has_files(bronze: Folder) -> bool:
    """Return whether any data has been published at this path."""
    return bronze.is_file() or bronze.count(_VISIBLE_FILES_GLOB) > 0


def read_bronze(bronze: Folder) -> DataFrame:
    """Read all rows of a bronze table. Columns missing from older batches are null."""
    return read_paths(bronze.spark, [bronze.path])


def read_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files and folders recursively, merging their schemas unless one is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths, mergeSchema=True, recursiveFileLookup=True)


def select_file_and_load_time(df: DataFrame) -> DataFrame:
    """Select the file path and load time of each bronze row."""
    return df.select(F.col("_metadata.file_path").alias("file"), LOADED_AT)


def list_landed(df: DataFrame) -> BronzeListing:
    """Build a ``BronzeListing`` from the output of ``select_file_and_load_time``.

    One row per load and one per batch folder are collected to the driver, regardless of file count.
    Files are only enumerated when they share a folder with files from other loads, a layout that
    ingestion never produces.
    """
    load_ranges = (
        df.groupBy("file", LOADED_AT)
        .count()
        .withColumn("time", F.col(LOADED_AT))
        .groupingSets([["file"], [LOADED_AT]], "file", LOADED_AT)
        .agg(
            F.struct(F.min("time"), F.max("time")).alias("span"),
            F.sum("count").alias("rows"),
        )
        .withColumn("folder", F.regexp_replace("file", "/[^/]*$", ""))
    )
    summary = load_ranges.groupBy("folder", "span").agg(
        F.count("*"), F.min("file"), F.sum("rows")
    )
    listing, mixed_folders = BronzeListing({}, {}), []
    for folder, (first, last), file_count, file, row_count in summary.collect():
        if first is None:
            raise ValueError(
                f"landed rows have no {LOADED_AT}; describe them as plain extracts"
            )
        if folder is None:
            listing.row_counts[first] = row_count
        elif file_count == 1 or file_count == Folder(
            df.sparkSession, unquote(folder)
        ).count(_VISIBLE_FILES_GLOB):
            path = folder if file_count > 1 else file
            listing.paths.setdefault((first, last), []).append(unquote(path))
        else:
            mixed_folders.append(folder)
    if mixed_folders:
        file_groups = load_ranges.filter(F.col("folder").isin(mixed_folders)).groupBy(
            "folder", "span"
        )
        for _, load_range, files in file_groups.agg(F.collect_list("file")).collect():
            if len(files) > 1:
                listing.paths.setdefault(tuple(load_range), []).extend(
                    map(unquote, files)
                )
    return listing
