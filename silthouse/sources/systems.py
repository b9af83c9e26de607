"""Source connectors for watermark-based incremental extraction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from silthouse.functions.times import WATERMARK_FLOOR, to_naive_utc, timestamp_literal
from silthouse.operators.extract import watermark_to_timestamp, max_watermark, in_window
from silthouse.session import shared_folder
from silthouse.sources.folders import Folder
from silthouse.sources.snapshots import last_version, write_snapshot

_FILE_MODIFICATION_TIME = "_metadata.file_modification_time"


class Source(Protocol):
    """A single table in a source system."""

    def high_watermark(self, column: str, until: datetime | None = None) -> datetime:
        """Return the maximum watermark at or before ``until``, or ``WATERMARK_FLOOR`` if none."""

    def window(self, column: str, start: datetime, end: datetime) -> DataFrame:
        """Return all columns of the rows where ``start < column <= end``."""

    def keys(self, columns: Sequence[str]) -> DataFrame:
        """Return the key columns of all rows, regardless of watermark."""


class DataFrameSource:
    """A source backed by any DataFrame, such as a catalog table."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def high_watermark(self, column: str, until: datetime | None = None) -> datetime:
        df = (
            self.rows.filter(watermark_to_timestamp(column) <= timestamp_literal(until))
            if until
            else self.rows
        )
        return df.agg(max_watermark(column)).first()[0]

    def window(self, column: str, start: datetime, end: datetime) -> DataFrame:
        return self.rows.filter(in_window(column, start, end))

    def keys(self, columns: Sequence[str]) -> DataFrame:
        return self.rows.select(*columns)


class ParquetSource:
    """A source backed by the Parquet files at a path, which are relisted for every extract.

    Spark cannot use TIMESTAMP_NTZ statistics for data skipping, so each file's maximum watermark is
    stored in an index table in ``index_folder``. A run scans only the files modified at or after
    the oldest unindexed file, and opens none if nothing has changed. Without ``index_folder``, the
    index is temporary and private to this instance.
    """

    def __init__(self, path: Folder, index_folder: Folder | None = None):
        self._path, self._memory = path, index_folder
        self._tops: dict[str, DataFrame] = {}

    @cached_property
    def rows(self) -> DataFrame:
        """All rows as of the most recent file listing."""
        return self._path.spark.read.parquet(self._path.path)

    def high_watermark(self, column: str, until: datetime | None = None) -> datetime:
        latest_watermark = self._note_tops(column)
        if until and to_naive_utc(until) < latest_watermark:
            return DataFrameSource(self.rows).high_watermark(column, until)
        return latest_watermark

    def window(self, column: str, start: datetime, end: datetime) -> DataFrame:
        df = self.rows.filter(in_window(column, start, end))
        if column not in self._tops or start <= WATERMARK_FLOOR:
            return df
        candidate_files_df = self._tops[column].filter(
            F.col("top") > timestamp_literal(start)
        )
        return _filter_files_modified_since(
            df, candidate_files_df.agg(F.min("written")).first()[0]
        )

    def keys(self, columns: Sequence[str]) -> DataFrame:
        return self._path.spark.read.parquet(self._path.path).select(*columns)

    def _note_tops(self, column: str) -> datetime:
        """Refresh the per-file watermark index and return the overall maximum watermark."""
        spark = self._path.spark
        self._memory = self._memory or shared_folder(spark).temporary()
        self.rows, index_version = spark.read.parquet(self._path.path), last_version(
            self._memory / column
        )
        file_watermarks_df = _max_watermark_per_file(self.rows, column)
        if index_version:
            files_df = spark.read.format("binaryFile").load(
                self._path.path, recursiveFileLookup=True
            )
            index_df = spark.read.schema(file_watermarks_df.schema).parquet(
                index_version.path
            )
            index_df = files_df.select(_file_identity_columns()).join(
                index_df, ["file", "size", "written"], "left"
            )
            min_unindexed_mtime = F.min(F.when(F.isnull("top"), F.col("written")))
            since_micros, latest_watermark = index_df.agg(
                min_unindexed_mtime, max_watermark("top")
            ).first()
            if since_micros is None:
                self._tops[column] = index_df
                return latest_watermark
            scanned_df = _max_watermark_per_file(
                _filter_files_modified_since(self.rows, since_micros), column
            )
            file_watermarks_df = index_df.filter(
                F.col("written") < since_micros
            ).unionByName(scanned_df)
        observation = Observation()
        observed_df = file_watermarks_df.observe(
            observation, max_watermark("top").alias("greatest")
        )
        self._tops[column] = write_snapshot(observed_df, self._memory / column)
        return observation.get["greatest"]


def _file_identity_columns() -> list[Column]:
    mtime_micros = F.unix_micros(_FILE_MODIFICATION_TIME).alias("written")
    return [
        F.expr("_metadata.file_path AS file"),
        F.expr("_metadata.file_size AS size"),
        mtime_micros,
    ]


def _max_watermark_per_file(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(_file_identity_columns()).agg(
        max_watermark(column).alias("top")
    )


def _filter_files_modified_since(
    rows: DataFrame, since_micros: int | None
) -> DataFrame:
    """Keep rows from files modified at or after ``since_micros``. Spark prunes the other files."""
    return rows.filter(
        F.col(_FILE_MODIFICATION_TIME)
        >= F.timestamp_micros(F.lit(since_micros).cast("long"))
    )


@dataclass(frozen=True)
class JdbcSource:
    """A relational table read over JDBC. Aggregates and the watermark filter are pushed down.

    Column names are sent as standard quoted identifiers, so their case must match the database's.

    Attributes:
        split_by: Numeric column used to range-partition the read, ideally an indexed key.
        connections: Number of partitions to read in parallel when ``split_by`` is set.
        options: Additional options for Spark's JDBC reader, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    split_by: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def high_watermark(self, column: str, until: datetime | None = None) -> datetime:
        where_clause = (
            f'WHERE "{column}" <= {_format_jdbc_timestamp(until)}' if until else ""
        )
        watermark_df = self._read(
            query=f'SELECT MAX("{column}") AS "top" FROM {self.table} {where_clause}'
        )
        return watermark_df.agg(max_watermark("top")).first()[0]

    def window(self, column: str, start: datetime, end: datetime) -> DataFrame:
        predicate = f'"{column}" BETWEEN {_format_jdbc_timestamp(start)} AND {_format_jdbc_timestamp(end)}'
        df = self._read(dbtable=self.table, **self._split(predicate))
        return df.filter(in_window(column, start, end))

    def keys(self, columns: Sequence[str]) -> DataFrame:
        return self._read(dbtable=self.table, **self._split("1 = 1")).select(*columns)

    def _split(self, predicate: str) -> dict:
        """Return JDBC partitioning options with bounds from matching rows, not the whole table."""
        if not self.split_by:
            return {}
        bounds_df = self._read(
            query=f'SELECT MIN("{self.split_by}") AS "low", MAX("{self.split_by}") AS "high" '
            f"FROM {self.table} WHERE {predicate}"
        )
        lower_bound, upper_bound = bounds_df.select(
            F.floor("low"), F.ceil("high")
        ).first()
        return {
            "partitionColumn": self.split_by,
            "lowerBound": int(lower_bound or 0),
            "upperBound": int(upper_bound or 0),
            "numPartitions": self.connections,
        }

    def _read(self, **options) -> DataFrame:
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return self.spark.read.format("jdbc").load(
            **{**defaults, **self.options, **options}
        )


def _format_jdbc_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in JDBC escape syntax, which each driver translates to its SQL dialect."""
    return f"{{ts '{to_naive_utc(timestamp).isoformat(' ')}'}}"
