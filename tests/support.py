"""Helpers shared by the tests."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silthouse.functions.times import timestamp_literal
from silthouse.session import run_concurrently
from silthouse.sources.folders import Folder


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    assert to_multiset(actual) == to_multiset(expected)


def write_bronze_load(
    bronze: Folder, loaded_at: datetime, schema: str, *rows: tuple
) -> None:
    """Write the rows to a bronze folder as a single batch."""
    batch_df = create_df(bronze.spark, schema, *rows).withColumn(
        "loaded_at", timestamp_literal(loaded_at)
    )
    batch_df.coalesce(1).write.parquet((bronze / f"batch_{len(bronze.glob('*'))}").path)


def get_data_file_mtimes(folder: Folder) -> dict[Path, int]:
    """Return the modification time of each Parquet data file under a local folder."""
    files = Path(folder.path.removeprefix("file:")).rglob("part-*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return its uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if node_name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_and_stop(job: Callable[[Callable], None], max_writes: int) -> None:
    """Run a streaming job that takes an after-write hook, and interrupt it after `max_writes` writes."""
    write_counter = count(1)

    def interrupt_at_limit(*_) -> None:
        if next(write_counter) == max_writes:
            raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(interrupt_at_limit)


def corrupt_files(files: Iterable[Path]) -> None:
    """Zero out files so reads fail, preserving size and mtime so listings are unchanged."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def without_surrogate_key(
    job: Callable[[SparkSession, str], DataFrame], name: str
) -> Callable:
    """Wrap a job to drop its first column, which must be a unique, non-null bigint called `name`."""

    def run_job(spark: SparkSession, data_dir: str) -> DataFrame:
        df = job(spark, data_dir)
        keys = [row[0] for row in df.collect()]
        assert df.dtypes[0] == (name, "bigint")
        assert len(set(keys) - {None}) == len(keys)
        return df.drop(name)

    return run_job


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def assert_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    data_dirs: Sequence[str],
) -> None:
    """Assert that the query and SQL return the same columns and rows per dataset, within float tolerance."""

    def compare_results(data_dir: str) -> list:
        actual_df = query(spark, data_dir)
        connection = connect_duckdb(data_dir)
        expected = connection.sql(sql)
        assert actual_df.columns == list(expected.columns)
        actual_rows = _sort_rows(actual_df.collect())
        expected_rows = _sort_rows(expected.fetchall())
        assert actual_rows == [
            tuple(map(_approx_if_float, row)) for row in expected_rows
        ], data_dir
        return actual_df.dtypes

    first_dtypes, *other_dtypes = run_concurrently(spark, compare_results, data_dirs)
    assert all(dtypes == first_dtypes for dtypes in other_dtypes)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list[str]:
        return [repr(None if isinstance(value, float) else value) for value in row]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
