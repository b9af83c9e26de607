"""Extract new rows incrementally by watermark column or key."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.functions.times import WATERMARK_FLOOR, TIMESTAMP_NTZ, timestamp_literal
from silthouse.operators.merge import anti_join_on_keys


def watermark_to_timestamp(watermark_column: str) -> Column:
    """Cast a watermark column to a timestamp; dates map to midnight."""
    return F.col(watermark_column).cast(TIMESTAMP_NTZ)


def in_window(
    watermark_column: str, start: datetime, end: datetime | None = None
) -> Column:
    """Return the predicate ``start < watermark <= end``. Null watermarks never match."""
    after_start = watermark_to_timestamp(watermark_column) > timestamp_literal(start)
    return (
        after_start
        if end is None
        else after_start
        & (watermark_to_timestamp(watermark_column) <= timestamp_literal(end))
    )


def max_watermark(watermark_column: str) -> Column:
    """Return an aggregate for the maximum watermark, defaulting to ``WATERMARK_FLOOR``."""
    return F.coalesce(
        F.max(watermark_to_timestamp(watermark_column)),
        timestamp_literal(WATERMARK_FLOOR),
    )


def pending_count(
    df: DataFrame, watermark_column: str, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return a single row with ``pending_rows``, the row count in the extraction window."""
    return df.filter(in_window(watermark_column, start, end)).agg(
        F.count("*").alias("pending_rows")
    )


def changed_since(df: DataFrame, watermark_column: str, since: datetime) -> DataFrame:
    """Return rows changed strictly after ``since``, newest first, then by the first column."""
    return df.filter(in_window(watermark_column, since)).orderBy(
        F.desc(watermark_column), df.columns[0]
    )


def filter_above_max_key(
    df: DataFrame, landed_df: DataFrame, key_column: str
) -> DataFrame:
    """Return rows whose key exceeds the maximum landed key, regardless of watermark."""
    max_key = landed_df.agg(F.max(key_column)).scalar()
    return df.filter(F.coalesce(F.col(key_column) > max_key, F.lit(True)))


def exclude_landed_rows(df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Exclude rows that have already landed, using an anti join on all columns of ``df``."""
    return anti_join_on_keys(df, landed_df.select(*df.columns).distinct(), df.columns)
