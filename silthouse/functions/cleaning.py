"""Cleaning rules. Each rule is a row-level transformation that leaves other columns unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = Callable[[DataFrame], DataFrame]


def drop_columns(*columns: str) -> Rule:
    """Drop columns, ignoring any that do not exist."""
    return lambda df: df.drop(*columns)


def upper_case(column: str) -> Rule:
    """Convert a column to uppercase in place, using full Unicode case mapping."""
    return lambda df: df.withColumn(column, F.upper(column))


def replace_pattern(column: str, pattern: str, replacement: str) -> Rule:
    """Replace every match of a regular expression in place."""
    return lambda df: df.withColumn(
        column, F.regexp_replace(column, pattern, replacement)
    )


def bucketize(
    column: str, low_up_to: float, high_from: float, if_null: str | None = "high"
) -> Column:
    """Bucket a number as ``low``, ``medium`` or ``high``. ``medium`` excludes both bounds."""
    value = F.col(column)
    return (
        F.when(value.isNull(), F.lit(if_null))
        .when(value <= low_up_to, "low")
        .when(value < high_from, "medium")
        .otherwise("high")
    )
