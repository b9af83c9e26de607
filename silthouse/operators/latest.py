"""Deduplication by key and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silthouse.functions.comparison import to_comparable_sql

_RANK = "_rank"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a filter on ``row_number`` both before and after the shuffle, so a skewed group
    shuffles at most ``limit`` rows from each input task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Null keys are grouped like any other value. The remaining columns break ties, so the result is
    deterministic across task retries.
    """
    sort_order = latest_first_order(df, keys, order_by)
    if not sort_order:
        return df.distinct()
    return top_per_group(df, keys, sort_order, 1, _RANK).drop(_RANK)


def latest_first_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Return the descending sort expressions, with tiebreakers, used by ``latest_per_key``."""
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    return [
        F.expr(to_comparable_sql(df.schema[name])).desc()
        for name in (*order_by, *tiebreakers)
    ]
