"""Star schema joins from a fact table to its dimensions, with hot keys salted by ``skew``."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.functions.comparison import quote_identifier
from silthouse.operators.history import END, START, valid_at, with_placeholder_versions
from silthouse.operators.skew import SALT, salt_dimension

_COLUMN_EQUALITY = re.compile(r"\s*(\w+\.\w+)\s*=\s*(\w+\.\w+)\s*")


@dataclass(frozen=True)
class ViewPart:
    """A table in a view (catalog name or DataFrame), with its SQL columns and join condition."""

    table: str | DataFrame
    alias: str
    columns: Sequence[str]
    condition: str | None = None


def star_view(spark: SparkSession, parts: Sequence[ViewPart]) -> DataFrame:
    """Left-join each part, in order, to the first one. A condition may use any earlier alias.

    Hot keys are salted when the condition is a single-column equi-join with the first part.
    Skew in any other join is left to Spark's adaptive query execution.
    """

    def read_part(part: ViewPart) -> DataFrame:
        df = spark.table(part.table) if isinstance(part.table, str) else part.table
        return df.alias(part.alias)

    fact_part, *dimension_parts = parts
    view = facts = read_part(fact_part)
    for part in dimension_parts:
        if not part.condition:
            raise ValueError(f"{part.alias} needs a join condition")
        dimension = read_part(part)
        salt_condition = F.lit(True)
        if equality := _COLUMN_EQUALITY.fullmatch(part.condition):
            join_keys = {
                column.partition(".")[0]: column for column in equality.groups()
            }
            if join_keys.keys() == {fact_part.alias, part.alias}:
                dimension, salt_condition = salt_dimension(
                    facts, dimension, join_keys[fact_part.alias], join_keys[part.alias]
                )
        view = view.join(
            dimension, F.expr(part.condition) & salt_condition, "left"
        ).drop(SALT)
    return view.selectExpr(*[column for part in parts for column in part.columns])


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    also: Column | None = None,
    unjoined: DataFrame | None = None,
) -> DataFrame:
    """Join on a shared key column and return the fact columns followed by the dimension columns.

    Args:
        also: An additional join condition, using the aliases ``fact`` and ``dimension``.
        unjoined: The facts before earlier joins or shuffles, where hot keys are cheaper to detect.
    """
    dimension_cols = [
        f"dimension.{quote_identifier(name)}"
        for name in dimension.columns
        if name != key
    ]
    base_facts = (facts if unjoined is None else unjoined).alias("fact")
    fact_key = f"fact.{quote_identifier(key)}"
    dimension_key = f"dimension.{quote_identifier(key)}"
    dimension, salt_condition = salt_dimension(
        base_facts, dimension.alias("dimension"), fact_key, dimension_key
    )
    condition = (F.col(fact_key) == F.col(dimension_key)) & salt_condition
    joined = facts.alias("fact").join(
        dimension, condition if also is None else condition & also, how
    )
    return joined.select("fact.*", *dimension_cols)


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    unjoined: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the dimension version that was valid at the fact's timestamp.

    This is an equi-join on the key with the validity period as a residual predicate. Every fact
    appears exactly once in the result.
    """
    is_valid = valid_at(F.col(f"fact.{quote_identifier(time_col)}"))
    return join_dimension(facts, versions, key, "left", is_valid, unjoined).drop(
        START, END
    )


def join_histories(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Join parent columns to child versions, splitting validity periods where the parent changed.

    Facts can then look up both dimensions in one as-of join, which saves a shuffle.
    """
    parent_cols = {START: "_parent_start", END: "_parent_end"}
    overlaps = F.expr(f"(_parent_start < {END} AND {START} < _parent_end) IS NOT FALSE")
    parent_versions = with_placeholder_versions(parent, [key]).withColumnsRenamed(
        parent_cols
    )
    return (
        join_dimension(child, parent_versions, key, also=overlaps)
        .withColumns(
            {
                START: F.greatest(START, parent_cols[START]),
                END: F.least(END, parent_cols[END]),
            }
        )
        .drop(*parent_cols.values())
    )
