"""Null-safe row comparisons."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain spaces and dots."""
    return "`" + name.replace("`", "``") + "`"


def to_comparable_sql(field: StructField, alias: str | None = None) -> str:
    """Return SQL for a column, converting maps to arrays so they can be compared and sorted."""
    column = (
        f"{alias}.{quote_identifier(field.name)}"
        if alias
        else quote_identifier(field.name)
    )
    return (
        f"sort_array(map_entries({column}))"
        if isinstance(field.dataType, MapType)
        else column
    )


def null_safe_equals(left: str, right: str, fields: Iterable[StructField]) -> Column:
    """Test two table aliases for null-safe equality on all fields. Joins on it are equi-joins."""
    predicates = [
        f"{to_comparable_sql(field, left)} <=> {to_comparable_sql(field, right)}"
        for field in fields
    ]
    return F.expr(" AND ".join(predicates) or "true")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    names = [F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
