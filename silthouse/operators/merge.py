"""Change detection between an incoming batch and a keyed target table.

The operators return a *change set*: rows with their change type in a ``_change`` column.
Both keys and values are compared with null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from silthouse.functions.comparison import (
    concat_matching_names,
    quote_identifier,
    null_safe_equals,
)
from silthouse.operators.conform import with_missing_columns
from silthouse.operators.latest import latest_first_order, latest_per_key, top_per_group

CHANGE = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"
ABSENT = "absent"


def with_change_type(df: DataFrame, change: str) -> DataFrame:
    """Tag every row with the same change type."""
    return df.withColumn(CHANGE, F.lit(change))


def join_on_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, aliasing the two sides as ``old`` and ``new``."""
    condition = null_safe_equals("old", "new", [new.schema[key] for key in keys])
    return old.alias("old").join(new.alias("new"), condition, how)


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return join_on_keys(df, other.select(*keys), keys, "left_anti")


def upsert_changes(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    only_newer: bool = False,
) -> DataFrame:
    """Build an upsert change set from the batch's latest row per key, ranked by ``order_by``.

    With ``only_newer``, rows that sort below the target row by ``order_by`` are marked unchanged,
    so the final table does not depend on the order in which batches arrive.
    """
    return classify_latest_changes(
        target, batch, keys, order_by, order_by if only_newer else ()
    )


def classify_latest_changes(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    sequence_cols: Sequence[str] = (),
) -> DataFrame:
    """Combine ``latest_per_key`` and ``classify_changes`` for a batch in a single shuffle.

    The target must have at most one row per key, which sorts ahead of the batch rows in the
    deduplication window. A hot key shuffles at most two rows from each task.
    """
    if target is None:
        return classify_changes(None, latest_per_key(batch, keys, order_by), keys)
    value_fields = [field for field in batch.schema if field.name not in keys]
    old_values = F.struct(
        F.lit(True).alias("_stored"),
        *[quote_identifier(field.name) for field in value_fields],
    )
    existing = with_missing_columns(target, batch.schema).select(
        *keys, old_values.alias("_old")
    )
    combined = batch.unionByName(existing, allowMissingColumns=True).withColumn(
        "_new", F.isnull("_old")
    )
    sort_order = [F.asc("_new"), *latest_first_order(batch, keys, order_by)]
    lagged_values = F.lag("_old").over(Window.partitionBy(*keys).orderBy(*sort_order))
    ranked = top_per_group(combined, keys, sort_order, 2, "_turn").withColumn(
        "_old", lagged_values
    )
    latest = ranked.filter("_new AND (_turn = 1 OR _old IS NOT NULL)").alias("new")
    # Cast back to the batch schema, as the union may have widened the keys to the target's types.
    batch_cols = [
        F.col(quote_identifier(field.name)).cast(field.dataType)
        for field in batch.schema.toNullable()
    ]
    return latest.select(
        *batch_cols, _change("_old", "new", value_fields, sequence_cols).alias(CHANGE)
    )


def classify_changes(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    sequence_cols: Sequence[str] = (),
    previous: str | None = None,
) -> DataFrame:
    """Classify each batch row as ``insert``, ``update`` or ``unchanged``. Keys must be unique.

    A row is an update if it differs from the target row in any batch column. Columns that exist
    only in the target, such as audit timestamps, are not compared.

    Args:
        sequence_cols: Columns by which an update must sort at or above the target row.
        previous: Name of a struct column to add with the target's values, null for an insert.
    """
    value_fields = [field for field in batch.schema if field.name not in keys]
    if target is None:
        null_previous = (
            {previous: F.lit(None).cast(StructType(value_fields))} if previous else {}
        )
        return with_change_type(batch.withColumns(null_previous), INSERT)
    target = with_missing_columns(target, batch.schema).withColumn(
        "_stored", F.lit(True)
    )
    extra_cols = [_change("old", "new", value_fields, sequence_cols).alias(CHANGE)]
    if previous:
        old_values = F.struct(
            *[f"old.{quote_identifier(field.name)}" for field in value_fields]
        )
        extra_cols.append(F.when(F.col("old._stored"), old_values).alias(previous))
    return join_on_keys(target, batch, keys, "right").select("new.*", *extra_cols)


def insert_only_changes(
    target: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserts for batch rows whose key is not in the target. Batch keys must be unique."""
    return with_change_type(
        batch if target is None else anti_join_on_keys(batch, target, keys), INSERT
    )


def compare_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots of a table, each with unique keys.

    Returns one row per key in either snapshot, with the key, the new values, ``change_type``
    (``insert``, ``update``, ``unchanged`` or ``absent``) and, for updates, ``changed_columns``.
    """
    value_fields = [field for field in new.schema if field.name not in keys]
    joined = join_on_keys(
        old.withColumn("_found", F.lit(True)),
        new.withColumn("_found", F.lit(True)),
        keys,
        "full",
    )
    change = (
        F.when(F.col("old._found").isNull(), INSERT)
        .when(F.col("new._found").isNull(), ABSENT)
        .when(null_safe_equals("old", "new", value_fields), UNCHANGED)
        .otherwise(UPDATE)
    )
    changed_cols = concat_matching_names(
        {field.name: ~null_safe_equals("old", "new", [field]) for field in value_fields}
    )
    return joined.select(
        *[F.coalesce(f"new.{key}", f"old.{key}").alias(key) for key in keys],
        *[f"new.{quote_identifier(field.name)}" for field in value_fields],
        change.alias("change_type"),
        F.when(change == UPDATE, changed_cols).alias("changed_columns"),
    )


def _change(
    old: str,
    new: str,
    value_fields: Sequence[StructField],
    sequence_cols: Sequence[str],
) -> Column:
    """Classify ``new`` against ``old``, whose ``_stored`` is null when there is no target row."""
    is_unchanged = null_safe_equals(old, new, value_fields)
    if sequence_cols:
        old_seq, new_seq = (
            F.struct(*[f"{side}.{name}" for name in sequence_cols])
            for side in (old, new)
        )
        is_unchanged |= new_seq < old_seq
    return (
        F.when(F.isnull(f"{old}._stored"), INSERT)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATE)
    )
