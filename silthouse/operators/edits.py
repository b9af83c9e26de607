"""Apply edit scripts of keyed inserts and partial updates as set-based operations.

A script has the table's columns plus three more: ``edit_id`` is unique and defines the order;
``edit_kind`` is ``insert`` or ``update``; ``set_columns`` lists the columns that an update sets.
Edits are partially aggregated by key before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.operators.merge import INSERT, UPDATE
from silthouse.operators.star import join_dimension

EDIT_ID = "edit_id"
EDIT_KIND = "edit_kind"
SET_COLUMNS = "set_columns"
INSERTED = "inserted"


def apply_updates(
    target_df: DataFrame, edits_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Set each column to the value from the latest update that sets it, even if that is null.

    Updates to unknown keys are ignored. ``edits_matched`` counts the updates matching each row.
    """
    return _apply_patches(target_df, target_df.columns, edits_df, keys, F.lit(None))


def validate_inserts(
    target_df: DataFrame, edits_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Check the script's inserts against the primary key and return them with an ``outcome``.

    The outcome is the first match among ``null_key``, ``key_exists``, ``repeated_key`` and
    ``inserted``.
    """
    inserts_df = edits_df.filter(F.col(EDIT_KIND) == INSERT)
    first_inserts_df = inserts_df.groupBy(*keys).agg(F.min(EDIT_ID).alias(EDIT_ID))
    outcome = (
        F.when(F.expr(" OR ".join(f"{key} IS NULL" for key in keys)), "null_key")
        .when(F.col("_exists"), "key_exists")
        .when(F.col("_first"), INSERTED)
        .otherwise("repeated_key")
    )
    join_key = F.struct(*keys).alias("_key")
    existing_keys_df = target_df.select(join_key, F.lit(True).alias("_exists"))
    return (
        join_dimension(
            inserts_df.select(EDIT_ID, *target_df.columns, join_key),
            existing_keys_df,
            "_key",
        )
        .join(
            first_inserts_df.select(EDIT_ID, F.lit(True).alias("_first")),
            EDIT_ID,
            "left",
        )
        .select(EDIT_ID, *target_df.columns, outcome.alias("outcome"))
    )


def apply_inserts(target_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Append the inserts accepted by ``validate_inserts`` to the target."""
    return target_df.unionByName(
        validated_df.filter(F.col("outcome") == INSERTED).select(*target_df.columns)
    )


def apply_script(
    target_df: DataFrame,
    edits_df: DataFrame,
    validated_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Apply the full script to the target, ignoring updates that precede their key's insert."""
    combined_df = apply_inserts(
        target_df.withColumn(EDIT_ID, F.lit(None).cast("long")), validated_df
    )
    return _apply_patches(
        combined_df, target_df.columns, edits_df, keys, F.col(EDIT_ID)
    ).drop("edits_matched")


def _apply_patches(
    df: DataFrame,
    columns: Sequence[str],
    edits_df: DataFrame,
    keys: Sequence[str],
    insert_edit_id: Column,
) -> DataFrame:
    aggregations, patched_columns = [], {}
    for name in (name for name in columns if name not in keys):
        column_edit_id = F.when(F.array_contains(SET_COLUMNS, name), F.col(EDIT_ID))
        aggregations.append(F.max(column_edit_id).alias(f"_{name}_edit"))
        aggregations.append(F.max_by(name, column_edit_id).alias(f"_{name}_value"))
        latest_edit_id = F.col(f"_{name}_edit")
        should_update = latest_edit_id.isNotNull() & (
            insert_edit_id.isNull() | (latest_edit_id > insert_edit_id)
        )
        patched_columns[name] = F.when(
            should_update, F.col(f"_{name}_value")
        ).otherwise(F.col(name))
    patches_df = (
        edits_df.filter(F.col(EDIT_KIND) == UPDATE)
        .groupBy(*keys)
        .agg(F.count("*").alias("edits_matched"), *aggregations)
    )
    return (
        df.join(patches_df, list(keys), "left")
        .withColumns(patched_columns)
        .select(*columns, F.coalesce("edits_matched", F.lit(0)).alias("edits_matched"))
    )
