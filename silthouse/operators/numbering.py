"""Deterministic surrogate keys and row numbers without a single-partition sort.

Rows are split into blocks that are numbered independently. The numbers depend only on the row
values, so task retries and full table rebuilds produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silthouse.functions.comparison import quote_identifier
from silthouse.operators.skew import MAX_BROADCAST_KEYS, with_range_bucket

# Changing this value changes the generated surrogate keys.
HASH_BLOCKS = 4096
# Capped because one count per range partition and hash block is broadcast.
MAX_KEY_PARTITIONS = MAX_BROADCAST_KEYS // HASH_BLOCKS


def add_surrogate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    rows_before: int,
    stretches: int = 0,
) -> DataFrame:
    """Prepend a surrogate key column to one load in a single pass. Keys must be unique.

    IDs are interleaved across hash blocks, which leaves gaps but avoids a count. They are greater
    than any ID that could have been assigned to the ``rows_before`` rows of earlier loads.

    Args:
        stretches: Number of range partitions to use instead of hash partitioning, so the output can
            be written by key range without another shuffle. Produces the same IDs, at the cost of
            counting the keys first.
    """
    partitioned, surrogate_key = _interleaved_numbering(
        rows, keys, F.lit(rows_before), stretches
    )
    return partitioned.select(
        surrogate_key.alias(name), *map(quote_identifier, rows.columns)
    )


def add_surrogate_keys_by_load(
    rows: DataFrame,
    load_col: str,
    keys: Sequence[str],
    name: str,
    rows_before: int = 0,
    stretches: int = 0,
) -> DataFrame:
    """Add surrogate keys to several loads at once, matching ``add_surrogate_keys`` run per load."""
    load_offsets = F.broadcast(_block_offsets(rows, [], [load_col]))
    partitioned, surrogate_key = _interleaved_numbering(
        rows, keys, F.col("_offset") + rows_before, stretches, load_col
    )
    return partitioned.join(load_offsets, load_col).select(
        surrogate_key.alias(name), *map(quote_identifier, rows.columns)
    )


def attach_surrogate_keys(
    rows: DataFrame,
    key_mapping: DataFrame,
    keys: Sequence[str],
    name: str,
    stretches: int,
) -> DataFrame:
    """Prepend to each row the highest surrogate key that ``key_mapping`` holds for its key.

    Unlike a join, this leaves the rows in ``stretches`` range partitions on the first key column.
    """
    combined = rows.withColumn("_is_row", F.lit(True)).unionByName(
        key_mapping, allowMissingColumns=True
    )
    bucketed = with_range_bucket(
        combined, keys[:1], "_stretch", stretches, unjoined=rows
    )
    surrogate_key = F.max(name).over(Window.partitionBy(*keys, "_stretch"))
    numbered = bucketed.repartitionById(stretches, "_stretch").withColumn(
        name, surrogate_key
    )
    return numbered.filter("_is_row").select(name, *map(quote_identifier, rows.columns))


def number_in_key_order(
    rows: DataFrame, load_col: str, key: str, name: str
) -> DataFrame:
    """Number rows consecutively from 1, ordered by load and then by ascending key."""
    bucketed = with_range_bucket(rows, [load_col, key], "_block")
    return _number_rows_by_block(bucketed, [], ["_block"], [load_col, key], name).drop(
        "_block"
    )


def number_within_group(
    rows: DataFrame, group_col: str, keys: Sequence[str], name: str
) -> DataFrame:
    """Number each non-null group's rows consecutively from 1, in a fixed pseudorandom order."""
    bucketed = rows.withColumn("_block", _hash_block(keys))
    return _number_rows_by_block(bucketed, [group_col], ["_block"], keys, name).drop(
        "_block"
    )


def rank_within_group(
    rows: DataFrame, group_col: str, count_col: str, key: str, name: str
) -> DataFrame:
    """Rank each non-null group's rows from 1 by descending count, with deterministic tiebreaks."""
    block_cols = {"_tier": -F.col(count_col), "_block": _hash_block([key])}
    return _number_rows_by_block(
        rows.withColumns(block_cols), [group_col], [*block_cols], [key], name
    ).drop(*block_cols)


def _hash_block(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_BLOCKS))


def _interleaved_numbering(
    rows: DataFrame,
    keys: Sequence[str],
    rows_before: Column,
    stretches: int,
    *load_cols: str
) -> tuple[DataFrame, Column]:
    """Return the rows with any required helper columns, and the surrogate key expression."""
    block = _hash_block(keys)
    row_number = F.row_number().over(
        Window.partitionBy(block, *load_cols).orderBy(*keys)
    )
    if stretches:
        bucketed = with_range_bucket(rows, keys, "_stretch", stretches)
        block_cols = ["_block", *load_cols]
        offsets = _block_offsets(
            bucketed.withColumn("_block", block.cast("int")), block_cols, ["_stretch"]
        )
        offsets = offsets.withColumnRenamed("_offset", "_earlier")
        partition_cols = [*block_cols, "_stretch"]
        partitioned = bucketed.repartitionById(stretches, "_stretch").withColumn(
            "_block", block.cast("int")
        )
        rows = partitioned.join(F.broadcast(offsets), partition_cols, "left")
        row_number = F.col("_earlier") + F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*keys)
        )
    return rows, (rows_before.cast("long") + row_number - 1) * HASH_BLOCKS + block + 1


def _block_offsets(
    rows: DataFrame, group_cols: Sequence[str], block_cols: Sequence[str]
) -> DataFrame:
    """Return each block's offset: the number of rows in the preceding blocks of its group."""
    return _prefix_sums(rows.withColumn("_size", F.lit(1)), group_cols, block_cols)


def _prefix_sums(
    rows: DataFrame, group_cols: Sequence[str], block_cols: Sequence[str]
) -> DataFrame:
    """Compute prefix sums one block column at a time, so each window has one row per value."""
    *outer_cols, inner_col = block_cols
    sizes = rows.groupBy(*group_cols, *block_cols).agg(F.sum("_size").alias("_size"))
    running_total = F.sum("_size").over(
        Window.partitionBy(*group_cols, *outer_cols).orderBy(inner_col)
    )
    offsets = sizes.select(
        *group_cols, *block_cols, (running_total - F.col("_size")).alias("_offset")
    )
    if not outer_cols:
        return offsets
    base_offsets = _prefix_sums(sizes, group_cols, outer_cols).withColumnRenamed(
        "_offset", "_base"
    )
    joined = offsets.join(base_offsets, [*group_cols, *outer_cols])
    return joined.withColumn("_offset", F.col("_base") + F.col("_offset")).drop("_base")


def _number_rows_by_block(
    rows: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    partition_cols = [*group_cols, *block_cols]
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return rows.join(
        _block_offsets(rows, group_cols, block_cols), partition_cols
    ).select(row_number.alias(name), rows["*"])
