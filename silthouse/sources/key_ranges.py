"""Key range partitioning, which derives each row's partition from its key.

A single integer key is range-partitioned by value: with increasing IDs, inserts fill new partitions
and updates to recent rows touch only a few. Any other key is range-partitioned by its hash.
"""

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from silthouse.functions.comparison import quote_identifier

KEY_RANGE_PREFIX = "keys-"
ROWS_PER_RANGE = 1_000_000
# Bounds partition listings as the table grows: range IDs wrap around until it is repartitioned.
MAX_RANGES = 4096
# A range spans 2**bits values. Initially, a single range covers all keys.
WHOLE_RANGE_BITS = 63


def key_range(schema: StructType, key_columns: Sequence[str], bits: int) -> Column:
    """Return an expression for each row's partition name."""
    return F.expr(
        f"concat('{KEY_RANGE_PREFIX}', {_range_id_sql(schema, key_columns, bits)})"
    )


def preserves_key_order(schema: StructType, key_columns: Sequence[str]) -> bool:
    """Return whether keys are partitioned by value, not hash, so adjacent keys share a range."""
    column_types = {field.name.lower(): field.dataType for field in schema}
    return len(set(key_columns)) == 1 and isinstance(
        column_types[key_columns[0].lower()], IntegralType
    )


def needs_repartition(rows: int, num_ranges: int, rows_when_cut: int) -> bool:
    """Return whether to repartition a table. It must grow at least 4x between repartitions."""
    return rows > 4 * max(ROWS_PER_RANGE * num_ranges, rows_when_cut)


def choose_range_bits(rows: DataFrame, key_columns: Sequence[str], count: int) -> int:
    """Return the widest range, in bits, that splits ``count`` rows into target-sized partitions."""
    target_ranges = min(count / ROWS_PER_RANGE, MAX_RANGES / 2)
    if not preserves_key_order(rows.schema, key_columns):
        # Hashes are uniformly distributed, so each bit removed doubles the populated ranges.
        return WHOLE_RANGE_BITS - ceil(log2(max(target_ranges, 1)))
    range_id_exprs = [
        _range_id_sql(rows.schema, key_columns, bits)
        for bits in range(WHOLE_RANGE_BITS + 1)
    ]
    range_counts = rows.selectExpr(
        *[f"approx_count_distinct({expr})" for expr in range_id_exprs]
    ).first()
    return max(
        (
            bits
            for bits, num_ranges in enumerate(range_counts)
            if num_ranges >= target_ranges
        ),
        default=0,
    )


def _range_id_sql(schema: StructType, key_columns: Sequence[str], bits: int) -> str:
    """Build the range ID SQL, upcasting numeric keys so that IDs are stable under type widening."""
    column_types = {field.name.lower(): field.dataType for field in schema}
    key_types = {
        quote_identifier(name): column_types[name.lower()] for name in key_columns
    }
    if preserves_key_order(schema, key_columns):
        key_expr = f"nvl(bigint({quote_identifier(key_columns[0])}), 0)"
    else:
        widened_keys = [
            f"double({key})" if isinstance(key_types[key], NumericType) else key
            for key in key_types
        ]
        key_expr = f"xxhash64({', '.join(widened_keys) or 0})"
    return f"shiftright({key_expr} & {2**WHOLE_RANGE_BITS - 1}, {bits}) % {MAX_RANGES}"
