"""SHA-256 row hashes, as 64 lowercase hex characters."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.functions.comparison import quote_identifier

SEPARATOR = "~"


def _to_string_array(columns: Sequence[str]) -> Column:
    casts = ", ".join(f"CAST({quote_identifier(name)} AS STRING)" for name in columns)
    return F.expr(f"array({casts})").cast("array<string>")


def concat_hash(columns: Sequence[str]) -> Column:
    """Hash the values as strings joined by ``~``, treating null as an empty string.

    Any SQL database can reproduce this hash, but null collides with the empty string, and
    ``("a~", "b")`` with ``("a", "~b")``. Loads therefore publish it for downstream consumers but
    detect changes by comparing the columns directly.
    """
    return F.sha2(
        F.array_join(_to_string_array(columns), SEPARATOR, null_replacement=""), 256
    )


def shuffle_without_hash(
    df: DataFrame,
    name: str,
    columns: Sequence[str] | None,
    shuffle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Null out hash column ``name``, apply ``shuffle``, then recompute ``concat_hash(columns)``.

    This reduces shuffle size, since the hash is larger than the rest of a narrow row. A stored hash
    that cannot be recomputed, because it predates a schema change, is shuffled with its row.
    ``shuffle`` must not modify the hashed columns.
    """
    if columns is None or not {name, *columns} <= set(df.columns) or name in columns:
        return shuffle(df)
    computed_hash = concat_hash(columns)
    stored_hash = F.col(name)
    shuffled_df = shuffle(
        df.withColumn(
            name, F.when(~stored_hash.eqNullSafe(computed_hash), F.struct(name))
        )
    )
    return shuffled_df.withColumn(
        name, F.when(stored_hash.isNull(), computed_hash).otherwise(stored_hash[name])
    )


def json_hash(columns: Sequence[str]) -> Column:
    """Return a hash that matches between rows exactly when all their scalar values match.

    Values are hashed as a JSON array of strings, which keeps nulls and field boundaries distinct.
    """
    return F.sha2(F.to_json(_to_string_array(columns)), 256)
