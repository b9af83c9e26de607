"""Declarative table configuration. Adding a table requires only a ``TableSpec``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum
from typing import Any, Self

from silthouse.functions.cleaning import Rule

# Metadata columns: the time of the run that landed a row in bronze, the row's hash in silver,
# and the time of the load that last changed it in silver.
LOADED_AT = "loaded_at"
HASH_DIFF = "hash_diff"
INGESTED_AT = "ingested_at"


class WriteMode(Enum):
    """How bronze rows are written to silver."""

    UPSERT = "upsert"
    INSERT_IF_ABSENT = "insert_if_absent"
    APPEND = "append"


@dataclass(frozen=True)
class Lookup:
    """A column added at load time by joining to a silver table on its key, ``on``."""

    table: str
    on: str
    column: str
    data_type: str


@dataclass(frozen=True)
class Versioning:
    """SCD Type 2 settings: which changes create a version, and an optional start-time column."""

    tracked: Sequence[str] | None = None
    ignore: Sequence[str] = ()
    valid_from: str | None = None

    def compared(self, columns: Sequence[str], keys: Sequence[str]) -> list[str] | None:
        """Return the silver columns to compare, or None if every change creates a version."""
        if not self.tracked and not self.ignore:
            return None
        excluded = (*keys, *self.ignore, HASH_DIFF, INGESTED_AT)
        return [name for name in self.tracked or columns if name not in excluded]


@dataclass(frozen=True)
class TableSpec:
    """Configuration for loading one source table through bronze, silver and gold.

    Attributes:
        name: The table's name in the source and in every layer.
        keys: The primary key, as a list or a comma-separated string. Null is a valid key value.
        watermark: The timestamp or date column used for incremental extraction.
        schema: The source schema. Together with ``name``, it identifies the stored watermark.
        lookback: How far before the stored watermark an extract looks for late-arriving rows.
        tie_order: Tie-breaker columns for rows with the same key and watermark in one load.
        rules: Cleaning rules, applied in order before writing to silver.
        lookups: Columns joined from other silver tables after the rules are applied.
        mode: How rows are written to silver.
        fingerprint: Whether silver rows get a ``hash_diff``.
        history: Whether every version is kept in gold (SCD Type 2).
        tracked: If set, only changes to these columns create a gold version.
        ignore: Columns excluded from ``hash_diff``. Changing only these does not create a version.
        refuse_older: Whether to drop rows with a lower watermark than the stored row for their key.
        source_time: Whether a version starts at its watermark instead of its load time. It never
            starts before the previous version.
        after: Upstream tables that must process a load first, if they are in the warehouse.
        plain_extracts: Whether bronze holds files from an external tool, without ``loaded_at``.
        range_by: The key columns used to range-partition silver. Defaults to all keys.
    """

    name: str
    keys: Sequence[str]
    watermark: str
    schema: str = "dbo"
    lookback: timedelta = timedelta(0)
    tie_order: Sequence[str] = ()
    rules: Sequence[Rule] = ()
    lookups: Sequence[Lookup] = ()
    mode: WriteMode = WriteMode.UPSERT
    fingerprint: bool = True
    history: bool = True
    tracked: Sequence[str] | None = None
    ignore: Sequence[str] = ()
    refuse_older: bool = False
    source_time: bool = False
    after: Sequence[str] = ()
    plain_extracts: bool = False
    range_by: Sequence[str] = ()

    def __post_init__(self):
        object.__setattr__(self, "keys", parse_key_columns(self.keys))
        if self.history and self.mode is WriteMode.APPEND:
            raise ValueError(
                f"{self.name}: history needs one row per key, so not append mode"
            )
        if not set(self.range_by) <= set(self.keys):
            raise ValueError(f"{self.name}: only key columns can partition a table")

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> Self:
        """Build a spec from a JSON entry. The lookback is in hours; rules are not supported."""
        fields = dict(entry)
        return cls(
            mode=WriteMode(fields.pop("mode", WriteMode.UPSERT)),
            lookback=timedelta(hours=fields.pop("lookback_hours", 0)),
            lookups=[Lookup(**lookup) for lookup in fields.pop("lookups", [])],
            **fields,
        )

    @property
    def versioning(self) -> Versioning:
        return Versioning(
            self.tracked, self.ignore, self.watermark if self.source_time else None
        )

    @property
    def order(self) -> tuple[str, ...]:
        """Sort columns for deduplicating a load. The row that sorts highest per key is kept."""
        return (self.watermark, *self.tie_order)


def parse_key_columns(keys: str | Sequence[str]) -> tuple[str, ...]:
    """Parse key column names from a list or a comma-separated string."""
    names = tuple(
        name.strip() for name in (keys.split(",") if isinstance(keys, str) else keys)
    )
    if not names or not all(names):
        raise ValueError(f"not a list of key columns: {keys!r}")
    return names
