"""SCD Type 2 tables, partitioned so that loads and reads can prune closed versions."""

from collections.abc import Sequence
from datetime import date, datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silthouse.config import parse_key_columns
from silthouse.functions.times import to_naive_utc
from silthouse.operators.history import END, IS_CURRENT, versions_at, versions_on_date
from silthouse.operators.numbering import MAX_KEY_PARTITIONS
from silthouse.sources import key_ranges
from silthouse.sources.folders import Folder
from silthouse.sources.tables import PLACE, Table

_CLOSED_PREFIX = "closed-"


class HistoryTable(Table):
    """An SCD Type 2 table with a surrogate key, by default ``dimuser_sk`` for ``dim_user``.

    Current versions are partitioned by business key range. Closing a version moves it to the
    partition for its end date, which is append-only and is not read by later load runs.
    """

    def __init__(
        self,
        folder: Folder,
        keys: str | Sequence[str],
        surrogate_key: str | None = None,
    ):
        self.business_keys = parse_key_columns(keys)
        self.surrogate_key = (
            surrogate_key or folder.name.replace("_", "").lower() + "_sk"
        )
        super().__init__(folder, [self.surrogate_key], range_by=self.business_keys)

    def current(self) -> DataFrame:
        """Return the current version of each business key."""
        return self.read(
            only=lambda partition: not partition.startswith(_CLOSED_PREFIX)
        )

    def at(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time view of the table as of ``timestamp``."""
        return versions_at(
            self._not_closed_before(to_naive_utc(timestamp).date()), timestamp
        )

    def on(self, day: date) -> DataFrame:
        """Return the versions whose validity period overlaps ``day``."""
        return versions_on_date(self._not_closed_before(day), day)

    def stretches_for(
        self, versions_df: DataFrame, version_count: int, num_loads: int = 1
    ) -> int:
        """Return the number of range partitions for assigning surrogate keys to new versions.

        This partitioning also clusters the rows for the write. Returns zero if there are few
        versions, if the key ranges are hash-based, or if too many partitions would be needed.
        The write then performs its own shuffle.
        """
        num_partitions = min(
            ceil(2 * version_count / key_ranges.ROWS_PER_RANGE), key_ranges.MAX_RANGES
        )
        preserves_order = key_ranges.preserves_key_order(
            versions_df.schema, self.range_by
        )
        return (
            num_partitions
            if preserves_order
            and num_partitions > 1
            and num_partitions * num_loads <= MAX_KEY_PARTITIONS
            else 0
        )

    def _not_closed_before(self, day: date) -> DataFrame:
        return self.read(
            only=lambda partition: not _CLOSED_PREFIX
            < partition
            < f"{_CLOSED_PREFIX}{day}"
        )

    def _placed(self, changes_df: DataFrame) -> DataFrame:
        end_date = F.least(F.col(END).cast("date"), F.lit(date.max))
        return changes_df.withColumn(
            PLACE, F.when(~F.col(IS_CURRENT), F.concat(F.lit(_CLOSED_PREFIX), end_date))
        )
