"""Keyed tables stored as partitioned Parquet folders.

Reads are plain scans, and the cost of a write is proportional to the partitions it changes. Each
write commits one *increment*, which contains the changed rows and, for any partition with updates
or deletes, the remaining live rows copied from that partition's earlier files (copy-on-write)::

    dim_user/_increment=1/_partition=keys-0/_change=insert/
    dim_user/_increment=1/_partition=keys-1/_change=insert/
    dim_user/_increment=2/_partition=keys-1/_change=update/
    dim_user/_increment=2/_partition=keys-1/_change=carried/
    dim_user/_increment=2/receipt.json

The commit metadata in ``receipt.json`` lists the active folders. It is published with its increment
in one atomic rename, so an interrupted job leaves the table unchanged. Concurrent writers are not
supported.

When processing a backlog, only the last write rewrites partitions. Until then the table is
*unsettled*: superseded rows remain in its files, and reads drop them with an anti join
(merge-on-read).
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silthouse.config import HASH_DIFF
from silthouse.functions.comparison import quote_identifier, null_safe_equals
from silthouse.functions.hashing import shuffle_without_hash
from silthouse.operators.conform import widen_schema
from silthouse.operators.key_filter import split_by_bloom_filter
from silthouse.operators.latest import top_per_group
from silthouse.operators.merge import (
    CHANGE,
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    with_change_type,
)
from silthouse.operators.skew import fits_broadcast
from silthouse.session import COMPRESSION
from silthouse.sources import key_ranges
from silthouse.sources.catalog import register_folder, sql_string_literal
from silthouse.sources.folders import Folder

logger = logging.getLogger(__name__)

# Optional change set columns that override key range partitioning: the row's target partition,
# and the partition of the existing row that it updates or deletes.
PLACE, OLD_PLACE = "_partition", "_old_partition"
# Key in ``notes`` listing the input columns of ``hash_diff``, so the hash need not be shuffled.
FINGERPRINTED = "fingerprinted"
# Rewrite stale partitions periodically during a long backlog, so reads join with few increments.
MAX_UNSETTLED = 16
# Rows copied from smaller files are repartitioned. Larger files are copied without a shuffle.
SMALL_FILE_BYTES = 4 * 2**20

_INCREMENT = "_increment"
_PARTITION_GLOB = f"{PLACE}=*"
_COMMIT_METADATA_FILE = "receipt.json"
_CARRIED = "carried"
_SCATTERED = "_scattered"
_FOLDER_COLUMNS = (
    StructType().add(_INCREMENT, "integer").add(PLACE, "string").add(CHANGE, "string")
)
_IS_UPDATE_OR_DELETE = f"{CHANGE} IN ('{UPDATE}', '{DELETE}')"


@dataclass(frozen=True)
class CommitMetadata:
    """An increment's write metrics and the resulting table state.

    Attributes:
        ranged_rows: Number of live rows in key range partitions, each spanning ``range_bits``.
        rows_when_cut: Number of such rows when the range width was chosen.
        partitions: Maps each partition to the increments that contain its live rows.
        unsettled: Increments whose updates and deletes left the superseded rows on disk.
            ``stale_rows`` counts those rows, and ``stale`` lists their partitions.
    """

    table_id: str = field(default_factory=lambda: uuid4().hex)
    number: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    unchanged: int = 0
    ever_inserted: int = 0
    live_rows: int = 0
    ranged_rows: int = 0
    rows_when_cut: int = 0
    range_bits: int = key_ranges.WHOLE_RANGE_BITS
    partitions: dict[str, list[int]] = field(default_factory=dict)
    unsettled: list[int] = field(default_factory=list)
    stale: list[str] = field(default_factory=list)
    stale_rows: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    notes: dict = field(default_factory=dict)

    def __str__(self) -> str:
        return (
            f"increment {self.number} inserted {self.inserted}, updated {self.updated} and deleted "
            f"{self.deleted} rows, leaving {self.live_rows}"
        )

    @property
    def key_ranges(self) -> set[str]:
        return {
            name
            for name in self.partitions
            if name.startswith(key_ranges.KEY_RANGE_PREFIX)
        }

    @property
    def is_cut(self) -> bool:
        return self.range_bits < key_ranges.WHOLE_RANGE_BITS

    def followed_by(self, metrics: dict, notes: dict) -> CommitMetadata:
        """Build the next increment's commit metadata from its observed write metrics."""
        superseded_count = metrics[UPDATE] + metrics[DELETE]
        return replace(
            self,
            number=self.number + 1,
            inserted=metrics[INSERT],
            updated=metrics[UPDATE],
            deleted=metrics[DELETE],
            unchanged=metrics[UNCHANGED],
            ever_inserted=self.ever_inserted + metrics[INSERT],
            live_rows=self.live_rows + metrics[INSERT] - metrics[DELETE],
            ranged_rows=self.ranged_rows + metrics["ranged"],
            unsettled=(
                [*self.unsettled, self.number + 1]
                if superseded_count
                else self.unsettled
            ),
            stale=sorted({*self.stale, *metrics["touched"]}),
            stale_rows=self.stale_rows + superseded_count,
            notes=self.notes | notes,
        )

    def without(self, partitions: set[str]) -> CommitMetadata:
        remaining = {
            name: self.partitions[name] for name in self.partitions.keys() - partitions
        }
        if stale := sorted(set(self.stale) - partitions):
            return replace(self, partitions=remaining, stale=stale)
        return replace(self, partitions=remaining, unsettled=[], stale=[], stale_rows=0)


class Table:
    """A table written as a sequence of increments. A table without keys is append-only.

    Rows are range-partitioned by ``range_by``, which defaults to the keys. Updates must never
    change these columns.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str] = (), range_by: Sequence[str] = ()
    ):
        self.spark = folder.spark
        self.folder = folder
        self.keys = tuple(keys)
        self.range_by = tuple(range_by or keys)
        self._known_head = CommitMetadata()

    def head(self) -> CommitMetadata:
        """Return the latest commit, or an empty one numbered 0 if the table does not exist."""
        head = self._known_head
        number = head.number
        if not number and (latest_folder := self.folder.last(f"{_INCREMENT}=*")):
            number = int(latest_folder.partition_value)
        while self._increment(number + 1).exists():
            number += 1
        if number > head.number:
            head = self._known_head = self.receipt(number)
        return head

    def receipt(self, number: int) -> CommitMetadata:
        return CommitMetadata(
            **self._increment(number).read_json(_COMMIT_METADATA_FILE)
        )

    def receipts(self) -> Iterator[CommitMetadata]:
        """Yield the metadata of every retained commit, newest first."""
        number = self.head().number
        while self._increment(number).exists():
            yield self.receipt(number)
            number -= 1

    def exists(self) -> bool:
        return self.head().number > 0

    def read(
        self,
        commit: CommitMetadata | None = None,
        only: Callable[[str], bool] = lambda partition: True,
    ) -> DataFrame:
        """Read live rows as of ``commit`` (default: latest) from partitions matching ``only``."""
        state = commit or self.head()
        rows = self._stored(state, only)
        if any(map(only, state.stale)):
            rows = self._surviving(rows, self._superseding(state), state.stale_rows)
        return rows.drop(PLACE, _INCREMENT, _SCATTERED)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the live rows, or return an empty DataFrame with ``schema`` if there is no table."""
        return (
            self.read() if self.exists() else self.spark.read.schema(schema).parquet()
        )

    def read_for(self, batch: DataFrame) -> DataFrame | None:
        """Read the live rows in the batch's key ranges, or return None if there is no table."""
        head = self.head()
        if not head.number:
            return None
        ranges = head.key_ranges
        if len(ranges) > 1:
            ranges = set(batch.agg(F.collect_set(self._key_range(head))).first()[0])
        return self.read(head, lambda partition: partition in ranges)

    def read_matching(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        """Like ``read_for``, but prune large tables with a Bloom filter on the batch's keys.

        A few false positives may remain. Filtering needs no shuffle, so the cost of joining with
        the result is proportional to the batch size.
        """
        head = self.head()
        ranges = head.key_ranges
        if not head.number:
            return None
        if len(ranges) <= 1 and fits_broadcast(range_rows := self.read_for(batch)):
            return range_rows
        lookup_rows, _ = self.split_by_range(batch)
        range_counts = dict(
            lookup_rows.groupBy(self._key_range(head)).count().collect()
        )
        rows = self._stored(head, lambda partition: partition in range_counts)
        rows, _ = split_by_bloom_filter(
            rows, lookup_rows, keys, sum(range_counts.values())
        )
        if head.stale:
            rows = self._not_superseded(rows, self._superseding(head))
        return rows.drop(PLACE, _INCREMENT, _SCATTERED)

    def split_by_range(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a batch into rows that may be in an existing key range and rows known to be new."""
        head = self.head()
        if not head.is_cut:
            return batch, batch.limit(0)
        in_existing_range = self._key_range(head).isin(sorted(head.key_ranges))
        return batch.filter(in_existing_range), batch.filter(~in_existing_range)

    def read_changes(self, after: int, commit: CommitMetadata) -> DataFrame:
        """Read the latest change per key in the increments ``(after, commit.number]``."""
        increments = [
            self._increment(number + 1) for number in range(after, commit.number)
        ]
        folders = [
            folder / _PARTITION_GLOB
            for folder in increments
            if folder.count(_PARTITION_GLOB)
        ]
        changes = self._scan(commit, self.folder, folders).filter(
            f"{CHANGE} != '{_CARRIED}'"
        )
        if self.keys and len(folders) > 1:
            changes = top_per_group(changes, self.keys, [F.desc(_INCREMENT)], 1, PLACE)
        return changes.drop(_INCREMENT, PLACE)

    def read_receipts(self, notes: str) -> DataFrame:
        """Read the commit log, one row per increment. ``notes`` is the DDL of notes to include."""
        count_columns = (
            "inserted",
            "updated",
            "deleted",
            "unchanged",
            "live_rows",
            "ranged_rows",
        )
        counts_ddl = ", ".join(f"{name} LONG" for name in count_columns)
        files = (
            [f"{self.folder.path}/{_INCREMENT}=*/{_COMMIT_METADATA_FILE}"]
            if self.exists()
            else []
        )
        reader = self.spark.read.schema(
            f"number INT, {counts_ddl}, notes STRUCT<{notes}>"
        )
        return reader.json(files).select("*", "notes.*").drop("notes")

    def apply(
        self,
        changes: DataFrame,
        more_follow: bool = False,
        sized_by: DataFrame | None = None,
        gathered: bool = False,
        **notes,
    ) -> CommitMetadata:
        """Commit a change set as the next increment, creating or widening the table as needed.

        ``notes`` are committed atomically with the data and persist until overwritten, which lets
        a job record its progress exactly once.

        Args:
            more_follow: Defer rewriting stale partitions to a later write or to ``settle``.
            sized_by: A cheap-to-read DataFrame with the keys of ``changes``. Used to size an empty
                table's key ranges up front, which avoids writing the data twice.
            gathered: Skip the shuffle because ``changes`` is already clustered by partition.
        """
        state = self._fitted(self.head(), sized_by)
        return self._publish(
            state, changes, notes, more_follow, state.is_cut and not gathered
        )

    def overwrite(
        self,
        rows: DataFrame,
        sized_by: DataFrame | None = None,
        gathered: bool = False,
        **notes,
    ) -> CommitMetadata:
        """Atomically replace all rows and notes, and assign a new table ID."""
        head = self.head()
        base_state = CommitMetadata(
            number=head.number, ever_inserted=head.ever_inserted
        )
        empty_state = replace(
            base_state, range_bits=head.range_bits, rows_when_cut=head.rows_when_cut
        )
        state = self._fitted(empty_state, sized_by)
        return self._publish(
            state,
            with_change_type(rows, INSERT),
            notes,
            gather=state.is_cut and not gathered,
        )

    def settle(self) -> None:
        """Rewrite any partitions that still hold superseded rows, so that reads are plain scans."""
        if self.head().stale:
            self.apply(
                with_change_type(self.read(only=lambda partition: False), UNCHANGED)
            )

    def compact(self) -> CommitMetadata:
        """Resize the key ranges to fit the data and rewrite them into a few files sorted by key."""
        head = self.head()
        ranges = head.key_ranges
        rows = self.read(head, lambda partition: partition in ranges)
        bits = key_ranges.choose_range_bits(rows, self.range_by, head.ranged_rows)
        base_state = replace(
            head.without(ranges), range_bits=bits, rows_when_cut=head.ranged_rows
        )
        return self._publish(
            base_state, with_change_type(rows, _CARRIED), {}, gather=True
        )

    def register(self, name: str) -> None:
        """Register the live rows as the SQL view ``name``, backed by the table ``<name>_log``."""
        head = self.head()
        by_first_increment = defaultdict(list)
        schema = StructType.fromJson(head.schema)
        log_table = f"{name}_log"
        register_folder(
            log_table,
            self.folder,
            widen_schema(schema, _FOLDER_COLUMNS),
            _FOLDER_COLUMNS.names,
        )
        for partition, increments in head.partitions.items():
            by_first_increment[increments[0]].append(sql_string_literal(partition))
        partition_filter = " OR ".join(
            f"{_INCREMENT} BETWEEN {first} AND {head.number} AND {PLACE} IN ({', '.join(names)})"
            for first, names in by_first_increment.items()
        )
        is_live = f"({partition_filter or 'false'}) AND {CHANGE} != '{DELETE}'"
        if head.stale:
            keys_match = " AND ".join(
                f"new.{key} <=> old.{key}" for key in map(quote_identifier, self.keys)
            )
            is_live += f""" AND NOT EXISTS (
                SELECT 1 FROM {log_table} new
                WHERE {keys_match} AND new.{_IS_UPDATE_OR_DELETE} AND new.{_INCREMENT} > old.{_INCREMENT}
                AND new.{_INCREMENT} BETWEEN {head.unsettled[0]} AND {head.number})"""
        self.spark.sql(
            f"""
            CREATE OR REPLACE VIEW {name} AS
            SELECT {", ".join(map(quote_identifier, schema.names))} FROM {log_table} old WHERE {is_live}"""
        )

    def _placed(self, changes: DataFrame) -> DataFrame:
        """Hook for subclasses to set the partition column ``PLACE`` on every change set."""
        return changes

    def _increment(self, number: int) -> Folder:
        return self.folder / f"{_INCREMENT}={number:08d}"

    def _key_range(self, state: CommitMetadata) -> Column:
        schema = StructType.fromJson(state.schema)
        return key_ranges.key_range(schema, self.range_by, state.range_bits)

    def _scan(
        self, state: CommitMetadata, base: Folder, folders: Sequence[Folder]
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        if not schema:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        reader = self.spark.read.schema(widen_schema(schema, _FOLDER_COLUMNS))
        return reader.option("basePath", base.path).parquet(
            *[folder.path for folder in folders]
        )

    def _stored(self, state: CommitMetadata, only: Callable[[str], bool]) -> DataFrame:
        """Scan the selected partitions, including any superseded rows in stale ones."""
        folders = [
            self._increment(number) / f"{PLACE}={name}"
            for name in filter(only, state.partitions)
            for number in state.partitions[name]
        ]
        rows = self._scan(state, self.folder, folders)
        in_small_file = rows.metadataColumn("_metadata")["file_size"] < SMALL_FILE_BYTES
        rows = rows.withColumn(_SCATTERED, in_small_file)
        return rows.filter(f"{CHANGE} != '{DELETE}'").drop(CHANGE)

    def _superseding(self, state: CommitMetadata) -> DataFrame:
        """Return the key and increment number of each update and delete in unsettled increments."""
        change_glob = f"{_PARTITION_GLOB}/{CHANGE}={{{UPDATE},{DELETE}}}"
        folders = [self._increment(number) / change_glob for number in state.unsettled]
        return self._scan(state, self.folder, folders).select(*self.keys, _INCREMENT)

    def _not_superseded(self, rows: DataFrame, changed_keys: DataFrame) -> DataFrame:
        keys_match = null_safe_equals(
            "old", "new", [changed_keys.schema[key] for key in self.keys]
        )
        is_later = F.col(f"new.{_INCREMENT}") > F.col(f"old.{_INCREMENT}")
        return rows.alias("old").join(
            changed_keys.alias("new"), keys_match & is_later, "left_anti"
        )

    def _surviving(
        self, rows: DataFrame, changed_keys: DataFrame, count: int
    ) -> DataFrame:
        """Drop rows superseded by the ``count`` changes, shuffling only Bloom filter matches."""
        candidates, unaffected = split_by_bloom_filter(
            rows, changed_keys, self.keys, count
        )
        retained = self._not_superseded(candidates, changed_keys).withColumn(
            _SCATTERED, F.lit(True)
        )
        return retained.union(unaffected)

    def _fitted(self, state: CommitMetadata, rows: DataFrame | None) -> CommitMetadata:
        if rows is None or state.key_ranges or not self.range_by:
            return state
        (count,) = rows.agg(F.approx_count_distinct(F.xxhash64(*self.range_by))).first()
        if count <= key_ranges.ROWS_PER_RANGE:
            return state
        bits = key_ranges.choose_range_bits(rows, self.range_by, count)
        return replace(state, range_bits=bits, rows_when_cut=count)

    def _is_outgrown(self, state: CommitMetadata) -> bool:
        range_stats = state.ranged_rows, len(state.key_ranges), state.rows_when_cut
        return bool(self.range_by) and key_ranges.needs_repartition(*range_stats)

    def _publish(
        self,
        state: CommitMetadata,
        changes: DataFrame,
        notes: dict,
        more_follow: bool = False,
        gather: bool = False,
    ) -> CommitMetadata:
        changes, observation = self._placed(changes), Observation()
        data_schema = StructType(
            [c for c in changes.schema if c.name not in (CHANGE, PLACE, OLD_PLACE)]
        )
        schema = widen_schema(
            data_schema, StructType.fromJson(state.schema)
        ).jsonValue()
        state = replace(state, schema=schema, notes=state.notes | notes)
        key_range = self._key_range(state)
        columns = changes.columns
        partition_columns = {
            n: F.coalesce(n, key_range) if n in columns else key_range
            for n in (PLACE, OLD_PLACE)
        }
        rows = changes.withColumns(partition_columns)
        if gather:
            rows = _repartition_for_write(rows, state)
        # Observe metrics after any shuffle, since upstream tasks may rerun and double-count rows.
        rows = rows.observe(observation, *_change_metrics()).filter(
            f"{CHANGE} != '{UNCHANGED}'"
        )
        with self.folder.draft() as staging:
            self._write(rows.drop(OLD_PLACE), staging)
            commit = state.followed_by(observation.get, notes)
            defer_rewrite = more_follow and len(commit.unsettled) < MAX_UNSETTLED
            needs_compaction = not defer_rewrite and self._is_outgrown(
                _with_written_partitions(commit, staging)
            )
            if commit.stale and not defer_rewrite and not needs_compaction:
                self._carry_over(state, commit, staging)
                commit = commit.without(set(commit.stale))
            commit = _with_written_partitions(commit, staging)
            staging.write_json(_COMMIT_METADATA_FILE, asdict(commit))
            staging.publish_as(self._increment(commit.number))
        logger.info("%s: %s", self.folder.path, commit)
        if needs_compaction:
            self.compact()
        return commit

    def _carry_over(
        self, before: CommitMetadata, after: CommitMetadata, staging: Folder
    ) -> None:
        """Add the live rows of the stale partitions to a draft that already holds its changes."""
        staged_changes = self._scan(after, staging, [staging]).filter(
            _IS_UPDATE_OR_DELETE
        )
        changed_keys = self._superseding(before).union(
            staged_changes.select(*self.keys, F.lit(after.number))
        )
        existing = self._stored(before, lambda partition: partition in after.stale)
        rows = with_change_type(
            self._surviving(existing, changed_keys, after.stale_rows), _CARRIED
        ).drop(_INCREMENT)
        repartitioned = _repartition_for_write(
            rows.filter(_SCATTERED).drop(_SCATTERED), after
        )
        self._write(
            repartitioned.union(rows.filter(~F.col(_SCATTERED)).drop(_SCATTERED)),
            staging,
        )

    def _write(self, rows: DataFrame, staging: Folder) -> None:
        rows.sortWithinPartitions(PLACE, CHANGE, *self.range_by).write.parquet(
            staging.path,
            mode="append",
            partitionBy=[PLACE, CHANGE],
            compression=COMPRESSION,
        )


def _repartition_for_write(rows: DataFrame, state: CommitMetadata) -> DataFrame:
    """Rebalance rows by partition to avoid every task writing a small file to many partitions."""
    hash_columns = state.notes.get(FINGERPRINTED)
    return shuffle_without_hash(
        rows, HASH_DIFF, hash_columns, lambda df: df.hint("rebalance", PLACE)
    )


def _with_written_partitions(commit: CommitMetadata, staging: Folder) -> CommitMetadata:
    """Return the commit metadata updated with the partitions written to ``staging``."""
    names = [folder.partition_value for folder in staging.glob(_PARTITION_GLOB)]
    added = {name: [*commit.partitions.get(name, []), commit.number] for name in names}
    return replace(commit, partitions=commit.partitions | added)


def _change_metrics() -> list[Column]:
    def is_key_range(partition_column: str) -> str:
        return f"startswith({partition_column}, '{key_ranges.KEY_RANGE_PREFIX}')"

    added_count = (
        f"count_if({CHANGE} IN ('{INSERT}', '{UPDATE}') AND {is_key_range(PLACE)})"
    )
    change_types = (INSERT, UPDATE, DELETE, UNCHANGED)
    return [
        *[
            F.expr(f"count_if({CHANGE} = '{change}') AS {quote_identifier(change)}")
            for change in change_types
        ],
        F.expr(
            f"{added_count} - count_if({_IS_UPDATE_OR_DELETE} AND {is_key_range(OLD_PLACE)}) AS ranged"
        ),
        F.expr(
            f"collect_set(if({_IS_UPDATE_OR_DELETE}, {OLD_PLACE}, NULL)) AS touched"
        ),
    ]
