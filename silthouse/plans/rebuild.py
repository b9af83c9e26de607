"""Rebuild silver and gold from bronze in a single pass instead of incrementally.

This restores lost tables and restates those that received a late-arriving load. The result matches
applying the loads in order, and incremental loading can resume from it. Bronze does not record
deletes, so deleted keys reappear until they are deleted again.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce
from itertools import groupby
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silthouse.config import (
    HASH_DIFF,
    INGESTED_AT,
    LOADED_AT,
    TableSpec,
    Versioning,
    WriteMode,
)
from silthouse.functions.hashing import shuffle_without_hash
from silthouse.functions.times import timestamp_literal
from silthouse.operators import conform, history
from silthouse.operators.extract import watermark_to_timestamp
from silthouse.operators.key_filter import split_duplicate_candidates
from silthouse.operators.latest import latest_per_key, top_per_group
from silthouse.operators.merge import (
    INSERT,
    UPDATE,
    join_on_keys,
    with_change_type,
    anti_join_on_keys,
)
from silthouse.operators.numbering import (
    attach_surrogate_keys,
    add_surrogate_keys_by_load,
)
from silthouse.operators.star import join_as_of
from silthouse.plans.gold import latest_load_time
from silthouse.plans.silver import (
    clean,
    hash_diff_columns,
    load_time,
    add_metadata_columns,
    with_null_lookup_columns,
)
from silthouse.session import run_concurrently, materialize
from silthouse.sources.bronze import (
    LOAD_TIME_SCHEMA,
    BronzeListing,
    has_files,
    list_landed,
    read_paths,
    select_file_and_load_time,
)
from silthouse.sources.folders import Folder
from silthouse.sources.history_tables import HistoryTable
from silthouse.sources.tables import Table
from silthouse.streaming.files import Position, get_checkpoint_folder, drain
from silthouse.streaming.loads import read_arrival_stream

_METADATA_COLUMNS = (HASH_DIFF, INGESTED_AT, *history.VALIDITY_COLUMNS)


class Replay:
    """Replays a table's bronze data at most once, however many tables use it for lookups.

    ``dimensions`` holds the replays of this table's own lookup tables.
    """

    def __init__(
        self,
        spec: TableSpec,
        bronze: Folder,
        dimensions: Mapping[str, "Replay"],
        scratch: Folder,
    ):
        self.spec = spec
        self.bronze = bronze
        self.dimensions = dimensions
        self.scratch = scratch
        self._versions: DataFrame | None = None
        self._hashed: list[str] | None = None
        self._replaying = Lock()

    def versions(self) -> DataFrame | None:
        """Return every silver row version with its validity period, or None if bronze is empty."""
        with self._replaying:
            if self._versions is None and (listing := self._all_landed()).row_counts:
                self._replay(_read_conformed(self.bronze, listing))
            return self._versions

    def restore(self, silver: Table, gold: HistoryTable) -> None:
        """Rebuild whichever table is missing. If only silver was lost, update gold incrementally.

        Files are read through silver's own stream so that its checkpoint marks them as processed.
        A retry reads the same files and leaves any that arrived in the meantime for the next load.
        """

        def restore_batch(batch_df: DataFrame, position: Position) -> None:
            listing = list_landed(batch_df)
            if listing.row_counts:
                bronze_df = _read_conformed(self.bronze, listing)
                last_loaded_at = max(listing.row_counts)
                self._write(
                    bronze_df,
                    last_loaded_at,
                    position,
                    silver,
                    partial(self._continue_gold, gold),
                )

        if has_files(self.bronze) and not silver.exists():
            self._drain(silver, restore_batch)
        elif self.spec.history and not gold.exists() and self.versions() is not None:
            self._continue_gold(gold, None)

    def restate(self, silver: Table, gold: HistoryTable) -> None:
        """Rebuild both tables to include the batch whose late load stopped silver's stream.

        Each table is overwritten atomically, and retained versions keep their surrogate keys.
        """

        def restate_batch(batch_df: DataFrame, position: Position) -> None:
            last_loaded_at = max(
                load_time(silver.head()), *list_landed(batch_df).row_counts
            )
            bronze_df = _read_conformed(self.bronze, self._all_landed())
            replay_df = bronze_df.filter(
                F.col(LOADED_AT) <= timestamp_literal(last_loaded_at)
            )
            self._write(
                replay_df,
                last_loaded_at,
                position,
                silver,
                partial(self._restate_gold, gold),
            )

        self._drain(silver, restate_batch)

    def _drain(
        self, silver: Table, process_batch: Callable[[DataFrame, Position], None]
    ) -> None:
        stream_df = read_arrival_stream({self.spec.name: self.bronze})
        drain(stream_df, get_checkpoint_folder(silver), process_batch, one_batch=True)

    def _all_landed(self) -> BronzeListing:
        if not has_files(self.bronze):
            return BronzeListing({}, {})
        reader = self.bronze.spark.read.schema(LOAD_TIME_SCHEMA)
        return list_landed(
            select_file_and_load_time(
                reader.parquet(self.bronze.path, recursiveFileLookup=True)
            )
        )

    def _write(
        self,
        bronze_df: DataFrame,
        last_loaded_at: datetime,
        position: Position,
        silver: Table,
        write_gold: Callable[[str], None],
    ) -> None:
        """Write gold, then silver: committing the stream position to silver marks the job done."""
        with self._replaying:
            self._replay(bronze_df)
        if self.spec.history:
            write_gold(last_loaded_at.isoformat())
        current_df = history.current_versions(self._versions).drop(
            *history.VALIDITY_COLUMNS
        )
        silver.overwrite(
            current_df,
            sized_by=current_df,
            fingerprinted=self._hashed,
            position=position.end_of_batch(),
            loaded_at=last_loaded_at.isoformat(),
            bronze_schema=bronze_df.drop(LOADED_AT).schema.jsonValue(),
        )

    def _replay(self, bronze_df: DataFrame) -> None:
        dimension_dfs = {
            name: replay.versions() for name, replay in self.dimensions.items()
        }
        versions_df = _silver_versions(
            self.spec, bronze_df, dimension_dfs, self.scratch
        )
        self._hashed = hash_diff_columns(self.spec, versions_df, _METADATA_COLUMNS)
        materialize_in_scratch = partial(materialize, within=self.scratch)
        self._versions = shuffle_without_hash(
            versions_df, HASH_DIFF, self._hashed, materialize_in_scratch
        )

    def _continue_gold(self, gold: HistoryTable, last_loaded_at: str | None) -> None:
        keys = self.spec.keys
        versions_df = _gold_versions(self.spec, self._versions)
        new_df = versions_df.filter(
            F.col(INGESTED_AT) > timestamp_literal(latest_load_time(gold))
        )
        num_ranges = 0
        if self.spec.versioning == Versioning():
            row_count, load_count = new_df.agg(
                F.count("*"), F.count_distinct(INGESTED_AT)
            ).first()
            num_ranges = gold.stretches_for(new_df, row_count, load_count)
        changes_df = with_change_type(self._numbered(new_df, gold, num_ranges), INSERT)
        if (existing_df := gold.read_matching(new_df, keys)) is not None:
            in_range_df, _ = gold.split_by_range(new_df)
            first_starts_df = in_range_df.groupBy(*keys).agg(
                F.min(history.START).alias(history.START)
            )
            expired_df = with_change_type(
                history.expire_superseded(existing_df, first_starts_df, keys), UPDATE
            )
            expired_df = (
                expired_df.hint("rebalance", history.END) if num_ranges else expired_df
            )
            changes_df = changes_df.unionByName(expired_df, allowMissingColumns=True)
        gold.apply(
            changes_df,
            sized_by=new_df,
            gathered=num_ranges > 0,
            loaded_at=last_loaded_at,
            fingerprinted=self._hashed,
        )

    def _restate_gold(self, gold: HistoryTable, last_loaded_at: str) -> None:
        if not gold.exists():
            return self._continue_gold(gold, last_loaded_at)
        versions_df = _gold_versions(self.spec, self._versions)
        surrogate_key = gold.surrogate_key
        version_keys = [*self.spec.keys, INGESTED_AT]
        existing_df = gold.read().select(surrogate_key, *version_keys)
        rebuilt_keys_df = versions_df.select(*version_keys)
        new_keys_df = self._numbered(
            anti_join_on_keys(rebuilt_keys_df, existing_df, version_keys), gold
        )
        key_types_match = (
            existing_df.drop(surrogate_key).dtypes == rebuilt_keys_df.dtypes
        )
        num_ranges = (
            gold.stretches_for(versions_df, versions_df.count())
            if key_types_match
            else 0
        )

        def with_surrogate_keys(df: DataFrame) -> DataFrame:
            if not num_ranges:
                key_map_df = latest_per_key(existing_df, version_keys).union(
                    new_keys_df
                )
                return join_on_keys(key_map_df, df, version_keys, "inner").select(
                    surrogate_key, "new.*"
                )
            df = attach_surrogate_keys(
                df,
                existing_df.union(new_keys_df),
                version_keys,
                surrogate_key,
                num_ranges,
            )
            expired_df = df.filter(~F.col(history.IS_CURRENT)).hint(
                "rebalance", history.END
            )
            return history.current_versions(df).union(expired_df)

        gold.overwrite(
            shuffle_without_hash(
                versions_df, HASH_DIFF, self._hashed, with_surrogate_keys
            ),
            sized_by=versions_df,
            gathered=num_ranges > 0,
            loaded_at=last_loaded_at,
            fingerprinted=self._hashed,
        )

    def _numbered(
        self, versions_df: DataFrame, gold: HistoryTable, stretches: int = 0
    ) -> DataFrame:
        def assign_surrogate_keys(df: DataFrame) -> DataFrame:
            keys = gold.business_keys
            offset = gold.head().ever_inserted
            return add_surrogate_keys_by_load(
                df, INGESTED_AT, keys, gold.surrogate_key, offset, stretches
            )

        return shuffle_without_hash(
            versions_df, HASH_DIFF, self._hashed, assign_surrogate_keys
        )


def _read_conformed(bronze: Folder, listing: BronzeListing) -> DataFrame:
    """Read all loads with one scan per schema, casting each column to its first-seen type."""
    spark = bronze.spark
    path_groups = [paths for _, paths in sorted(listing.paths.items())]
    schemas = run_concurrently(
        spark, lambda paths: read_paths(spark, paths).schema, path_groups
    )
    merged_schema, dfs = StructType(), []
    for schema, group in groupby(zip(schemas, path_groups), key=lambda pair: pair[0]):
        df = read_paths(spark, [path for _, paths in group for path in paths], schema)
        merged_schema = conform.widen_schema(merged_schema, schema)
        if conform.drifted_fields(df, merged_schema):
            df = conform.cast_with_rescue(df, merged_schema).drop(
                conform.RESCUED_COLUMNS, conform.RESCUED_DATA
            )
        dfs.append(df)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _silver_versions(
    spec: TableSpec,
    bronze_df: DataFrame,
    dimensions: Mapping[str, DataFrame | None],
    scratch: Folder,
) -> DataFrame:
    single_version_df = cleaned_df = clean(spec, bronze_df)
    dfs = []
    if spec.mode is not WriteMode.APPEND:
        duplicate_candidates_df, single_version_df = split_duplicate_candidates(
            cleaned_df, spec.keys, scratch
        )
        log_df = latest_per_key(
            duplicate_candidates_df, [*spec.keys, LOADED_AT], spec.order
        )
        dfs.append(
            _versions_from_log(
                spec, _apply_lookups(spec, log_df, dimensions, cleaned_df)
            )
        )
    single_version_df = _apply_lookups(spec, single_version_df, dimensions, cleaned_df)
    dfs.append(
        history.open_versions(single_version_df, F.col(LOADED_AT)).drop(LOADED_AT)
    )
    versions_df = reduce(DataFrame.unionByName, dfs)
    result_df = add_metadata_columns(
        spec, versions_df, F.col(history.START), skip=history.VALIDITY_COLUMNS
    )
    return result_df.select(
        *result_df.drop(*history.VALIDITY_COLUMNS).columns, *history.VALIDITY_COLUMNS
    )


def _apply_lookups(
    spec: TableSpec,
    df: DataFrame,
    dimensions: Mapping[str, DataFrame | None],
    unjoined_df: DataFrame,
) -> DataFrame:
    for lookup in spec.lookups:
        dimension_df = dimensions[lookup.table]
        if dimension_df is None:
            df = with_null_lookup_columns(df, lookup)
        else:
            lookup_df = dimension_df.select(
                lookup.on, lookup.column, history.START, history.END
            )
            df = join_as_of(df, lookup_df, lookup.on, LOADED_AT, unjoined_df)
    return df


def _versions_from_log(spec: TableSpec, log_df: DataFrame) -> DataFrame:
    """Build silver row versions from a change log with one row per key and load."""
    if spec.refuse_older:
        log_df = history.drop_out_of_order(log_df, spec.keys, LOADED_AT, spec.watermark)
    versions_df = history.build_versions(log_df, spec.keys, LOADED_AT)
    if spec.mode is WriteMode.INSERT_IF_ABSENT:
        earliest_df = top_per_group(
            versions_df, spec.keys, [F.col(history.START)], 1, "_rank"
        )
        versions_df = history.open_versions(
            earliest_df.drop("_rank"), F.col(history.START)
        )
    return versions_df


def _gold_versions(spec: TableSpec, versions_df: DataFrame) -> DataFrame:
    """Filter silver versions and set their validity periods using the table's versioning options."""
    log_df = versions_df.drop(*history.VALIDITY_COLUMNS)
    if (
        tracked_columns := spec.versioning.compared(log_df.columns, spec.keys)
    ) is not None:
        log_df = log_df.withColumn(LOADED_AT, F.col(INGESTED_AT))
        versions_df = history.build_versions(
            log_df, spec.keys, LOADED_AT, tracked_columns
        )
    if spec.source_time:
        window = Window.partitionBy(*spec.keys).orderBy(INGESTED_AT)
        start = F.max(
            F.coalesce(watermark_to_timestamp(spec.watermark), INGESTED_AT)
        ).over(window)
        versions_df = versions_df.withColumn(history.START, start)
        versions_df = versions_df.withColumn(
            history.END, F.lead(history.START).over(window)
        )
    return versions_df
