"""Bronze to silver: maintain one cleaned, current row per key, with a change-detection hash."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silthouse.config import (
    HASH_DIFF,
    INGESTED_AT,
    LOADED_AT,
    Lookup,
    TableSpec,
    WriteMode,
)
from silthouse.functions.comparison import quote_identifier
from silthouse.functions.hashing import concat_hash
from silthouse.functions.times import to_naive_utc, timestamp_literal
from silthouse.operators import conform
from silthouse.operators.key_filter import deduplicate_sparse
from silthouse.operators.merge import (
    CHANGE,
    DELETE,
    INSERT,
    classify_changes,
    classify_latest_changes,
    join_on_keys,
    with_change_type,
    insert_only_changes,
    anti_join_on_keys,
)
from silthouse.operators.skew import fits_broadcast
from silthouse.operators.star import join_dimension
from silthouse.session import materialize, materialize_measured, shared_folder
from silthouse.sources.bronze import has_files
from silthouse.sources.folders import Folder
from silthouse.sources.key_ranges import preserves_key_order
from silthouse.sources.tables import CommitMetadata, Table
from silthouse.streaming.loads import (
    Load,
    process_pending_loads,
    process_external_extracts,
)


class LateLoadError(Exception):
    """A load is older than one that silver already holds, so its place in history is taken."""

    def __init__(self, table: str, loaded_at: datetime, last_loaded_at: datetime):
        hint = "recover the warehouse to put it in its place"
        super().__init__(
            f"{table}: the load of {loaded_at} came after that of {last_loaded_at}; {hint}"
        )
        self.table = table


def load_silver(
    spec: TableSpec,
    bronze: Folder,
    silver: Table,
    dimensions: Mapping[str, Table] | None = None,
    before_load: Callable[[datetime], object] = lambda loaded_at: None,
    after_load: Callable[[datetime], object] = lambda loaded_at: None,
    run_time: datetime | None = None,
) -> None:
    """Merge unprocessed bronze files into silver one load at a time, then stop.

    Each load is a single commit that also records its stream position, so a rerun or a restart
    after any interruption applies every load exactly once. ``dimensions`` are the silver lookup
    tables; they must have committed a load by the time ``before_load`` returns for it.
    External extracts form a single load, timestamped ``run_time`` (default: now).
    """
    late_errors: list[LateLoadError] = []

    def process_load(load: Load) -> None:
        last_loaded_at = load_time(silver.head())
        if spec.mode is WriteMode.UPSERT and load.loaded_at < last_loaded_at:
            late_errors.append(LateLoadError(spec.name, load.loaded_at, last_loaded_at))
            raise late_errors[0]
        before_load(load.loaded_at)
        with shared_folder(silver.spark).draft() as scratch:
            _merge_load(spec, load, silver, dimensions or {}, scratch)
        after_load(load.loaded_at)

    if not has_files(bronze):
        return
    try:
        if spec.plain_extracts:
            keys = () if spec.mode is WriteMode.APPEND else spec.keys
            process_external_extracts(
                bronze,
                keys,
                to_naive_utc(run_time or datetime.now(UTC)),
                silver,
                process_load,
            )
        else:
            process_pending_loads({spec.name: bronze}, silver, process_load)
    except StreamingQueryException as exc:
        # Streaming queries propagate only the error message, but callers catch this error by type.
        if late_errors:
            raise late_errors[0] from exc
        raise


def delete_missing_keys(
    silver: Table, source_keys_df: DataFrame, run_time: datetime
) -> int:
    """Delete rows whose key is not in ``source_keys_df`` and return the number deleted.

    The delete is committed as a load at ``run_time``; gold applies it by expiring the keys' versions.
    """
    if run_time < load_time(silver.head()):
        raise ValueError(
            f"{silver.folder.name} already holds a load from after {run_time}"
        )
    missing_keys_df = anti_join_on_keys(
        silver.read().select(*silver.keys), source_keys_df, silver.keys
    )
    with shared_folder(silver.spark).draft() as scratch:
        missing_keys_df, metrics = materialize_measured(
            missing_keys_df, scratch, keys=F.count("*")
        )
        if metrics["keys"]:
            existing_df = silver.read_matching(missing_keys_df, silver.keys)
            matched_df = join_on_keys(
                existing_df, missing_keys_df, silver.keys, "left_semi"
            )
            deletes_df = with_change_type(
                matched_df.withColumn(INGESTED_AT, timestamp_literal(run_time)), DELETE
            )
            silver.apply(
                deletes_df, loaded_at=run_time.isoformat(), has_retired_keys=True
            )
    return metrics["keys"]


def load_time(commit: CommitMetadata) -> datetime:
    """Return the timestamp of the latest load applied to silver as of a commit."""
    loaded_at = commit.notes.get(LOADED_AT)
    return datetime.fromisoformat(loaded_at) if loaded_at else datetime.min


def receipt_as_of(silver: Table, as_of: datetime) -> CommitMetadata:
    """Return the latest load's commit at or before ``as_of``, or empty-table metadata if none."""
    commits = (
        commit
        for commit in silver.receipts()
        if load_time(commit) <= to_naive_utc(as_of)
    )
    return next(commits, None) or CommitMetadata(schema=silver.head().schema)


def rescued_values(silver: Table) -> Table:
    """Return the table of values that failed to cast to their column's type and are null in silver."""
    return Table(silver.folder.parent / f"{silver.folder.name}_rescued")


def load_log(silver: Table) -> DataFrame:
    """Return per-load row counts: read, inserted, updated, unchanged and the resulting table size."""
    commits_df = silver.read_receipts(f"{LOADED_AT} TIMESTAMP_NTZ, rows_read LONG")
    return commits_df.filter(
        "rows_read > 0 AND inserted + updated + unchanged > 0"
    ).select(
        LOADED_AT,
        "rows_read",
        "inserted",
        "updated",
        "unchanged",
        F.col("live_rows").alias("silver_rows"),
    )


def clean(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Drop rescued-data columns, including those from other tools, and apply the cleaning rules."""
    rows = rows.drop(conform.RESCUED_COLUMNS, conform.RESCUED_DATA, "_rescued_data")
    for rule in spec.rules:
        rows = rows.transform(rule)
    return rows


def hash_diff_columns(
    spec: TableSpec, rows: DataFrame, skip: tuple = (CHANGE,)
) -> list[str] | None:
    """Return the columns hashed into ``hash_diff``, or None if hashing is disabled for the table."""
    value_columns = [
        name for name in rows.columns if name not in (*spec.keys, *spec.ignore, *skip)
    ]
    return value_columns if spec.fingerprint else None


def add_metadata_columns(
    spec: TableSpec, rows: DataFrame, ingested_at: Column, skip: tuple = (CHANGE,)
) -> DataFrame:
    """Add ``ingested_at`` and ``hash_diff``, which excludes keys, ``skip`` and ignored columns."""
    if spec.fingerprint:
        rows = rows.withColumn(
            HASH_DIFF, concat_hash(hash_diff_columns(spec, rows, skip))
        )
    return rows.withColumn(INGESTED_AT, ingested_at)


def with_null_lookup_columns(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Add the lookup column as a typed null, for a lookup table that has no data yet."""
    return rows.withColumn(lookup.column, F.lit(None).cast(lookup.data_type))


def _merge_load(
    spec: TableSpec,
    load: Load,
    silver: Table,
    dimensions: Mapping[str, Table],
    scratch: Folder,
) -> None:
    conformed_df = _conform_schema(spec, load, silver)
    df = cleaned_df = clean(spec, conformed_df)
    is_keyed = spec.mode is not WriteMode.APPEND
    is_hash_partitioned = is_keyed and not preserves_key_order(
        cleaned_df.schema, silver.range_by
    )
    if is_keyed and not is_hash_partitioned:
        df = deduplicate_sparse(df, spec.keys, spec.order, scratch)
    for lookup in spec.lookups:
        dimension = dimensions[lookup.table]
        if dimension.exists():
            snapshot_df = dimension.read(receipt_as_of(dimension, load.loaded_at))
            lookup_df = snapshot_df.select(lookup.on, lookup.column)
            if not fits_broadcast(lookup_df):
                # Spark estimates the size of these two columns from the full file sizes.
                lookup_df = materialize(lookup_df, scratch)
            df = join_dimension(df, lookup_df, lookup.on, unjoined=cleaned_df)
        else:
            df = with_null_lookup_columns(df, lookup)
    changes_df = (
        _compute_hash_partitioned_changes if is_hash_partitioned else _compute_changes
    )(spec, silver, df, cleaned_df)
    silver.apply(
        add_metadata_columns(spec, changes_df, timestamp_literal(load.loaded_at)),
        more_follow=load.more_follow,
        # Later loads fall into the same hash ranges, so split the ranges once, after the backlog.
        sized_by=None if is_hash_partitioned and load.more_follow else cleaned_df,
        position=load.position,
        loaded_at=load.loaded_at.isoformat(),
        rows_read=load.row_count,
        bronze_schema=conformed_df.schema.jsonValue(),
        fingerprinted=hash_diff_columns(spec, changes_df),
    )


def _compute_changes(
    spec: TableSpec, silver: Table, rows: DataFrame, unjoined: DataFrame
) -> DataFrame:
    """Compute a load's changes to silver. Keys are read from ``unjoined``, which is cheaper."""
    if spec.mode is WriteMode.APPEND:
        return with_change_type(rows, INSERT)
    existing_df, (in_range_df, new_df) = silver.read_matching(
        unjoined, spec.keys
    ), silver.split_by_range(rows)
    if spec.mode is WriteMode.INSERT_IF_ABSENT:
        changes_df = insert_only_changes(existing_df, in_range_df, spec.keys)
    else:
        sequence_columns = [spec.watermark] if spec.refuse_older else []
        changes_df = classify_changes(
            existing_df, in_range_df, spec.keys, sequence_columns
        )
    return changes_df.union(with_change_type(new_df, INSERT))


def _compute_hash_partitioned_changes(
    spec: TableSpec, silver: Table, rows: DataFrame, unjoined: DataFrame
) -> DataFrame:
    """Like ``_compute_changes``, for a hash-partitioned table and rows that may have duplicate keys.

    Hash ranges cannot identify new keys, so every row must be compared with the existing data.
    The same shuffle also deduplicates to the latest row per key.
    """
    existing_df = silver.read_matching(unjoined, spec.keys)
    sequence_columns = [spec.watermark] if spec.refuse_older else []
    changes_df = classify_latest_changes(
        existing_df, rows, spec.keys, spec.order, sequence_columns
    )
    return (
        changes_df
        if spec.mode is WriteMode.UPSERT
        else changes_df.filter(F.col(CHANGE) == INSERT)
    )


def _conform_schema(spec: TableSpec, load: Load, silver: Table) -> DataFrame:
    """Conform a load to the schema stored by earlier loads, appending any new columns."""
    df = load.rows
    stored_schema = silver.head().notes.get("bronze_schema")
    if stored_schema is None:
        return df
    schema = conform.widen_schema(StructType.fromJson(stored_schema), df.schema)
    if conform.drifted_fields(df, schema):
        df = conform.cast_with_rescue(df, schema)
        rescued_table = rescued_values(silver)
        if not load.position.reached_by(rescued_table):
            rescued_df = df.filter(F.col(conform.RESCUED_DATA).isNotNull()).select(
                *spec.keys,
                timestamp_literal(load.loaded_at).alias(LOADED_AT),
                conform.RESCUED_DATA,
            )
            rescued_table.apply(
                with_change_type(rescued_df.distinct(), INSERT), position=load.position
            )
    return conform.with_missing_columns(df, schema).select(
        *map(quote_identifier, schema.names)
    )
