"""Silver to gold: keep every version of each key as SCD Type 2 history."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silthouse.config import HASH_DIFF, INGESTED_AT, LOADED_AT, Versioning
from silthouse.functions.hashing import shuffle_without_hash
from silthouse.functions.times import WATERMARK_FLOOR, timestamp_literal
from silthouse.operators import history
from silthouse.operators.conform import with_missing_columns
from silthouse.operators.extract import watermark_to_timestamp, max_watermark, in_window
from silthouse.operators.latest import latest_per_key
from silthouse.operators.merge import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    with_change_type,
    anti_join_on_keys,
)
from silthouse.operators.numbering import add_surrogate_keys
from silthouse.plans.silver import load_log, load_time, receipt_as_of
from silthouse.sources.catalog import table_folder
from silthouse.sources.folders import Folder
from silthouse.sources.history_tables import HistoryTable
from silthouse.sources.tables import FINGERPRINTED, CommitMetadata, Table


def load_gold(
    silver: Table,
    target: Folder,
    keys: str | Sequence[str],
    run_time: datetime | None = None,
    versioning: Versioning = Versioning(),
    until: datetime = datetime.max,
    more_follow: bool = False,
) -> None:
    """Insert a version for each silver row that is newer than gold, and expire the one it replaces.

    Gold records the last silver commit it processed, so only later changes are read, and nothing is
    written if there are none. Inserts and expirations are committed atomically, so a failure cannot
    leave a key with two open versions. Keys deleted from silver are expired. A missing gold table
    is created from silver's schema.

    Args:
        keys: The business key columns, as a list or a comma-separated string.
        run_time: Load only silver's snapshot as of this time, and start the versions at this time.
            By default each silver load is applied in order and its versions start at its load time.
        until: Defer loads after this time to a later call.
        more_follow: Another call follows shortly, so ``settle`` may be deferred to that call.
    """
    if not silver.exists():
        return
    gold = HistoryTable(target, keys)
    last_commit = receipt_as_of(silver, run_time or until)
    checkpoint, is_newer = _resume_point(silver, gold)
    pending = _increments_with_changes(silver, checkpoint, last_commit)
    if gold.exists() and not pending:
        if not more_follow:
            gold.settle()
        return
    commits = [last_commit] if run_time or not pending else pending
    for commit in commits:
        changes = silver.read_changes(checkpoint, commit).filter(is_newer)
        change_time = timestamp_literal(run_time) if run_time else F.col(INGESTED_AT)
        hashed_cols = commit.notes.get(FINGERPRINTED)
        num_upserts = sum(
            c.inserted + c.updated
            for c in pending
            if checkpoint < c.number <= commit.number
        )
        # Non-default versioning derives versions from joins, which counting their keys would rerun.
        stretches = (
            gold.stretches_for(changes, num_upserts)
            if versioning == Versioning()
            else 0
        )
        gold.apply(
            _version_changes(
                changes, change_time, gold, versioning, hashed_cols, stretches
            ),
            more_follow=more_follow or commit is not commits[-1],
            sized_by=changes,
            gathered=stretches > 0,
            fingerprinted=hashed_cols,
            silver_table=commit.table_id,
            silver_increment=commit.number,
            loaded_at=commit.notes.get(LOADED_AT),
        )
        checkpoint = commit.number


def load_history(
    spark: SparkSession,
    source: str,
    target: str,
    keys: str | Sequence[str],
    run_time: datetime,
    versioning: Versioning = Versioning(),
) -> None:
    """Maintain SCD Type 2 history for any catalog table with the key columns and ``ingested_at``.

    Source rows with an ``ingested_at`` above the target's high watermark become new versions
    starting at ``run_time``. Nothing is written if there are none. A missing target is created in
    its database's folder with the surrogate key ``<target>_sk``, and registered in the catalog.
    """
    folder = table_folder(spark, target)
    gold = HistoryTable(folder, keys, f"{folder.name}_sk")
    watermark = WATERMARK_FLOOR
    if gold.exists():
        watermark = gold.current().agg(max_watermark(INGESTED_AT)).first()[0]
    elif spark.catalog.tableExists(target):
        raise ValueError(f"{target} exists and is not a history table")
    new_rows = spark.table(source).filter(in_window(INGESTED_AT, watermark))
    if not (gold.exists() and new_rows.isEmpty()):
        changes = with_change_type(
            latest_per_key(new_rows, gold.business_keys, [INGESTED_AT]), INSERT
        )
        gold.apply(
            _version_changes(changes, timestamp_literal(run_time), gold, versioning)
        )
    gold.register(target)


def repair_gold(gold: HistoryTable) -> CommitMetadata:
    """Expire every open version except the latest for each key, leaving other rows unchanged.

    This repairs history migrated from a loader that appended and expired in separate steps.
    """
    return gold.apply(
        with_change_type(history.expire_stale(gold.read(), gold.business_keys), UPDATE)
    )


def latest_load_time(gold: HistoryTable) -> datetime:
    """Return gold's last load time, or the maximum ``ingested_at`` if a migration recorded none."""
    head = gold.head()
    if head.notes.get(LOADED_AT) or not head.live_rows:
        return load_time(head)
    return gold.current().agg(max_watermark(INGESTED_AT)).first()[0]


def version_log(silver: Table, gold: Table) -> DataFrame:
    """Return the versions opened and expired per silver load, and gold's resulting row counts."""
    commits = gold.read_receipts(f"{LOADED_AT} TIMESTAMP_NTZ").filter(
        "inserted + updated > 0"
    )
    row_counts = F.max_by(F.struct("live_rows", "ranged_rows"), "number").alias("sizes")
    # An unpartitioned window is safe here, as there is only one row per load.
    latest_counts = F.last("sizes", ignorenulls=True).over(Window.orderBy(LOADED_AT))
    return (
        load_log(silver)
        .select(LOADED_AT)
        .unionByName(commits, allowMissingColumns=True)
        .groupBy(LOADED_AT)
        .agg(
            F.zeroifnull(F.sum("inserted")).alias("opened"),
            F.zeroifnull(F.sum("updated")).alias("expired"),
            row_counts,
        )
        .withColumn("sizes", latest_counts)
        .withColumn("gold_rows", F.zeroifnull("sizes.live_rows"))
        .withColumn("current_rows", F.zeroifnull("sizes.ranged_rows"))
        .drop("sizes")
    )


def _increments_with_changes(
    silver: Table, checkpoint: int, last_commit: CommitMetadata
) -> list[CommitMetadata]:
    """Return the range's non-empty commits since silver was last overwritten, oldest first."""
    newer_commits = takewhile(
        lambda commit: commit.number > checkpoint, silver.receipts()
    )
    commits = [
        c
        for c in newer_commits
        if c.number <= last_commit.number and c.table_id == last_commit.table_id
    ]
    return [c for c in reversed(commits) if c.inserted or c.updated or c.deleted]


def _resume_point(silver: Table, gold: HistoryTable) -> tuple[int, Column]:
    """Return the last silver commit number applied to gold, and a filter for unprocessed rows.

    Gold records the commit number, which is exact even if load times repeat. If either table was
    populated another way, such as by a rebuild or migration, gold's last load time is used instead.
    """
    head = gold.head()
    if head.notes.get("silver_table") == silver.head().table_id:
        return head.notes["silver_increment"], F.lit(True)
    if not head.live_rows:
        return 0, F.lit(True)
    last_loaded_at = latest_load_time(gold)
    return receipt_as_of(silver, last_loaded_at).number, F.col(
        INGESTED_AT
    ) > timestamp_literal(last_loaded_at)


def _version_changes(
    changes: DataFrame,
    change_time: Column,
    gold: HistoryTable,
    versioning: Versioning,
    hashed_cols: Sequence[str] | None = None,
    stretches: int = 0,
) -> DataFrame:
    """Convert changes to current rows at ``change_time`` to SCD Type 2 inserts and expirations."""
    keys = gold.business_keys
    existing = gold.read_matching(changes, gold.business_keys)
    upserts = changes.filter(F.col(CHANGE) != DELETE).drop(CHANGE)
    start = (
        F.coalesce(watermark_to_timestamp(versioning.valid_from), change_time)
        if versioning.valid_from
        else change_time
    )
    new_versions = history.open_versions(upserts, start)
    tracked_cols = versioning.compared(upserts.columns, keys)
    if existing is not None and tracked_cols is not None:
        existing_aligned = with_missing_columns(existing, upserts.schema)
        new_versions = anti_join_on_keys(
            new_versions, existing_aligned, [*keys, *tracked_cols]
        )
    if existing is not None and versioning.valid_from:
        new_versions = history.clamp_version_starts(new_versions, existing, keys)
    surrogate_key = gold.surrogate_key
    offset = gold.head().ever_inserted
    assign_keys = partial(
        add_surrogate_keys,
        keys=keys,
        name=surrogate_key,
        rows_before=offset,
        stretches=stretches,
    )
    inserts = shuffle_without_hash(new_versions, HASH_DIFF, hashed_cols, assign_keys)
    if existing is None:
        return with_change_type(inserts, INSERT)
    deletes = changes.filter(F.col(CHANGE) == DELETE).select(*keys, change_time)
    end_times, _ = gold.split_by_range(
        new_versions.select(*keys, history.START).union(deletes)
    )
    # Rebalance so that each task scanning gold does not write its own small file of expired rows.
    expired = history.expire_superseded(existing, end_times, keys).hint("rebalance")
    return with_change_type(inserts, INSERT).unionByName(
        with_change_type(expired, UPDATE), allowMissingColumns=True
    )
