"""Source to bronze: ingest the rows past each table's watermark, and only then advance it.

Delivery is at least once. After a failure between the two steps, a retry finds the existing batch
and appends the window's missing rows. If the source has advanced, the retry ingests a wider window
instead, and silver ignores the duplicates.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from silthouse.config import LOADED_AT, TableSpec
from silthouse.functions.times import WATERMARK_FLOOR, timestamp_literal
from silthouse.operators.conform import with_missing_columns
from silthouse.operators.extract import in_window, exclude_landed_rows
from silthouse.session import COMPRESSION
from silthouse.sources.bronze import (
    batch_folder,
    batch_watermark,
    has_files,
    read_bronze,
    read_paths,
)
from silthouse.sources.folders import Folder
from silthouse.sources.systems import Source
from silthouse.sources.watermarks import WatermarkStore


@dataclass(frozen=True)
class IngestResult:
    """The result of one table's extraction. ``batch`` is None if no rows were pending."""

    table: str
    old_watermark: datetime
    new_watermark: datetime
    batch: Folder | None = None

    @property
    def batch_name(self) -> str | None:
        return self.batch and self.batch.parent.name


def land_window(
    spec: TableSpec,
    source: Source,
    watermarks: WatermarkStore,
    bronze: Folder,
    run_time: datetime,
    until: datetime | None = None,
    archive: DataFrame | None = None,
) -> IngestResult:
    """Atomically write the rows past the stored watermark to bronze as one batch.

    The upper bound is fixed before the copy, so rows that change meanwhile wait for the next run.
    If the table has a lookback, the window starts that much earlier, and rows already in bronze or
    in the ``archive`` of earlier extracts are excluded.

    Args:
        until: Stop at this watermark, to process a large backlog in chunks.
    """
    old_watermark, entry = watermarks.fetch(spec)
    new_watermark = source.high_watermark(spec.watermark, until)
    start = old_watermark - spec.lookback
    if new_watermark <= start:
        return IngestResult(spec.name, old_watermark, new_watermark)
    batch = batch_folder(bronze, spec.name, max(old_watermark, new_watermark), entry)
    attempt_paths = [attempt.path for attempt in batch.parent.glob(f"{batch.name}*")]
    landed_dfs = [read_paths(bronze.spark, attempt_paths)] if attempt_paths else []
    for landed_df in _landed_since(start, bronze, archive) if spec.lookback else ():
        landed_dfs.append(
            landed_df.filter(in_window(spec.watermark, start, old_watermark))
        )
    df = source.window(spec.watermark, start, new_watermark)
    for landed_df in landed_dfs:
        df = exclude_landed_rows(df, with_missing_columns(landed_df, df.schema))
    if old_watermark > WATERMARK_FLOOR or attempt_paths:
        # Each source read task has only a few new rows, so rebalance to avoid small files.
        df = df.hint("rebalance")
    target = (
        batch.parent / f"{batch.name}-{len(attempt_paths)}" if attempt_paths else batch
    )
    is_published = _publish(
        df.withColumn(LOADED_AT, timestamp_literal(run_time)), bronze, target
    )
    return IngestResult(
        spec.name,
        old_watermark,
        new_watermark,
        batch if is_published or attempt_paths else None,
    )


def ingest_table(
    spec: TableSpec,
    source: Source,
    watermarks: WatermarkStore,
    bronze: Folder,
    run_time: datetime,
    until: datetime | None = None,
    archive: DataFrame | None = None,
) -> IngestResult:
    """Ingest a table's pending rows and advance its watermark. No-op if no rows are pending."""
    result = land_window(spec, source, watermarks, bronze, run_time, until, archive)
    if result.batch:
        watermarks.advance(spec, result.new_watermark)
    return result


def _landed_since(
    start: datetime, bronze: Folder, archive: DataFrame | None
) -> list[DataFrame]:
    """Return the landed data that may have rows past ``start``, pruning older batches by name."""
    landed_dfs = [] if archive is None else [archive]
    if has_files(bronze):
        is_older = batch_watermark() <= timestamp_literal(start)
        landed_dfs.append(read_bronze(bronze).filter(~is_older.eqNullSafe(True)))
    return landed_dfs


def _publish(df: DataFrame, bronze: Folder, batch: Folder) -> bool:
    """Publish ``df`` as a batch unless it is empty, and return whether it was published."""
    observation = Observation()
    with bronze.draft() as staging_dir:
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(staging_dir.path, compression=COMPRESSION)
        if not observation.get["rows"]:
            return False
        staging_dir.publish_as(batch)
    return True
