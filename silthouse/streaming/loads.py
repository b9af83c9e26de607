"""Stream the bronze layer as loads, where a load is the rows written by one ingestion run.

The file stream discovers new files and checkpoints progress, reading only ``loaded_at``. Each load
is then read from its own files with its own schema. As a result, a backlog is applied in order,
exactly as separate runs would have applied it, and new columns or type changes never break the
stream.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silthouse.config import LOADED_AT
from silthouse.functions.times import WATERMARK_FLOOR, timestamp_literal
from silthouse.operators.key_filter import split_duplicate_candidates
from silthouse.session import COMPRESSION, shared_folder
from silthouse.sources.bronze import (
    LOAD_TIME_SCHEMA,
    BronzeListing,
    has_files,
    list_landed,
    read_bronze,
    read_paths,
    select_file_and_load_time,
)
from silthouse.sources.folders import Folder
from silthouse.sources.tables import Table
from silthouse.streaming.files import (
    Position,
    get_checkpoint_folder,
    drain,
    read_file_stream,
)


class Load(NamedTuple):
    """Unprocessed rows from one source that share a ``loaded_at``, with that column dropped."""

    source: str
    loaded_at: datetime
    rows: DataFrame
    row_count: int
    position: Position
    last_of_its_time: bool
    more_follow: bool = False


def process_pending_loads(
    sources: Mapping[str, Folder], table: Table, handler: Callable[[Load], None]
) -> None:
    """Call ``handler`` on each load not yet in the table, by load time and then source order.

    ``handler`` must record the load's position when it writes to the table. A source whose first
    files have a schema but no rows produces one empty load, so that the table is still created.
    """

    def process_batch(batch: DataFrame, position: Position) -> None:
        listings = {
            name: list_landed(batch.filter(F.col("source") == name)) for name in sources
        }
        for name, folder in sources.items():
            if (
                position.batch == 0
                and not listings[name].row_counts
                and has_files(folder)
            ):
                listings[name].row_counts[WATERMARK_FLOOR] = 0
        sorted_loads = sorted(
            ((time, name) for name in sources for time in listings[name].row_counts),
            key=lambda load: load[0],
        )
        start_step = position.steps_reached_by(table)
        with shared_folder(table.spark).draft() as scratch:
            readers = {}
            for name, folder in sources.items():
                load_times = [
                    time for time, source in sorted_loads[start_step:] if source == name
                ]
                readers[name] = _read_loads(
                    folder, listings[name], load_times, scratch / name
                )
            for step, (time, name) in enumerate(sorted_loads[start_step:], start_step):
                rows, count = (
                    next(readers[name]).drop(LOADED_AT),
                    listings[name].row_counts[time],
                )
                is_last = all(
                    later_time != time for later_time, _ in sorted_loads[step + 1 :]
                )
                load_position, has_more = position._replace(step=step), step + 1 < len(
                    sorted_loads
                )
                handler(Load(name, time, rows, count, load_position, is_last, has_more))

    drain(read_arrival_stream(sources), get_checkpoint_folder(table), process_batch)


def process_external_extracts(
    bronze: Folder,
    keys: Sequence[str],
    run_time: datetime,
    table: Table,
    handler: Callable[[Load], None],
) -> None:
    """Process all new files from an external tool, which lack a load time, as one load per run.

    File names must sort in arrival order, because only the rows from the latest file are kept for
    each key. Columns may be added over time, but their types must not change.
    """

    def process_batch(batch: DataFrame, position: Position) -> None:
        if position.reached_by(table):
            return
        with shared_folder(table.spark).draft() as scratch:
            rows = _deduplicate_by_latest_file(batch, keys, scratch) if keys else batch
            handler(
                Load(
                    bronze.name,
                    run_time,
                    rows.drop("_file"),
                    batch.count(),
                    position,
                    True,
                )
            )

    files = read_file_stream(bronze).withColumn("_file", F.col("_metadata.file_path"))
    drain(files, get_checkpoint_folder(table), process_batch)


def read_arrival_stream(sources: Mapping[str, Folder]) -> DataFrame:
    """Return a stream with the source, file and load time of every bronze row."""
    streams = [
        select_file_and_load_time(
            read_file_stream(folder, LOAD_TIME_SCHEMA)
        ).withColumn("source", F.lit(name))
        for name, folder in sources.items()
    ]
    return reduce(DataFrame.union, streams)


def _deduplicate_by_latest_file(
    rows: DataFrame, keys: Sequence[str], scratch: Folder
) -> DataFrame:
    candidates, unique_rows = split_duplicate_candidates(rows, keys, scratch)
    file_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("_file")))
    return (
        candidates.withColumn("_age", file_rank)
        .filter("_age = 1")
        .drop("_age")
        .union(unique_rows)
    )


def _read_loads(
    bronze: Folder,
    listing: BronzeListing,
    load_times: Sequence[datetime],
    scratch: Folder,
) -> Iterator[DataFrame]:
    """Yield one DataFrame per load, in the order of ``load_times``.

    Files that contain multiple loads, such as archives, are copied to ``scratch`` and partitioned
    by load time in a single pass, to avoid rescanning them for every load.
    """
    spark, split_paths = bronze.spark, {}
    if mixed_paths := listing.mixed_paths(since=load_times[0]):
        rows = read_paths(spark, mixed_paths)
        pending = rows.filter(F.col(LOADED_AT) >= timestamp_literal(load_times[0]))
        pending.write.partitionBy(LOADED_AT).parquet(
            scratch.path, compression=COMPRESSION
        )
        folders = scratch.glob(f"{LOADED_AT}=*")
        split_paths = {
            datetime.fromisoformat(f.partition_value): f.path for f in folders
        }
    for time in load_times:
        load_paths = listing.paths.get((time, time), [])
        if load_paths:
            yield read_paths(
                spark,
                [*load_paths, split_paths[time]] if time in split_paths else load_paths,
            )
        elif time in split_paths:
            yield spark.read.schema(rows.schema).parquet(split_paths[time])
        else:
            yield read_bronze(bronze).limit(0)
