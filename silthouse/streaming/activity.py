"""Incrementally maintain activity aggregates from a stream of possibly out-of-order events.

Late events are never dropped, so none of these jobs sets a watermark.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.functions.times import hour_start
from silthouse.operators.merge import upsert_changes
from silthouse.operators.sessions import (
    EVENTS,
    SESSION_END,
    SESSION_START,
    STORED_END,
    TOTAL,
    session_changes,
    session_fragments,
)
from silthouse.session import materialize_measured, shared_folder
from silthouse.sources.folders import Folder
from silthouse.sources.tables import OLD_PLACE, PLACE, Table
from silthouse.streaming.files import Position, get_checkpoint_folder, drain

HOUR_START = "hour_start"


def maintain_hourly_totals(
    events: DataFrame,
    folder: Folder,
    time_column: str,
    group_columns: Sequence[str],
    measure: str,
) -> Table:
    """Maintain a table with the event count and the sum of ``measure`` per clock hour and group.

    The state store holds one row per hour and group. Each micro-batch emits the new totals for the
    rows it updated, so the upsert is idempotent.
    """
    table = Table(folder, [HOUR_START, *group_columns])
    totals = (
        events.filter(F.col(time_column).isNotNull())
        .groupBy(hour_start(time_column).alias(HOUR_START), *group_columns)
        .agg(F.count("*").alias(EVENTS), F.sum(measure).alias(TOTAL))
    )

    def upsert(batch: DataFrame, position: Position) -> None:
        table.apply(
            upsert_changes(table.read_for(batch), batch, table.keys), position=position
        )

    drain(totals, get_checkpoint_folder(table), upsert, output_mode="update")
    return table


def maintain_sessions(
    events: DataFrame,
    folder: Folder,
    key: str,
    time_column: str,
    measure: str,
    gap_minutes: int = 30,
) -> Table:
    """Maintain a table of sessions per key, including sessions that are still open.

    A late event can reopen any session, so a state store would have to retain all of them. The
    table serves as the state instead. It is partitioned by session end date, so each micro-batch
    prunes the partitions that are too old for its events to affect.
    """
    table = Table(folder, [key, SESSION_START])

    def merge_sessions(batch: DataFrame, position: Position) -> None:
        if position.reached_by(table):
            return
        with shared_folder(folder.spark).draft() as scratch:
            fragments = session_fragments(batch, key, time_column, measure, gap_minutes)
            existing = None
            if table.exists():
                cutoff = F.min(SESSION_START) - F.make_dt_interval(
                    mins=F.lit(gap_minutes)
                )
                fragments, metrics = materialize_measured(
                    fragments, scratch, day=_to_date_string(cutoff)
                )
                existing = table.read(
                    only=lambda day: bool(metrics["day"]) and day >= metrics["day"]
                )
            partition_columns = {
                PLACE: _to_date_string(F.col(SESSION_END)),
                OLD_PLACE: _to_date_string(F.col(STORED_END)),
            }
            changes = session_changes(
                existing, fragments, key, gap_minutes
            ).withColumns(partition_columns)
            table.apply(
                changes.drop(STORED_END).hint("rebalance", PLACE), position=position
            )

    drain(events, get_checkpoint_folder(table), merge_sessions)
    return table


def _to_date_string(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("string")
