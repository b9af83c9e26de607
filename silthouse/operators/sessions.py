"""Sessionization and state transition counts over per-key event sequences.

Events are first bucketed into short time ranges. Only one row per bucket is then sorted within its
key, so a hot key never overloads a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silthouse.functions.times import time_slot
from silthouse.operators.merge import CHANGE, DELETE, INSERT, UPDATE
from silthouse.operators.skew import with_range_bucket

SESSION_START = "session_start"
SESSION_END = "session_end"
STORED_END = "stored_end"
EVENTS, TOTAL = "events", "total"


def session_fragments(
    events: DataFrame, key: str, time_col: str, measure_col: str, gap_minutes: int
) -> DataFrame:
    """Aggregate events by key and time bucket. A bucket is one gap wide, so it fits one session."""
    return (
        events.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, time_slot(time_col, gap_minutes).alias("_slot"))
        .agg(
            F.min(time_col).alias(SESSION_START),
            F.max(time_col).alias(SESSION_END),
            F.count("*").alias(EVENTS),
            F.sum(measure_col).alias(TOTAL),
        )
        .drop("_slot")
    )


def session_changes(
    existing: DataFrame | None, fragments: DataFrame, key: str, gap_minutes: int
) -> DataFrame:
    """Return the change set that merges fragments into a table keyed by ``key`` and session start.

    Intervals at most ``gap_minutes`` apart form one session. A late-arriving fragment can therefore
    extend an existing session at either end, or merge two, in which case the later one is deleted.
    ``stored_end`` is the previous end time of an updated or deleted session.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    intervals = fragments.withColumn("_stored", F.lit(False))
    if existing is not None:
        time_bounds = fragments.groupBy(F.col(key).alias("_key")).agg(
            (F.min(SESSION_START) - gap).alias("_from"),
            (F.max(SESSION_END) + gap).alias("_to"),
        )
        overlaps = F.expr(
            f"{key} = _key AND {SESSION_END} >= _from AND {SESSION_START} <= _to"
        )
        affected_sessions = existing.join(time_bounds, overlaps, "left_semi")
        intervals = intervals.unionByName(
            affected_sessions.withColumn("_stored", F.lit(True))
        )
    key_window = Window.partitionBy(key).orderBy(SESSION_START, F.desc("_stored"))
    prev_max_end = F.max(SESSION_END).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col(SESSION_START) > prev_max_end + gap, F.lit(True)
    )
    session_id = F.count_if("_opens").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    session_window = Window.partitionBy(key, "_session")
    change_type = (
        F.when(F.col("_opens") & ~F.col("_stored"), INSERT)
        .when(F.col("_opens") & (F.count("*").over(session_window) > 1), UPDATE)
        .when(~F.col("_opens") & F.col("_stored"), DELETE)
    )
    return (
        intervals.withColumn("_opens", is_session_start)
        .withColumn("_session", session_id)
        .select(
            key,
            SESSION_START,
            F.max(SESSION_END).over(session_window).alias(SESSION_END),
            F.sum(EVENTS).over(session_window).alias(EVENTS),
            F.sum(TOTAL).over(session_window).alias(TOTAL),
            F.when(F.col("_stored"), F.col(SESSION_END)).alias(STORED_END),
            change_type.alias(CHANGE),
        )
        .filter(F.col(CHANGE).isNotNull())
    )


def count_transitions(
    events: DataFrame,
    key: str,
    order_cols: Sequence[str],
    state_col: str,
    unjoined: DataFrame | None = None,
) -> DataFrame:
    """Count state changes between each key's consecutive events, summed over all keys.

    Returns ``src``, ``dst`` and ``weight``. Events with a null in any column used are dropped.
    ``unjoined`` is the events before any join, where range boundaries are cheaper to estimate.
    """
    bucket_window = Window.partitionBy(key, "_block").orderBy(*order_cols)
    valid_events = events.dropna(subset=[key, *order_cols, state_col])
    transitions = with_range_bucket(
        valid_events, order_cols, "_block", unjoined=unjoined
    ).select(
        key,
        "_block",
        F.first(state_col)
        .over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("opener"),
        F.col(state_col).alias("src"),
        F.lead(state_col).over(bucket_window).alias("dst"),
    )
    next_bucket_state = F.lead("opener").over(Window.partitionBy(key).orderBy("_block"))
    cross_bucket = transitions.filter("dst IS NULL").select(
        "src", next_bucket_state.alias("dst")
    )
    return (
        transitions.select("src", "dst")
        .union(cross_bucket)
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
