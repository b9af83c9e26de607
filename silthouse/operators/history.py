"""SCD Type 2 history: each version of a key is valid over the half-open interval [start, end)."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silthouse.functions.comparison import to_comparable_sql
from silthouse.functions.times import timestamp_literal
from silthouse.operators.latest import latest_per_key
from silthouse.operators.merge import join_on_keys

IS_CURRENT = "is_current"
START = "active_start_date_time"
END = "active_end_date_time"
VALIDITY_COLUMNS = (IS_CURRENT, START, END)

PREVIOUS, CHANGED = "_previous", "_changed"


def with_previous(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Compare each row with its key's previous row. Requires one row per key and timestamp.

    Adds ``_previous``, a struct of the previous row's tracked columns, and ``_changed``, which is
    true for a key's first row and for any row whose tracked columns differ from the previous row's.
    """
    values = F.struct(
        *[
            F.expr(to_comparable_sql(change_log.schema[name])).alias(name)
            for name in tracked_cols
        ]
    )
    lagged = change_log.withColumn(
        PREVIOUS, F.lag(values).over(Window.partitionBy(*keys).orderBy(time_col))
    )
    return lagged.withColumn(CHANGED, ~values.eqNullSafe(F.col(PREVIOUS)))


def get_tracked_changes(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return updates to the tracked columns of existing keys, with old values in ``_previous``."""
    deduplicated = latest_per_key(
        change_log.select(*keys, time_col, *tracked_cols), [*keys, time_col]
    )
    lagged = with_previous(deduplicated, keys, time_col, tracked_cols)
    return lagged.filter(F.col(CHANGED) & F.isnotnull(PREVIOUS)).drop(CHANGED)


def drop_out_of_order(
    change_log: DataFrame, keys: Sequence[str], time_col: str, sequence_col: str
) -> DataFrame:
    """Drop rows whose ``sequence_col`` is below the key's running maximum. Nulls sort lowest."""
    running_max = F.max(sequence_col).over(Window.partitionBy(*keys).orderBy(time_col))
    return (
        change_log.withColumn(PREVIOUS, running_max)
        .filter(F.equal_null(sequence_col, PREVIOUS))
        .drop(PREVIOUS)
    )


def build_history(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Build SCD Type 2 history from a full change log in one pass.

    Rows are deduplicated by key and timestamp, keeping the highest by ``order_by``. Duplicates are
    dropped before the shuffle, so they cannot accumulate in a single task.
    """
    return build_versions(
        latest_per_key(change_log, [*keys, time_col], order_by),
        keys,
        time_col,
        tracked_cols,
    )


def build_versions(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Build SCD Type 2 history from a change log with one row per key and timestamp.

    A row starts a new version at ``time_col`` if it is the first for its key or differs from the
    previous row in a tracked column. By default all other columns are tracked.
    """
    if tracked_cols is None:
        tracked_cols = [
            name for name in change_log.columns if name not in (*keys, time_col)
        ]
    changes = with_previous(change_log, keys, time_col, tracked_cols).filter(CHANGED)
    return with_validity_periods(changes.drop(PREVIOUS, CHANGED), keys, time_col).drop(
        time_col
    )


def with_validity_periods(
    changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add validity periods that run from ``time_col`` to the start of the key's next version."""
    end = F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    periods = open_versions(changes, F.col(time_col)).withColumn(END, end)
    return periods.withColumn(IS_CURRENT, F.isnull(END))


def with_placeholder_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a placeholder with null attributes and a null start before each key's first version."""
    placeholders = history.groupBy(*keys).agg(F.min(START).alias(END))
    return history.unionByName(placeholders, allowMissingColumns=True)


def open_versions(df: DataFrame, start: Column) -> DataFrame:
    """Mark each row as a current version, valid from ``start``."""
    return df.withColumns(
        {IS_CURRENT: F.lit(True), START: start, END: timestamp_literal(None)}
    )


def clamp_version_starts(
    new_versions: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Clamp each new version to start no earlier than its key's current version."""
    current_starts = current_versions(history).select(
        *keys, F.col(START).alias("_floor")
    )
    joined = join_on_keys(current_starts, new_versions, keys, "right").select(
        "new.*", "_floor"
    )
    return joined.withColumn(START, F.greatest(START, "_floor")).drop("_floor")


def expire_superseded(
    history: DataFrame, new_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the superseded current versions, each expired at the start of its successor."""
    successors = new_versions.select(*keys, START)
    joined = join_on_keys(current_versions(history), successors, keys, "inner")
    return _close_versions(
        joined.select("old.*", F.col(f"new.{START}").alias("_next_start"))
    )


def expire_stale(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the open versions that have a successor, each expired at that successor's start."""
    next_start = F.lead(START).over(Window.partitionBy(*keys).orderBy(START))
    superseded = history.withColumn("_next_start", next_start).filter(
        "_next_start IS NOT NULL"
    )
    return _close_versions(current_versions(superseded))


def _close_versions(versions: DataFrame) -> DataFrame:
    closed = versions.withColumns(
        {IS_CURRENT: F.lit(False), END: F.greatest(START, "_next_start")}
    )
    return closed.drop("_next_start")


def current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(F.col(IS_CURRENT))


def valid_at(as_of: Column) -> Column:
    """Return a predicate matching the version of each key that is valid at ``as_of``."""
    return (F.col(START) <= as_of) & (F.col(END).isNull() | (as_of < F.col(END)))


def versions_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the table."""
    return history.filter(valid_at(timestamp_literal(as_of)))


def versions_on_date(history: DataFrame, day: date) -> DataFrame:
    """Return the versions overlapping a date, both old and new for keys that changed that day."""
    has_started = F.col(START).cast("date") <= F.lit(day)
    return history.filter(
        has_started & (F.col(END).isNull() | (F.col(END).cast("date") >= F.lit(day)))
    )


def versions_for_key(history: DataFrame, key: Mapping[str, Any]) -> DataFrame:
    """Return all versions of one key, oldest first."""
    for name, value in key.items():
        history = history.filter(F.col(name).eqNullSafe(value))
    return history.orderBy(START)


def key_metrics(
    history: DataFrame, keys: Sequence[str], today: date, *extra_aggs: Column
) -> DataFrame:
    """Compute version count, open version count, total age in days and ``extra_aggs`` per key."""
    age = F.datediff(
        F.coalesce(F.col(END).cast("date"), F.lit(today)), F.col(START).cast("date")
    )
    return history.groupBy(*keys).agg(
        F.count("*").alias("versions"),
        F.count_if(IS_CURRENT).alias("open"),
        F.sum(age).alias("days"),
        *extra_aggs,
    )


def version_metrics(history: DataFrame, keys: Sequence[str], today: date) -> DataFrame:
    """Return one row with version, key, current and expired counts and mean version age in days."""
    per_key = key_metrics(history, keys, today)
    total_count, open_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("versions", "open")
    )
    return per_key.agg(
        total_count.alias("total_versions"),
        F.count("*").alias("unique_keys"),
        open_count.alias("current_versions"),
        (total_count - open_count).alias("historical_versions"),
        F.try_divide(F.sum("days"), total_count).alias("avg_version_days"),
    )


def find_restatements(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the key and start of each version ``restated`` as ``added`` or ``end_changed``."""
    join_keys = [*keys, START]
    joined = join_on_keys(before, after.select(*join_keys, END), join_keys, "right")
    has_new_end = ~F.equal_null(f"old.{END}", f"new.{END}")
    change_type = F.when(F.isnull(f"old.{START}"), "added").when(
        has_new_end, "end_changed"
    )
    return (
        joined.select("new.*", change_type.alias("restated"))
        .filter("restated IS NOT NULL")
        .drop(END)
    )


def column_changes(
    change_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one audit row per key, time and changed column, with old and new values as strings."""
    entries = [
        F.when(
            ~F.col(name).eqNullSafe(F.col(PREVIOUS)[name]),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(PREVIOUS)[name].cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            ),
        )
        for name in tracked_cols
    ]
    return (
        get_tracked_changes(change_log, keys, time_col, tracked_cols)
        .select(*keys, F.col(time_col).alias("changed_at"), F.inline(F.array(*entries)))
        .filter("column_name IS NOT NULL")
    )


def find_period_violations(
    periods: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one row per period and violation: ``inverted``, ``unclosed``, ``overlap`` or ``gap``.

    Periods with the same key and start are ordered shortest first. Valid history returns no rows.
    """
    end = F.col(end_col)
    next_start = F.col("next_start")
    window = Window.partitionBy(*keys).orderBy(start_col, end.asc_nulls_last())
    range_violation = F.when(end < F.col(start_col), "inverted")
    continuity_violation = (
        F.when(end.isNull() & next_start.isNotNull(), "unclosed")
        .when(end > next_start, "overlap")
        .when(end < next_start, "gap")
    )
    return (
        periods.withColumn("next_start", F.lead(start_col).over(window))
        .withColumn("fault", F.explode(F.array(range_violation, continuity_violation)))
        .filter("fault IS NOT NULL")
        .select(*keys, start_col, "fault", end_col, "next_start")
    )


def daily_active_counts(
    history: DataFrame, group_col: str, calendar: DataFrame, date_col: str
) -> DataFrame:
    """Count the versions active at the end of each calendar day, per group.

    To avoid a range join with the calendar, each version emits +1 on its start date and -1 on its
    end date. These deltas are summed per date, and only the running totals are exploded into days.
    """
    dates = calendar.select(date_col).filter(F.col(date_col).isNotNull()).distinct()
    events = [
        F.struct(
            F.col(time_col).cast("date").alias("since"), F.lit(delta).alias("step")
        )
        for time_col, delta in ((START, 1), (END, -1))
    ]
    daily_deltas = (
        history.select(group_col, F.inline(F.array(*events)))
        .filter("since IS NOT NULL")
        .groupBy(group_col, "since")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(group_col).orderBy("since")
    day_before_next = F.date_sub(F.lead("since").over(window), 1)
    running_totals = daily_deltas.select(
        group_col,
        F.sum("step").over(window).alias("headcount"),
        F.greatest("since", calendar.agg(F.min(date_col)).scalar()).alias("first_day"),
        F.least(day_before_next, calendar.agg(F.max(date_col)).scalar()).alias(
            "last_day"
        ),
    )
    return (
        running_totals.filter("headcount > 0 AND first_day <= last_day")
        .select(
            F.explode(F.sequence("first_day", "last_day")).alias(date_col),
            group_col,
            "headcount",
        )
        .join(dates, date_col, "left_semi")
    )
