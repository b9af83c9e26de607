"""Incrementally maintain totals from loads that may correct or duplicate earlier rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silthouse.operators.latest import latest_per_key
from silthouse.operators.merge import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    classify_changes,
    join_on_keys,
)
from silthouse.operators.sessions import EVENTS, TOTAL
from silthouse.sources.folders import Folder
from silthouse.sources.tables import Table
from silthouse.streaming.loads import Load, process_pending_loads

_REPLACED = "replaced"


def maintain_corrected_totals(
    bronze: Folder, folder: Folder, keys: Sequence[str], group_column: str, measure: str
) -> Table:
    """Maintain the row count and sum of ``measure`` per group, using each key's last-loaded row.

    A state table holds each key's current and previous contribution. Each load's changes are
    aggregated into net deltas per group, so only changed totals are written. Both tables record
    their stream position, so a replayed load is counted once even if the job stopped between the
    two writes.
    """
    contributions = Table(folder / "contributions", keys)
    totals = Table(folder / "totals", [group_column])

    def process_load(load: Load) -> None:
        if not load.position.reached_by(contributions):
            rows = load.rows.select(*keys, group_column, measure)
            existing = contributions.read_for(rows)
            deduplicated = latest_per_key(rows, keys)
            changes = classify_changes(existing, deduplicated, keys, previous=_REPLACED)
            contributions.apply(changes, position=load.position)
        head = contributions.head()
        last_applied = totals.head().notes.get("counted_increment", 0)
        deltas = _compute_net_deltas(
            contributions.read_changes(last_applied, head), group_column, measure
        )
        changes = _apply_deltas(totals.read_for(deltas), deltas, group_column)
        totals.apply(changes, position=load.position, counted_increment=head.number)

    process_pending_loads({"rows": bronze}, totals, process_load)
    return totals


def _compute_net_deltas(
    changes: DataFrame, group_column: str, measure: str
) -> DataFrame:
    """Compute net deltas per group by adding new contributions and retracting replaced ones."""
    addition = F.struct(group_column, measure, F.lit(1).alias("sign"))
    retraction = F.col(_REPLACED).withField("sign", F.lit(-1))
    return (
        changes.select(F.inline(F.array(addition, retraction)))
        .filter("sign IS NOT NULL")
        .groupBy(group_column)
        .agg(
            F.sum("sign").alias(EVENTS),
            F.sum(F.col("sign").cast("long") * F.zeroifnull(measure)).alias(TOTAL),
        )
        .filter((F.col(EVENTS) != 0) | (F.col(TOTAL) != 0))
    )


def _apply_deltas(
    existing: DataFrame | None, deltas: DataFrame, group_column: str
) -> DataFrame:
    joined = join_on_keys(
        deltas.limit(0) if existing is None else existing,
        deltas,
        [group_column],
        "right",
    )
    events, total = (
        F.zeroifnull(f"old.{name}") + F.col(f"new.{name}") for name in (EVENTS, TOTAL)
    )
    change = (
        F.when(F.isnull(f"old.{EVENTS}"), INSERT)
        .when(events == 0, DELETE)
        .otherwise(UPDATE)
    )
    return joined.select(
        f"new.{group_column}",
        events.alias(EVENTS),
        total.alias(TOTAL),
        change.alias(CHANGE),
    )
