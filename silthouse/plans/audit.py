"""Audit warehouse tables from their data files, independently of the metrics reported by loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silthouse.operators.history import (
    END,
    IS_CURRENT,
    START,
    current_versions,
    find_period_violations,
)
from silthouse.operators.merge import UNCHANGED, compare_snapshots
from silthouse.operators.quality import union_with_labels
from silthouse.plans.warehouse import Warehouse
from silthouse.sources.bronze import has_files, read_bronze

LAYERS = ("source", "bronze", "silver", "gold", "current")


def layer_counts(warehouse: Warehouse, name: str, source: DataFrame) -> DataFrame:
    """Return a table's per-layer row counts as one row. Gold counts are null if history is off."""
    bronze = warehouse.bronze(name)
    silver = warehouse.silver(name)
    gold = warehouse.gold(name)
    layer_dfs = {"source": source}
    if has_files(bronze):
        layer_dfs["bronze"] = read_bronze(bronze)
    if silver.exists():
        layer_dfs["silver"] = silver.read()
    if gold.exists():
        layer_dfs |= {"gold": gold.read(), "current": gold.current()}
    counts = {layer: F.count_if(F.col("layer") == layer) for layer in LAYERS}
    if not warehouse.tables[name].history:
        counts["gold"] = counts["current"] = F.lit(None).cast("long")
    labels = union_with_labels(
        {layer: df.select() for layer, df in layer_dfs.items()}, "layer"
    )
    return labels.agg(
        *[count.alias(f"{layer}_rows") for layer, count in counts.items()]
    )


def audit_history(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``violations`` for each gold table and rule, or 0 if the rule passes."""
    reports = {
        name: _count_violations(_find_violations(warehouse, name))
        for name in warehouse.tables
        if warehouse.gold(name).exists()
    }
    if not reports:
        raise FileNotFoundError(f"no gold table to audit below {warehouse.root.path}")
    return union_with_labels(reports)


def _find_violations(warehouse: Warehouse, name: str) -> dict[str, DataFrame]:
    spec = warehouse.tables[name]
    gold = warehouse.gold(name)
    versions = gold.read()
    silver = warehouse.silver(name)
    silver_df = silver.read()
    if (
        tracked_cols := spec.versioning.compared(silver_df.columns, spec.keys)
    ) is not None:
        silver_df = silver_df.select(*spec.keys, *tracked_cols)
    diff = compare_snapshots(current_versions(versions), silver_df, spec.keys)
    period_violations = find_period_violations(versions, spec.keys, START, END)
    if silver.head().notes.get("has_retired_keys"):
        period_violations = period_violations.filter("fault != 'gap'")
    return {
        "current versions equal silver": diff.filter(F.col("change_type") != UNCHANGED),
        "versions meet end to start": period_violations,
        "only open versions are current": versions.filter(
            F.col(IS_CURRENT) != F.isnull(END)
        ),
        "surrogate keys are unique": versions.groupBy(*gold.keys)
        .count()
        .filter("count > 1"),
    }


def _count_violations(violations: Mapping[str, DataFrame]) -> DataFrame:
    count = F.count("*").alias("violations")
    return union_with_labels(
        {rule: df.agg(count) for rule, df in violations.items()}, "rule"
    )
