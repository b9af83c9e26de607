"""Bronze-to-silver loads of the archived extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from silthouse import music
from silthouse.config import TableSpec
from silthouse.operators.quality import union_with_labels
from silthouse.plans.silver import load_log


def silver_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze-to-silver job for all five tables and return per-load metrics."""
    warehouse = music.new_warehouse(
        spark, music.TABLES, archives_in=data_dir, in_catalog=True
    )
    warehouse.refresh(with_gold=False)
    return union_with_labels(
        {music.ARCHIVES[t]: load_log(warehouse.silver(t)) for t in warehouse.tables}
    )


def silver_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current users after all loads, with uppercased names and a row hash."""
    return load_and_read_silver(spark, data_dir, music.USERS)


def silver_artist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current artists after all loads, with uppercased names and a row hash."""
    return load_and_read_silver(spark, data_dir, music.ARTISTS)


def silver_track_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tracks after all loads, with a duration bucket and a row hash.

    Hyphens in track names are replaced with spaces.
    """
    return load_and_read_silver(spark, data_dir, music.TRACKS)


def silver_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return all ingested calendar rows, with a row hash and no deduplication."""
    return load_and_read_silver(spark, data_dir, music.DATES)


def silver_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current plays, each enriched with its track's artist as of load time."""
    return load_and_read_silver(spark, data_dir, music.PLAYS, dimensions=[music.TRACKS])


def load_and_read_silver(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    dimensions: Sequence[TableSpec] = (),
) -> DataFrame:
    """Incrementally load one table's archive into a new silver table and return its rows."""
    warehouse = music.new_warehouse(spark, [*dimensions, spec], archives_in=data_dir)
    warehouse.refresh(with_gold=False)
    return warehouse.silver(spec.name).read()
