"""Enforce foreign keys by quarantining the rows that violate them and accepting the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silthouse.operators.quality import ForeignKey, flag_foreign_key_violations
from silthouse.sources.catalog import register_folder
from silthouse.sources.folders import Folder
from silthouse.sources.snapshots import write_version


def quarantine_orphans(
    df: DataFrame,
    keys: Sequence[ForeignKey],
    folder: Folder,
    valid_table: str,
    quarantine_table: str,
) -> None:
    """Write valid rows to ``valid_table`` and orphans, with their reasons, to ``quarantine_table``.

    Both catalog tables are partitions of a single write, so each row ends up in exactly one.
    """
    flagged_df = flag_foreign_key_violations(df, keys)
    classified_df = flagged_df.withColumn("sound", F.col("broken_columns").isNull())
    version_dir = write_version(classified_df, folder, ["sound"])
    register_folder(valid_table, (version_dir / "sound=true").create(), df.schema)
    register_folder(
        quarantine_table, (version_dir / "sound=false").create(), flagged_df.schema
    )
