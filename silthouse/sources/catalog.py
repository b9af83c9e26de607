"""Catalog registration for Parquet folders. All tables are external, never managed."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from silthouse.functions.comparison import quote_identifier
from silthouse.session import new_scratch_folder
from silthouse.sources.folders import Folder


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(name: str, folder: Folder) -> None:
    """Create a database located at ``folder`` if it does not already exist."""
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(folder.uri)}"
    )


def new_scratch_namespace(spark: SparkSession, label: str) -> Folder:
    """Create a scratch folder under the shared folder, and a database of the same name in it."""
    folder = new_scratch_folder(spark, label)
    create_namespace(folder.name, folder)
    return folder


def table_folder(spark: SparkSession, name: str) -> Folder:
    """Return the table's default folder under its database location."""
    database, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return Folder(spark, location) / table.lower()


def register_folder(
    name: str, folder: Folder, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Register a folder as the external table ``name``, creating or updating the catalog entry.

    Relocating an unpartitioned table and adding partitions each appear to readers as a single
    operation. The table is dropped and recreated only if its schema changes, or if it is
    partitioned and its location changes.
    """
    spark = folder.spark
    location = sql_string_literal(folder.uri)
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    if spark.catalog.tableExists(name):
        details = table_details(spark, name)
        if details["Type"] != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so it will not be replaced"
            )
        location_changed = details["Location"].replace("///", "/") != folder.uri
        if sorted(spark.table(name).dtypes) != sorted(columns) or (
            location_changed and partition_by
        ):
            spark.sql(f"DROP TABLE {name}")
        elif location_changed:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    columns_ddl = ", ".join(
        f"{quote_identifier(column)} {data_type}" for column, data_type in columns
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause} "
        f"LOCATION {location}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Type`` and ``Location``."""
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
