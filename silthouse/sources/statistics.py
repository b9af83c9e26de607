"""Column statistics, stored in the catalog for Spark's optimizer."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from silthouse.functions.comparison import quote_identifier
from silthouse.session import run_concurrently, session_with

# Spark's default 5% error is too high for reporting; this setting costs 2 kB of state per column.
DISTINCT_COUNT_ERROR = 0.025


def analyze_tables(spark: SparkSession, table_names: Iterable[str]) -> None:
    """Compute and store statistics for all columns, in one scan per ``database.table``."""
    stats_session = session_with(
        spark, {"spark.sql.statistics.ndv.maxError": str(DISTINCT_COUNT_ERROR)}
    )

    def analyze_table(name: str) -> None:
        stats_session.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
        spark.catalog.refreshTable(name)

    run_concurrently(spark, analyze_table, table_names)


def read_catalog_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Return one row of catalog statistics per column: counts, min/max and max string length."""
    table_stats_df = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(
        "col_name = 'Statistics'"
    )
    row_count = int(
        table_stats_df.select(F.regexp_extract("data_type", r"(\d+) rows", 1)).first()[
            0
        ]
    )
    column_info_dfs = [
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {name} {quote_identifier(field.name)}"
        ).select(
            F.lit(field.name).alias("column_name"),
            F.lit(isinstance(field.dataType, StringType)).alias("is_text"),
            "info_name",
            F.nullif("info_value", F.lit("NULL")).alias("info_value"),
        )
        for field in spark.table(name).schema
    ]
    column_stats_df = (
        reduce(DataFrame.union, column_info_dfs)
        .groupBy("column_name", "is_text")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("info_name", "info_value"))
            ).alias("info")
        )
    )
    null_count = F.col("info.num_nulls").cast("long")
    has_text = F.col("is_text") & (null_count < row_count)
    return column_stats_df.select(
        "column_name",
        F.lit(row_count).cast("long").alias("row_count"),
        null_count.alias("null_count"),
        F.col("info.distinct_count").cast("long").alias("distinct_count"),
        F.col("info.min").alias("min_value"),
        F.col("info.max").alias("max_value"),
        F.when(has_text, F.col("info.max_col_len").cast("long")).alias("max_length"),
    )
