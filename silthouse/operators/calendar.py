"""Build the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# English weekday names, indexed by Spark's weekday() (Monday = 0).
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def build_date_range(df: DataFrame, date_column: str) -> DataFrame:
    """Return every date from the column's min to its max, or no rows if it has no dates."""
    min_day, max_day = df.agg(
        F.unix_date(F.min(date_column)), F.unix_date(F.max(date_column))
    ).first()
    epoch_days_df = df.sparkSession.range(
        *((0,) if min_day is None else (min_day, max_day + 1))
    )
    return epoch_days_df.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias(date_column)
    )


def build_date_dimension(dates_df: DataFrame, date_column: str) -> DataFrame:
    """Build a dimension row for each date, keyed by the date as a yyyyMMdd integer."""
    date_key = (
        F.year(date_column).cast("long") * 10000
        + F.month(date_column) * 100
        + F.dayofmonth(date_column)
    )
    return dates_df.select(
        date_key.alias("date_key"),
        F.col(date_column).alias("cal_date"),
        F.dayofmonth(date_column).alias("cal_day"),
        F.month(date_column).alias("cal_month"),
        F.year(date_column).alias("cal_year"),
        F.lit(WEEKDAYS)[F.weekday(date_column)].alias("weekday"),
    )
