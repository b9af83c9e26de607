"""Handle schema drift by conforming input to a known schema without losing rows or values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from silthouse.functions.comparison import concat_matching_names, quote_identifier

RESCUED_COLUMNS = "rescued_columns"
RESCUED_DATA = "rescued_data"

_INTEGERS = [ByteType(), ShortType(), IntegerType(), LongType()]
_FLOATS = [FloatType(), DoubleType()]
_MAX_DECIMAL_DIGITS = 38

# Accepted string formats for each target type. Spark's casts alone would also accept a bare year
# as a date, or silently drop a time zone offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_CAST_PATTERNS = {
    IntegralType: r"[+-]?[0-9]+",
    DateType: _DATE,
    TimestampNTZType: f"{_DATE}[ T]{_TIME}",
}


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any schema columns missing from ``df`` as typed nulls."""
    actual_types = _types_by_name(df.schema)
    missing_fields = [
        field for field in schema if field.name.lower() not in actual_types
    ]
    if not missing_fields:
        return df
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def widen_schema(current_schema: StructType, incoming_schema: StructType) -> StructType:
    """Widen the current schema's numeric types to fit the incoming ones and append new columns."""
    current_types = _types_by_name(current_schema)
    incoming_types = _types_by_name(incoming_schema)
    widened_fields = [
        StructField(
            field.name,
            _wider_type(field.dataType, incoming_types.get(field.name.lower())),
        )
        for field in current_schema
    ]
    return StructType(
        [
            *widened_fields,
            *(
                field
                for field in incoming_schema
                if field.name.lower() not in current_types
            ),
        ]
    )


def drifted_fields(df: DataFrame, schema: StructType) -> list[StructField]:
    """Return the schema fields that have a different data type in ``df``."""
    actual_types = {
        name: data_type.simpleString()
        for name, data_type in _types_by_name(df.schema).items()
    }
    common_fields = [field for field in schema if field.name.lower() in actual_types]
    return [
        f
        for f in common_fields
        if actual_types[f.name.lower()] != f.dataType.simpleString()
    ]


def cast_with_rescue(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast drifted columns to the schema's types, rescuing values that fail to cast.

    Failed values become null. ``rescued_columns`` lists the columns that failed, and
    ``rescued_data`` is a JSON object of their original values. Both are null for a valid row.
    """
    cast_columns = {}
    cast_failed = {}
    rescued_values = []
    for field in drifted_fields(df, schema):
        value = F.col(quote_identifier(field.name))
        source_type = _types_by_name(df.schema)[field.name.lower()]
        cast_columns[field.name] = _strict_cast(value, source_type, field.dataType)
        cast_failed[field.name] = value.isNotNull() & cast_columns[field.name].isNull()
        rescued_values.append(F.when(cast_failed[field.name], value).alias(field.name))
    rescued_names = concat_matching_names(cast_failed)
    rescued_json = F.to_json(F.struct(*rescued_values), {"ignoreNullFields": "true"})
    return df.withColumns(
        {
            **cast_columns,
            RESCUED_COLUMNS: rescued_names,
            RESCUED_DATA: F.when(rescued_names.isNotNull(), rescued_json),
        }
    )


def _types_by_name(schema: StructType) -> dict[str, DataType]:
    """Map lowercase column names to data types, since Spark column names are case-insensitive."""
    return {field.name.lower(): field.dataType for field in schema}


def _wider_type(current_type: DataType, incoming_type: DataType | None) -> DataType:
    for widening_order in (_INTEGERS, _FLOATS):
        if current_type in widening_order and incoming_type in widening_order:
            return max(current_type, incoming_type, key=widening_order.index)
    if isinstance(current_type, DecimalType) and isinstance(incoming_type, DecimalType):
        scale = max(current_type.scale, incoming_type.scale)
        precision = scale + max(
            t.precision - t.scale for t in (current_type, incoming_type)
        )
        if precision <= _MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    return current_type


def _strict_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if not isinstance(source_type, StringType):
        cast_value = value.try_cast(target_type)
        return F.when(cast_value.try_cast(source_type) == value, cast_value)
    trimmed = F.trim(value)
    for type_class, pattern in _CAST_PATTERNS.items():
        if isinstance(target_type, type_class):
            return F.when(
                trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(target_type)
            )
    return trimmed.try_cast(target_type)
