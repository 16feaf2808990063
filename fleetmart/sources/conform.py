"""Conform source data to the declared column names and types, failing on lossy casts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DayTimeIntervalType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from fleetmart.errors import SchemaError
from fleetmart.functions.times import from_micros, parse_interval_seconds
from fleetmart.schemas import SOURCE_SCHEMAS


def conform_to_schema(
    df: DataFrame,
    table_name: str,
    required: Collection[str] = (),
    exclude: Collection[str] = (),
) -> DataFrame:
    """Select the table's declared columns present in `df` and cast them to the declared types.

    Column matching is case-insensitive. A missing `required` column raises immediately; a value
    that cannot be cast fails the job at execution time, regardless of ANSI mode.
    A duration may be a number of seconds, an interval, or an interval string.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    missing_columns = [name for name in required if name not in source_fields]
    if missing_columns:
        raise SchemaError(
            f"Table {table_name} lacks the columns: {', '.join(missing_columns)}"
        )
    target_fields = [
        f
        for f in SOURCE_SCHEMAS[table_name]
        if f.name in source_fields and f.name not in exclude
    ]
    if df.schema.fields == target_fields:
        return df
    return df.select(
        *(
            _cast_or_raise(source_fields[f.name], f.dataType, table_name).alias(f.name)
            for f in target_fields
        )
    )


def _cast_or_raise(
    source_field: StructField, target_type: DataType, table_name: str
) -> Column:
    value = F.col(source_field.name)
    if source_field.dataType == target_type:
        return value
    if isinstance(source_field.dataType, TimestampType):
        # Convert the timestamp in UTC; a direct cast would use the session time zone.
        return from_micros(F.unix_micros(value)).cast(target_type)
    if isinstance(source_field.dataType, DayTimeIntervalType):
        return F.call_function("div", value, F.expr("INTERVAL 1 SECOND")).cast(
            target_type
        )
    cast_value = value.try_cast(target_type)
    if source_field.name.lower() == "duration" and isinstance(
        source_field.dataType, StringType
    ):
        cast_value = F.coalesce(cast_value, parse_interval_seconds(value))
    is_lossy = value.isNotNull() & cast_value.isNull()
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_type, LongType
    ):
        is_lossy |= cast_value != value
    error_prefix = F.lit(
        f"{table_name}.{source_field.name} holds a value that is no {target_type.simpleString()}: "
    )
    error_expr = F.raise_error(F.concat(error_prefix, value.cast("string")))
    return F.when(is_lossy, error_expr).otherwise(cast_value)
