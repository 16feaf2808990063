"""Source profiling: column statistics, heavy hitters, orphan references and late-arriving rows."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fleetmart.functions.logic import all_not_null
from fleetmart.functions.times import day_of
from fleetmart.operators.rows import inline_rows, union_all
from fleetmart.records import Tables
from fleetmart.schemas import (
    ATTACHMENTS,
    FLIGHTS,
    INTERRUPTIONS,
    LOGBOOK,
    MAINTENANCE,
    WORK_ORDERS,
    WORK_PACKAGES,
)

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    (INTERRUPTIONS, "flightid", FLIGHTS),
    (LOGBOOK, "workorderid", WORK_ORDERS),
    (WORK_ORDERS, "workpackageid", WORK_PACKAGES),
    (ATTACHMENTS, "maintenanceid", MAINTENANCE),
)

# The event time column that assigns a row to a day or month in a fact table.
ACTIVITY_TIME_COLUMNS = {
    FLIGHTS: "scheduleddeparture",
    MAINTENANCE: "starttime",
    LOGBOOK: "reportingdate",
}

# Join and grouping keys, where a placeholder value would cause skew.
KEY_COLUMNS = {
    FLIGHTS: ("flightid", "aircraftregistration", "departureairport"),
    MAINTENANCE: ("maintenanceid", "aircraftregistration"),
    LOGBOOK: ("aircraftregistration", "reporteurid"),
}


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's exact null, distinct and top-value counts and max string length."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def find_orphan_references(tables: Tables) -> DataFrame:
    """Return the non-null foreign key values that have no parent row, with their row counts."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        key_counts = tables[child].filter(all_not_null(column)).groupBy(column).count()
        return key_counts.join(
            tables[parent].select(column).distinct(), column, "left_anti"
        ).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
            F.col("count").alias("row_count"),
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def compute_recording_lags(tables: Tables) -> DataFrame:
    """Count each table's rows by the lag in days between event date and recording date.

    `cumulative_share` is how complete a day's data is after that lag, which determines the lookback
    window a backfill needs.
    """
    lags = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.datediff(day_of("recordedat"), day_of(time_column)).alias("lag_days"),
        )
        for name, time_column in ACTIVITY_TIME_COLUMNS.items()
    )
    table_window = Window.partitionBy("table_name")
    running_total = F.sum("row_count").over(table_window.orderBy("lag_days"))
    return (
        lags.filter(all_not_null("lag_days"))
        .groupBy("table_name", "lag_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "cumulative_share", running_total / F.sum("row_count").over(table_window)
        )
    )


def find_heavy_hitters(
    tables: Tables,
    columns: Mapping[str, Sequence[str]] = KEY_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that make up at least `min_share` of a column's non-null rows, in one pass.

    Each batch emits only the values above `min_share / 4` of the batch, so rare values (nearly all
    values of an id column) are never shuffled. Shares are therefore underestimated by at most
    `min_share / 4`: every value at or above `min_share` is reported, and none below
    `0.75 * min_share`.
    """
    max_error = min_share / 4
    counts = union_all(
        _count_frequent_values_per_batch(tables[table], names, max_error).withColumn(
            "table_name", F.lit(table)
        )
        for table, names in columns.items()
    )
    group_keys = ["table_name", "column_name"]
    totals = counts.groupBy(*group_keys, "key_value").agg(
        F.sum("row_count").alias("estimated_rows")
    )
    # Upper bound on how many values can reach the threshold, plus the row with the column total.
    max_rank = int(1 / (min_share - max_error)) + 2
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("estimated_rows"))
    return (
        totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_rank)
        .withColumn(
            "filled_rows", F.max("estimated_rows").over(Window.partitionBy(*group_keys))
        )
        .filter(all_not_null("key_value"))
        .filter(
            F.col("estimated_rows") >= (min_share - max_error) * F.col("filled_rows")
        )
        .select(*group_keys, "key_value", "filled_rows", "estimated_rows")
    )


def _count_frequent_values_per_batch(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Count values above `min_share` of each batch. A null `key_value` holds the non-null total."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns, strict=True):
                non_null = column.drop_null()
                value_counts = pc.value_counts(non_null)
                frequent = value_counts.filter(
                    pc.greater(value_counts.field("counts"), min_share * len(non_null))
                )
                values = pa.array(
                    [None, *frequent.field("values").to_pylist()], pa.string()
                )
                counts = [len(non_null), *frequent.field("counts").to_pylist()]
                yield pa.record_batch(
                    {
                        "column_name": [name] * len(counts),
                        "key_value": values,
                        "row_count": counts,
                    }
                )

    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    return string_df.mapInArrow(
        count_values, "column_name string, key_value string, row_count long"
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    """Profile all columns in one aggregation by unpivoting to one value column per data type."""
    type_names = sorted(
        {"string", *(field.dataType.simpleString() for field in df.schema)}
    )

    def build_row(field: StructField, value: Column, weight: int) -> dict[str, object]:
        field_type = field.dataType.simpleString()
        values = {
            dtype: (value if dtype == field_type else F.lit(None)).cast(dtype)
            for dtype in type_names
        }
        return {
            "column_name": field.name,
            "filled": value.isNotNull(),
            "weight": weight,
            **values,
        }

    unpivoted_df = df.select(
        inline_rows(build_row(field, F.col(field.name), 1) for field in df.schema)
    )
    # Add a zero-weight row per column so that an empty table's columns still appear in the profile.
    placeholders = inline_rows(build_row(field, F.lit(None), 0) for field in df.schema)
    is_not_null = F.col("filled")
    weight = F.col("weight")
    return (
        unpivoted_df.unionByName(df.sparkSession.range(1).select(placeholders))
        .groupBy("column_name", "filled", *type_names)
        .agg(F.sum("weight").alias("weight"))
        .groupBy(F.lit(table).alias("table_name"), "column_name")
        .agg(
            F.sum(weight).alias("row_count"),
            F.sum(F.when(~is_not_null, weight)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, weight).otherwise(0)).alias("top_count"),
            F.max(F.length("string")).alias("max_length"),
        )
    )
