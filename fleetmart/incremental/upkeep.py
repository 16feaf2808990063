"""Daily appends and monthly compaction for tables with one batch per `recordedat` date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.times import day_of
from fleetmart.sources.batch_tables import BATCH, BatchTable


def append_days(table: BatchTable, df: DataFrame) -> None:
    """Append complete days, using each date's ordinal as its batch ID. Skip days already stored."""
    day_ordinal = F.unix_date(day_of("recordedat")) + date(1970, 1, 1).toordinal()
    table.append_numbered(df.withColumn(BATCH, day_ordinal))


def compact_months(table: BatchTable) -> None:
    """Compact daily batches by month, except for the latest month, which may still grow."""

    def get_month_start(day: int) -> int:
        return date.fromordinal(day).replace(day=1).toordinal()

    latest_day = table.last_batch()
    table.compact(
        lambda day: day if day >= get_month_start(latest_day) else get_month_start(day)
    )


def summarize_partitions(table: BatchTable) -> DataFrame:
    """Return the date range and the batch, row and distinct record counts of each partition."""
    partition_dir = F.regexp_replace(F.input_file_name(), "/[^/]*$", "")
    daily_counts_df = (
        table.read_numbered()
        .withColumn("folder", partition_dir)
        .groupBy("folder", day_of("recordedat").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("src_seq").alias("records"),
        )
    )
    partition_stats_df = daily_counts_df.groupBy("folder").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("source_batches"),
        F.sum("row_count").alias("row_count"),
        F.sum("records").alias("records"),
    )
    return partition_stats_df.drop("folder")
