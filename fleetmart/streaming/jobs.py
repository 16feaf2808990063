"""Streaming jobs that update a sink table from the files available in `data_dir`.

Tables and checkpoints are stored under `work_dir`, which defaults to a scratch directory. With a
persistent `work_dir`, each call processes only new files. Each job returns its sink table.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.quality.rules import FAILED_RULE
from fleetmart.schemas import (
    METADATA_COLUMNS,
    FLIGHTS,
    INTERRUPTIONS,
    LOGBOOK,
    MAINTENANCE,
)
from fleetmart.sources.scratch import resolve_work_dir
from fleetmart.streaming import checks, totals
from fleetmart.streaming.feed import read_stream


def stream_daily_utilization(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily utilization from flights and maintenance events."""
    flights_df, maintenance_df = (
        read_stream(spark, data_dir, name) for name in (FLIGHTS, MAINTENANCE)
    )
    output_dir = f"{resolve_work_dir(spark, work_dir)}/daily_utilization"
    return totals.daily_utilization(flights_df, maintenance_df, output_dir).catch_up()


def stream_logbook_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the monthly logbook fact table from a stream that may contain duplicate reports."""
    output_dir = f"{resolve_work_dir(spark, work_dir)}/logbook_counts"
    return totals.logbook_counts(
        _read_sequenced_stream(spark, data_dir, LOGBOOK), output_dir
    ).catch_up()


def stream_unique_flights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate flights by ID, keeping the lowest `src_seq` regardless of arrival order."""
    output_dir = f"{resolve_work_dir(spark, work_dir)}/unique_flights"
    return totals.unique_flights(
        _read_sequenced_stream(spark, data_dir, FLIGHTS), output_dir
    ).catch_up()


def stream_aircraft_position(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the latest landing airport and time for each aircraft."""
    output_dir = f"{resolve_work_dir(spark, work_dir)}/aircraft_positions"
    return totals.aircraft_positions(
        _read_sequenced_stream(spark, data_dir, FLIGHTS), output_dir
    ).catch_up()


def stream_airport_delay_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor disruptions per airport over three-hour sliding windows."""
    output_dir = f"{resolve_work_dir(spark, work_dir)}/airport_disruption"
    return totals.airport_disruption(
        _read_sequenced_stream(spark, data_dir, FLIGHTS), output_dir
    ).catch_up()


def stream_flight_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route incoming flights to the clean or quarantine table and return the quarantined rows."""
    output_dir = f"{resolve_work_dir(spark, work_dir)}/checked_flights"
    quarantine_df = checks.flight_quarantine_feed(
        _read_sequenced_stream(spark, data_dir, FLIGHTS), output_dir
    ).catch_up()
    return quarantine_df.select("src_seq", "flightid", FAILED_RULE)


def stream_interruption_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag interruptions with no matching delayed flight recorded within 48 hours."""
    sources = (
        read_stream(spark, data_dir, name, needs=METADATA_COLUMNS)
        for name in (INTERRUPTIONS, FLIGHTS)
    )
    output_dir = f"{resolve_work_dir(spark, work_dir)}/interruption_matches"
    return checks.interruption_matches(*sources, output_dir).catch_up()


def _read_sequenced_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, data_dir, table, needs=["src_seq"])
