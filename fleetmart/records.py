"""Domain constants, column expressions and source record filters shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.errors import SchemaError
from fleetmart.functions.logic import is_true, all_not_null
from fleetmart.functions.times import add_seconds, timestamp_ntz_lit
from fleetmart.operators.dedup import first_per_id
from fleetmart.schemas import OPERATIONAL_TABLES

Tables = Mapping[str, DataFrame]

# Maintenance event kinds, grouped into scheduled and unscheduled.
SCHEDULED_KINDS = ("Maintenance", "Revision")
UNSCHEDULED_KINDS = ("Delay", "AircraftOnGround", "Safety")

# Maps logbook reporter classes (pilots and maintenance staff) to warehouse role codes.
REPORTER_ROLES = {"PIREP": "P", "MAREP": "M"}

# Default cutoff date of the previous run, used by incremental jobs.
DEFAULT_CUTOFF = "2024-02-01"


def is_cancelled() -> Column:
    """Check whether a flight was cancelled, treating a null flag as false."""
    return is_true(F.col("cancelled"))


def is_delayed() -> Column:
    """Check whether a flight has a delay code, regardless of its actual departure time."""
    return all_not_null("delaycode")


def event_end() -> Column:
    """Return a maintenance event's end time, or null if its start time or duration is null."""
    return add_seconds("starttime", "duration")


def is_downtime() -> Column:
    """Check whether a maintenance event has an aircraft, a start time and a positive duration."""
    return all_not_null("aircraftregistration", "starttime") & (F.col("duration") > 0)


def get_flown_flights(flights_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first record per flight ID, then filter to flights flown by a non-null aircraft.

    Returns `flightid`, `aircraftid`, the actual departure and arrival times, and `extra_columns`.
    """
    time_columns = ("actualdeparture", "actualarrival")
    deduplicated_df = first_per_id(
        flights_df,
        "flightid",
        "aircraftregistration",
        "cancelled",
        *time_columns,
        *extra_columns,
    )
    is_flown = ~is_cancelled() & (F.col("actualarrival") > F.col("actualdeparture"))
    return deduplicated_df.filter(
        all_not_null("aircraftregistration") & is_flown
    ).select(
        "flightid",
        F.col("aircraftregistration").alias("aircraftid"),
        *time_columns,
        *extra_columns,
    )


def get_downtime_events(events_df: DataFrame) -> DataFrame:
    """Keep the first record per maintenance ID, then filter to events that caused downtime."""
    columns = ("aircraftregistration", "kind", "starttime", "duration")
    return (
        first_per_id(events_df, "maintenanceid", *columns)
        .filter(is_downtime())
        .select(
            "maintenanceid",
            F.col("aircraftregistration").alias("aircraftid"),
            "kind",
            "starttime",
            event_end().alias("endtime"),
        )
    )


def filter_by_recorded_at(
    df: DataFrame, since: str | None = None, before: str | None = None
) -> DataFrame:
    """Filter to rows with `recordedat` in `[since, before)`. Both bounds are optional."""
    if since is not None:
        df = df.filter(F.col("recordedat") >= timestamp_ntz_lit(since))
    if before is not None:
        df = df.filter(F.col("recordedat") < timestamp_ntz_lit(before))
    return df


def filter_tables_by_recorded_at(
    tables: Tables, since: str | None = None, before: str | None = None
) -> Tables:
    """Filter operational tables by `recordedat`. Lookups lack that column and are not filtered."""
    operational_tables = {
        name: df for name, df in tables.items() if name in OPERATIONAL_TABLES
    }
    for name, df in operational_tables.items():
        if (since or before) and "recordedat" not in df.columns:
            raise SchemaError(f"Table {name} lacks the columns: recordedat")
    return {
        **tables,
        **{
            name: filter_by_recorded_at(df, since, before)
            for name, df in operational_tables.items()
        },
    }
