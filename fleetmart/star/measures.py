"""The measures of both facts at full precision: per source row, per day and per month."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import one_if, all_not_null
from fleetmart.functions.times import (
    day_ceiling,
    day_of,
    micros_to_hours,
    micros_to_minutes,
    micros_between,
    month_key,
    total_micros,
)
from fleetmart.operators.rows import union_all
from fleetmart.records import (
    SCHEDULED_KINDS,
    UNSCHEDULED_KINDS,
    Tables,
    event_end,
    is_cancelled,
    is_delayed,
)
from fleetmart.schemas import FLIGHTS, LOGBOOK, MAINTENANCE
from fleetmart.sources.scratch import materialize
from fleetmart.star.model import REPORTING, UTILIZATION

_ACTIVITY_SUMMARY_TABLE = "daily_activity"


def compute_flight_measures(flights: DataFrame) -> DataFrame:
    """Compute each flight's contribution to the utilization fact, with its aircraft and day."""
    amount_cols = [amount.alias(name) for name, amount in _flight_amounts().items()]
    amounts_df = flights.select(
        "src_seq", *_aircraft_day_keys("scheduleddeparture"), *amount_cols
    )
    measure_names = [
        "flighthours",
        "flightcycles",
        "cancellations",
        "delays",
        "delayedminutes",
    ]
    return amounts_df.select(
        "src_seq", *UTILIZATION.key_names, *map(_measure_column, measure_names)
    )


def derive_maintenance_event_dates(events: DataFrame) -> DataFrame:
    """Derive each maintenance event's calendar keys, end time and scheduled/unscheduled flags."""
    amount_cols = _event_amounts()
    return events.select(
        "src_seq",
        day_of("starttime").alias("timeid"),
        month_key("starttime").alias("monthid"),
        F.year(day_of("starttime")).alias("y"),
        event_end().alias("endtime"),
        day_ceiling(event_end()).alias("end_day"),
        amount_cols["scheduledoutofservice"].alias("scheduled"),
        amount_cols["unscheduledoutofservice"].alias("unscheduled"),
    )


def build_activity(tables: Tables) -> DataFrame:
    """Union the available flights, maintenance and logbook tables, keyed by aircraft and day.

    Rows contain the utilization amounts, the activity's `start` and `end`, and `mentions`, the
    count of flight and logbook references. There is one row per source row, or one per aircraft and
    day after `with_activity_summary`. Null keys are included. Supports streaming DataFrames.

    A flight is attributed entirely to its scheduled departure date, and a maintenance event to its
    start date. Logbook reports have a null day key.
    """
    if _ACTIVITY_SUMMARY_TABLE in tables:
        return tables[_ACTIVITY_SUMMARY_TABLE]
    default_cols = {
        name: F.lit(0) for name in (*_flight_amounts(), *_event_amounts(), "mentions")
    }
    reported_at = F.col("reportingdate").cast("timestamp_ntz")
    cols_by_source = {
        FLIGHTS: {
            **_flight_amounts(),
            "mentions": F.lit(1),
            "timeid": day_of("scheduleddeparture"),
            "start": F.least("scheduleddeparture", "actualdeparture"),
            "end": F.greatest("scheduledarrival", "actualarrival"),
        },
        MAINTENANCE: {
            **_event_amounts(),
            "timeid": day_of("starttime"),
            "start": F.col("starttime"),
            "end": event_end(),
        },
        LOGBOOK: {
            "mentions": F.lit(1),
            "timeid": F.lit(None).cast("date"),
            "start": reported_at,
            "end": reported_at,
        },
    }
    aircraft_id = F.col("aircraftregistration").alias("aircraftid")
    return union_all(
        tables[table].select(
            aircraft_id,
            *(value.alias(n) for n, value in (default_cols | source_cols).items())
        )
        for table, source_cols in cols_by_source.items()
        if table in tables
    )


def with_activity_summary(
    tables: Tables, store: Callable[[DataFrame], DataFrame] = materialize
) -> Tables:
    """Return `tables` plus a materialized summary of `build_activity` per aircraft and day.

    The utilization fact, aircraft ids and calendar can then share a single scan of the sources.
    """
    if _ACTIVITY_SUMMARY_TABLE in tables:
        return tables
    return {
        **tables,
        _ACTIVITY_SUMMARY_TABLE: store(merge_daily_totals(build_activity(tables))),
    }


def compute_daily_totals(tables: Tables) -> DataFrame:
    """Compute exact utilization totals per aircraft and day, including null keys.

    Summing all sources in one aggregation takes one shuffle, fewer than two aggregations and an
    outer join would. Durations stay in microseconds, so `merge_daily_totals` can combine totals
    from separate batches without losing precision.
    """
    amounts_df = build_activity(tables).drop("mentions", "start", "end")
    return (
        amounts_df
        if _ACTIVITY_SUMMARY_TABLE in tables
        else merge_daily_totals(amounts_df)
    )


def merge_daily_totals(totals_df: DataFrame) -> DataFrame:
    """Aggregate `build_activity` or partial `compute_daily_totals` rows by aircraft and day."""

    def aggregate_column(name: str) -> Column:
        sum_func = total_micros if name.endswith("_micros") else F.sum
        return {"start": F.min, "end": F.max}.get(name, sum_func)(name).alias(name)

    value_cols = [
        name for name in totals_df.columns if name not in UTILIZATION.key_names
    ]
    return totals_df.groupBy(*UTILIZATION.key_names).agg(
        *map(aggregate_column, value_cols)
    )


def totals_to_measures(totals_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert daily totals to the utilization fact's columns and units, unrounded and uncapped."""
    return totals_df.select(
        *UTILIZATION.key_names,
        *map(_measure_column, UTILIZATION.measure_names),
        *extra_cols
    )


def compute_daily_measures(
    flights: DataFrame, events: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Compute unrounded measures per aircraft and day, excluding null keys."""
    totals_df = compute_daily_totals({FLIGHTS: flights, MAINTENANCE: events})
    return totals_to_measures(totals_df, *extra_cols).filter(
        all_not_null(*UTILIZATION.key_names)
    )


def found_in() -> Column:
    """Label a `compute_daily_totals` row with its source: flights, maintenance or both."""
    return (
        F.when(F.col("events") == 0, "flights")
        .when(F.col("flightcycles") + F.col("cancellations") == 0, "maintenance")
        .otherwise("both")
        .alias("found_in")
    )


def compute_report_totals(logbook: DataFrame) -> DataFrame:
    """Count logbook rows per aircraft, month and reporter, including null keys."""
    return logbook.groupBy(
        F.col("aircraftregistration").alias("aircraftid"),
        month_key("reportingdate").alias("monthid"),
        F.col("reporteurid").alias("personid"),
    ).agg(F.count("*").alias("counter"))


def count_monthly_reports(logbook: DataFrame) -> DataFrame:
    """Return uncapped report counts per aircraft, month and reporter, excluding null keys."""
    return compute_report_totals(logbook).filter(all_not_null(*REPORTING.key_names))


def _aircraft_day_keys(timestamp_col: str) -> list[Column]:
    return [
        F.col("aircraftregistration").alias("aircraftid"),
        day_of(timestamp_col).alias("timeid"),
    ]


def _flight_amounts() -> dict[str, Column]:
    """Return per-flight amounts. Durations count even if negative or the flight was cancelled."""
    delay_micros = F.when(
        is_delayed(), micros_between("scheduleddeparture", "actualdeparture")
    )
    return {
        "flight_micros": F.coalesce(
            micros_between("actualdeparture", "actualarrival"), F.lit(0)
        ),
        "flightcycles": one_if(~is_cancelled()),
        "cancellations": one_if(is_cancelled()),
        "delays": one_if(is_delayed()),
        "delay_micros": F.coalesce(delay_micros, F.lit(0)),
    }


def _event_amounts() -> dict[str, Column]:
    """Return per-event amounts. Out-of-service measures count events, not days out of service."""
    return {
        "scheduledoutofservice": one_if(F.col("kind").isin(*SCHEDULED_KINDS)),
        "unscheduledoutofservice": one_if(F.col("kind").isin(*UNSCHEDULED_KINDS)),
        "events": F.lit(1),
    }


def _measure_column(name: str) -> Column:
    if name == "flighthours":
        return micros_to_hours("flight_micros").alias(name)
    if name == "delayedminutes":
        return micros_to_minutes("delay_micros").alias(name)
    return F.col(name)
