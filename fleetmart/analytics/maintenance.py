"""Interval-based reports on maintenance events and how they relate to flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import first_matching_label, all_not_null
from fleetmart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    day_of,
    date_range,
    from_micros,
    micros_to_hours,
    micros_to_minutes,
    micros_between,
    month_key,
    to_micros,
    total_micros,
)
from fleetmart.operators.dedup import first_per_id
from fleetmart.operators.intervals import (
    to_disjoint_periods,
    with_overlap_totals,
    compute_peak_overlap,
    bidirectional_asof_join,
)
from fleetmart.operators.ordering import max_before, min_after, scan_in_order
from fleetmart.operators.rows import union_all
from fleetmart.records import (
    SCHEDULED_KINDS,
    UNSCHEDULED_KINDS,
    get_downtime_events,
    event_end,
    get_flown_flights,
    is_downtime,
)


def compute_monthly_downtime(events: DataFrame) -> DataFrame:
    """Compute scheduled, unscheduled and total downtime in days per aircraft and month.

    Overlapping time is counted once, and events are split at month boundaries.
    """
    kinds_by_scope = {
        "scheduled_days": SCHEDULED_KINDS,
        "unscheduled_days": UNSCHEDULED_KINDS,
    }
    event_scope = first_matching_label(
        {scope: F.col("kind").isin(*kinds) for scope, kinds in kinds_by_scope.items()}
    )
    periods = events.filter(is_downtime() & event_scope.isNotNull()).select(
        F.col("aircraftregistration").alias("aircraftid"),
        F.explode(F.array(event_scope, F.lit("total_days"))).alias("scope"),
        *_interval_columns("starttime", event_end()),
    )

    def sum_days(scope: str) -> Column:
        duration = F.when(
            F.col("scope") == scope, F.col("end") - F.col("start")
        ).otherwise(0)
        return (F.sum(duration) / MICROS_PER_DAY).alias(scope)

    monthly_periods = _split_by_month(
        to_disjoint_periods(periods, ["aircraftid", "scope"])
    )
    return monthly_periods.groupBy("aircraftid", "monthid").agg(
        *map(sum_days, [*kinds_by_scope, "total_days"])
    )


def compute_daily_downtime(events: DataFrame) -> DataFrame:
    """Compute the fraction of each day that an aircraft was `down` for events of a known kind."""
    is_known_kind = F.col("kind").isin(*SCHEDULED_KINDS, *UNSCHEDULED_KINDS)
    periods = events.filter(is_downtime() & is_known_kind).select(
        F.col("aircraftregistration").alias("aircraftid"),
        *_interval_columns("starttime", event_end()),
    )
    days = date_range(
        day_of(from_micros("start")), day_of(from_micros(F.col("end") - 1))
    )
    day_start = to_micros(F.col("timeid").cast("timestamp_ntz"))
    overlap_micros = F.least("end", day_start + MICROS_PER_DAY) - F.greatest(
        "start", day_start
    )
    return (
        to_disjoint_periods(periods, ["aircraftid"])
        .withColumn("timeid", F.explode(days))
        .groupBy("aircraftid", "timeid")
        .agg((F.sum(overlap_micros) / MICROS_PER_DAY).alias("down"))
    )


def compute_peak_load(events: DataFrame) -> DataFrame:
    """Compute each airport's serviced aircraft count, peak concurrency and first peak time."""
    periods = events.filter(is_downtime() & all_not_null("airport")).select(
        "airport", "aircraftregistration", *_interval_columns("starttime", event_end())
    )
    aircraft_counts = periods.groupBy("airport").agg(
        F.count_distinct("aircraftregistration").alias("aircraft")
    )
    peaks = compute_peak_overlap(
        to_disjoint_periods(periods, ["airport", "aircraftregistration"]), ["airport"]
    )
    return aircraft_counts.join(peaks, "airport").select(
        "airport",
        "aircraft",
        F.col("peak").alias("peak_aircraft"),
        from_micros("peak_at").alias("peak_start"),
    )


def find_events_overlapping_flights(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Find events that overlap their aircraft's flights, with the flight count and overlap time."""
    downtime_periods = get_downtime_events(events).select(
        "maintenanceid",
        "aircraftid",
        "kind",
        *_interval_columns("starttime", "endtime"),
    )
    flight_periods = get_flown_flights(flights).select(
        "flightid", "aircraftid", *_interval_columns("actualdeparture", "actualarrival")
    )
    return (
        with_overlap_totals(downtime_periods, flight_periods, ["aircraftid"])
        .filter(F.col("overlapping") > 0)
        .select(
            "maintenanceid",
            "aircraftid",
            "kind",
            F.col("overlapping").alias("flight_count"),
            micros_to_minutes("overlap").alias("overlap_minutes"),
        )
    )


def compute_usage_between_checks(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each aircraft's flight cycles and hours between scheduled check end times."""
    checks = (
        get_downtime_events(events)
        .filter(F.col("kind").isin(*SCHEDULED_KINDS))
        .select("aircraftid", F.col("endtime").alias("at"))
        .distinct()
    )
    flown_flights = get_flown_flights(flights).select(
        "aircraftid",
        F.col("actualdeparture").alias("at"),
        "flightid",
        micros_between("actualdeparture", "actualarrival").alias("flown"),
    )
    # A check has a null flight id, so it sorts before a flight that departs exactly when it ends.
    check_end = F.when(~all_not_null("flightid"), F.col("at"))
    timeline = scan_in_order(
        union_all([checks, flown_flights]),
        ["aircraftid"],
        ["at", "flightid"],
        last_check=max_before(check_end),
        next_check=min_after(check_end),
    )
    return (
        timeline.withColumn("check_end", F.coalesce(check_end, "last_check"))
        .filter(all_not_null("check_end"))
        .groupBy("aircraftid", "check_end")
        .agg(
            F.min("next_check").alias("next_check_end"),
            F.count("flightid").alias("flightcycles"),
            micros_to_hours(total_micros("flown")).alias("flighthours"),
        )
    )


def match_interruptions_to_events(
    interruptions: DataFrame, flights: DataFrame, events: DataFrame, max_hours: int = 6
) -> DataFrame:
    """Match each interrupted flight to its aircraft's nearest unscheduled event.

    The event must start within `max_hours` before or after the scheduled departure. Ties are
    broken by earliest start time, then by source order.
    """
    interrupted_flights = (
        first_per_id(flights, "flightid", "aircraftregistration", "scheduleddeparture")
        .join(interruptions.select("flightid").distinct(), "flightid", "left_semi")
        .select(
            "flightid",
            F.col("aircraftregistration").alias("aircraftid"),
            to_micros("scheduleddeparture").alias("at"),
        )
    )
    candidates = (
        events.filter(all_not_null("aircraftregistration", "starttime"))
        .filter(F.col("kind").isin(*UNSCHEDULED_KINDS))
        .groupBy(
            F.col("aircraftregistration").alias("aircraftid"),
            to_micros("starttime").alias("at"),
        )
        .agg(F.min_by(F.struct("maintenanceid", "kind"), "src_seq").alias("event"))
    )

    def build_candidate(side: str) -> Column:
        offset = F.col(side)["at"] - F.col("at")
        candidate = F.struct(
            F.abs(offset).alias("gap"),
            offset.alias("offset"),
            F.col(side)["event"].alias("event"),
        )
        return F.when(F.abs(offset) <= max_hours * MICROS_PER_HOUR, candidate)

    return (
        bidirectional_asof_join(interrupted_flights, candidates, ["aircraftid"])
        .withColumn(
            "nearest", F.least(build_candidate("before"), build_candidate("after"))
        )
        .select(
            "flightid",
            "aircraftid",
            "nearest.event.*",
            micros_to_minutes("nearest.offset").alias("offset_minutes"),
        )
    )


def _interval_columns(start: Column | str, end: Column | str) -> list[Column]:
    return [to_micros(start).alias("start"), to_micros(end).alias("end")]


def _split_by_month(periods: DataFrame) -> DataFrame:
    """Split periods at month boundaries, and add a `monthid` to each segment."""
    first_day = day_of(from_micros("start"))
    last_day = day_of(from_micros(F.col("end") - 1))
    month_diff = (
        12 * (F.year(last_day) - F.year(first_day))
        + F.month(last_day)
        - F.month(first_day)
    )

    def to_midnight_micros(day: Column) -> Column:
        return to_micros(day.cast("timestamp_ntz"))

    return (
        periods.withColumn("step", F.explode(F.sequence(F.lit(0), month_diff)))
        .withColumn("month", F.add_months(F.trunc(first_day, "month"), "step"))
        .withColumns(
            {
                "monthid": month_key("month"),
                "start": F.greatest("start", to_midnight_micros(F.col("month"))),
                "end": F.least("end", to_midnight_micros(F.add_months("month", 1))),
            }
        )
        .drop("step", "month")
    )
