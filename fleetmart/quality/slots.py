"""Overlap checks for booked slots, and reconciliation against flights and maintenance events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import all_not_null
from fleetmart.functions.times import from_micros, minutes_between, month_key, to_micros
from fleetmart.operators.first_come import select_non_overlapping_periods
from fleetmart.operators.ordering import SkewAwareOrdering
from fleetmart.operators.rows import repeat_rows, union_all
from fleetmart.quality.rulebook import overlaps_previous, previous_schedule_scan
from fleetmart.records import event_end
from fleetmart.sources.scratch import materialize

_AIRCRAFT = "aircraftregistration"
_DEPARTURE = "scheduleddeparture"
_ARRIVAL = "scheduledarrival"


def overlaps(slots: DataFrame) -> DataFrame:
    """Return the slots that begin before their aircraft's immediately preceding slot ends.

    Duplicate slots sort consecutively, so each one after the first is compared with its own times.
    """
    distinct_slots = materialize(
        slots.filter(all_not_null(_AIRCRAFT, _DEPARTURE))
        .groupBy(_AIRCRAFT, _DEPARTURE, _ARRIVAL)
        .count()
        .withColumn("open_ended", ~all_not_null(_ARRIVAL))
    )
    ordering = SkewAwareOrdering(
        distinct_slots, [_AIRCRAFT], [_DEPARTURE, "open_ended", _ARRIVAL]
    )
    first_occurrences = ordering.scan(previous=previous_schedule_scan())
    duplicates = repeat_rows(distinct_slots, F.col("count") - 1).drop("is_copy")
    return (
        first_occurrences.unionByName(
            duplicates.withColumn("previous", F.struct(_DEPARTURE, _ARRIVAL))
        )
        .filter(overlaps_previous())
        .select(
            _AIRCRAFT,
            _DEPARTURE,
            _ARRIVAL,
            F.col("previous")[_DEPARTURE].alias("previous_departure"),
            F.col("previous")[_ARRIVAL].alias("previous_arrival"),
        )
        .withColumn("minutes_early", minutes_between(_DEPARTURE, "previous_arrival"))
    )


def resolve_slot_conflicts(slots: DataFrame) -> DataFrame:
    """Flag whether each distinct valid slot is `kept` under first-come, first-served scheduling."""
    periods = slots.filter(
        all_not_null(_AIRCRAFT) & (F.col(_ARRIVAL) > F.col(_DEPARTURE))
    ).select(
        _AIRCRAFT,
        to_micros(_DEPARTURE).alias("start"),
        to_micros(_ARRIVAL).alias("end"),
    )
    selected_periods = select_non_overlapping_periods(periods, _AIRCRAFT)
    return (
        periods.withColumn("kept", F.lit(False))
        .unionByName(selected_periods.withColumn("kept", F.lit(True)))
        .groupBy(_AIRCRAFT, "start", "end")
        .agg(F.bool_or("kept").alias("kept"))
        .select(
            _AIRCRAFT,
            from_micros("start").alias(_DEPARTURE),
            from_micros("end").alias(_ARRIVAL),
            "kept",
        )
    )


def compute_slot_usage(
    slots: DataFrame, flights: DataFrame, maintenance_events: DataFrame
) -> DataFrame:
    """Count flight slots, maintenance slots, unused slots and unbooked flights per aircraft and
    month. Periods match only if aircraft, start and end are all equal.
    """

    def select_periods(
        df: DataFrame, source: str, start: str, end: Column
    ) -> DataFrame:
        return df.select(
            F.col(_AIRCRAFT).alias("aircraftid"),
            F.col(start).alias("start"),
            end.alias("end"),
            F.lit(source).alias("source"),
        )

    all_periods = union_all(
        [
            select_periods(slots, "booked", _DEPARTURE, F.col(_ARRIVAL)),
            select_periods(flights, "flown", _DEPARTURE, F.col(_ARRIVAL)),
            select_periods(maintenance_events, "maintained", "starttime", event_end()),
        ]
    )
    sources = ("booked", "flown", "maintained")
    has_slot, has_flight, has_maintenance = map(F.col, sources)
    return (
        all_periods.filter(all_not_null("aircraftid", "start", "end"))
        .groupBy("aircraftid", "start", "end")
        .agg(
            *(F.bool_or(F.col("source") == source).alias(source) for source in sources)
        )
        .filter(has_slot | has_flight)
        .groupBy("aircraftid", month_key("start").alias("monthid"))
        .agg(
            F.count_if(has_slot & has_flight).alias("flight_slots"),
            F.count_if(has_slot & ~has_flight & has_maintenance).alias(
                "maintenance_slots"
            ),
            F.count_if(has_slot & ~has_flight & ~has_maintenance).alias("unused_slots"),
            F.count_if(has_flight & ~has_slot).alias("unbooked_flights"),
        )
    )
