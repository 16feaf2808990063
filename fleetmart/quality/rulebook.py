"""The airline's business rules. Each table's rules run in the order listed here."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.flight_ids import (
    id_date,
    extract_destination,
    extract_origin,
    is_well_formed,
)
from fleetmart.functions.logic import is_true, all_not_null
from fleetmart.functions.times import MICROS_PER_HOUR, day_of, micros_between
from fleetmart.operators.dedup import flag_duplicates, source_order
from fleetmart.operators.joins import salted_join
from fleetmart.operators.ordering import SkewAwareOrdering, Scan, previous_row
from fleetmart.operators.rows import union_all
from fleetmart.quality.rules import FAILED_RULE, Rule
from fleetmart.records import REPORTER_ROLES, Tables, is_cancelled, is_delayed
from fleetmart.schemas import (
    ATTACHMENTS,
    FLIGHTS,
    INTERRUPTIONS,
    LOGBOOK,
    MAINTENANCE,
    WORK_ORDERS,
    WORK_PACKAGES,
)

# Urgency categories of the minimum equipment list (MEL).
MEL_CATEGORIES = ("A", "B", "C", "D")

MAX_SCHEDULED_HOURS = 24

UNIQUE_FLIGHT_RULE = "BR11"
OVERLAP_RULE = "BR16"


@dataclass(frozen=True)
class DurationLimit:
    """Allowed duration for a kind of maintenance event. Bounds are inclusive."""

    rule_id: str
    kind: str
    longest: timedelta
    shortest: timedelta | None = None


# Safety events have no limit.
DURATION_LIMITS = (
    DurationLimit("BR10a", "Maintenance", timedelta(days=1)),
    DurationLimit("BR10b", "Delay", timedelta(hours=1)),
    DurationLimit(
        "BR10c", "AircraftOnGround", timedelta(hours=24), shortest=timedelta(hours=1)
    ),
    DurationLimit("BR10d", "Revision", timedelta(days=31), shortest=timedelta(days=1)),
)


def build_rules(
    keep_cancelled: bool = False, limits: Sequence[DurationLimit] = DURATION_LIMITS
) -> list[Rule]:
    """Build the rules for all seven operational tables."""
    return [
        unique_rule("BR1", WORK_PACKAGES, "workpackageid"),
        unique_rule("BR2", WORK_ORDERS, "workorderid"),
        unique_rule("BR4", ATTACHMENTS, "file"),
        *logbook_rules(),
        *maintenance_rules(limits),
        *interruption_rules(),
        *flight_rules(keep_cancelled),
    ]


def unique_rule(rule_id: str, table: str, key: str) -> Rule:
    """Build a rule that keeps only the first row per key, even if that row fails a later rule."""
    return Rule(
        rule_id,
        table,
        f"{key} is unique",
        [key],
        F.col("is_repeat"),
        prepare=lambda rows, _: flag_duplicates(rows, [key, FAILED_RULE], "is_repeat"),
    )


def logbook_rules() -> list[Rule]:
    """Build the rules for the logbook."""
    return [
        Rule(
            "BR5",
            LOGBOOK,
            "reports come from pilots or maintenance staff",
            ["reporteurclass"],
            ~is_true(F.col("reporteurclass").isin(*REPORTER_ROLES)),
            lists_values=True,
        )
    ]


def maintenance_rules(limits: Sequence[DurationLimit] = DURATION_LIMITS) -> list[Rule]:
    """Build the rules for maintenance events."""
    return [
        unique_rule("BR3", MAINTENANCE, "maintenanceid"),
        Rule(
            "BR6",
            MAINTENANCE,
            "the urgency category, if given, is a known one",
            ["mel"],
            ~F.col("mel").isin(*MEL_CATEGORIES),
            lists_values=True,
        ),
        Rule(
            "BR7",
            MAINTENANCE,
            "events name their airport",
            ["airport"],
            ~all_not_null("airport"),
        ),
        *map(_duration_rule, limits),
    ]


def interruption_rules() -> list[Rule]:
    """Build the rules for interruptions. Lookups use the first row per flight id, valid or not."""
    return [
        Rule(
            "BR8",
            INTERRUPTIONS,
            "the departure lies on the day in the flight id",
            ["flightid", "departure"],
            F.col("date_check") == "repaired",
            prepare=_repair_departure,
            removes=False,
        ),
        Rule(
            "BR9a",
            INTERRUPTIONS,
            "the interrupted flight exists",
            ["flightid"],
            ~all_not_null("flight_delayed"),
            prepare=_with_flight_delayed,
            consults={FLIGHTS: ["flightid"]},
        ),
        Rule(
            "BR9b",
            INTERRUPTIONS,
            "the interrupted flight has a delay code",
            ["flightid"],
            ~F.col("flight_delayed"),
            prepare=_with_flight_delayed,
            consults={FLIGHTS: ["flightid", "delaycode"]},
        ),
    ]


def flight_rules(keep_cancelled: bool = False) -> list[Rule]:
    """Build the rules for flights.

    Cancelled flights rarely have actual times. `keep_cancelled` exempts them from that null check;
    otherwise cancellations would be dropped from the utilization fact.
    """
    flight_id = F.col("flightid")
    schedule_columns = ["scheduleddeparture", "scheduledarrival"]
    actual_columns = ["actualdeparture", "actualarrival"]
    airport_columns = ["departureairport", "arrivalairport"]
    origin_matches = F.col("departureairport") == extract_origin(flight_id)
    destination_matches = F.col("arrivalairport") == extract_destination(flight_id)
    is_exempt = is_cancelled() if keep_cancelled else F.lit(False)
    return [
        unique_rule(UNIQUE_FLIGHT_RULE, FLIGHTS, "flightid"),
        Rule(
            "BR12",
            FLIGHTS,
            "the id is well formed",
            ["flightid"],
            ~is_well_formed(flight_id),
        ),
        Rule(
            "BR13",
            FLIGHTS,
            "the scheduled arrival follows the scheduled departure",
            schedule_columns,
            F.col("scheduledarrival") <= F.col("scheduleddeparture"),
        ),
        Rule(
            "BR18a",
            FLIGHTS,
            "both actual times are known",
            [*actual_columns, "cancelled"] if keep_cancelled else actual_columns,
            ~all_not_null(*actual_columns) & ~is_exempt,
        ),
        Rule(
            "BR18b",
            FLIGHTS,
            "the actual arrival follows the actual departure",
            actual_columns,
            F.col("actualarrival") <= F.col("actualdeparture"),
        ),
        Rule(
            "BR14",
            FLIGHTS,
            f"a flight is scheduled for at most {MAX_SCHEDULED_HOURS} hours",
            schedule_columns,
            micros_between(*schedule_columns) > MAX_SCHEDULED_HOURS * MICROS_PER_HOUR,
        ),
        Rule(
            OVERLAP_RULE,
            FLIGHTS,
            "a flight does not leave before its aircraft's preceding one is due",
            ["aircraftregistration", *schedule_columns],
            overlaps_previous(),
            prepare=_with_previous_valid_flight,
        ),
        Rule(
            "BR17",
            FLIGHTS,
            "the airports are those in the id",
            ["flightid", *airport_columns],
            ~is_true(origin_matches & destination_matches),
        ),
    ]


def previous_schedule_scan() -> Scan:
    """Return the scan that computes the `previous` column used by `overlaps_previous`."""
    return previous_row("scheduleddeparture", "scheduledarrival")


def overlaps_previous(previous: Column | None = None) -> Column:
    """Return whether a row is scheduled to depart before its aircraft's `previous` row arrives.

    Rows with a null departure sort first, but are unscheduled and never cause an overlap.
    """
    previous_schedule = F.col("previous") if previous is None else previous
    return (
        all_not_null("aircraftregistration")
        & previous_schedule["scheduleddeparture"].isNotNull()
        & (F.col("scheduleddeparture") < previous_schedule["scheduledarrival"])
    )


def _duration_rule(limit: DurationLimit) -> Rule:
    description = f"{limit.kind} events last at most {limit.longest}"
    out_of_range = F.col("duration") > int(limit.longest.total_seconds())
    if limit.shortest is not None:
        description += f" and at least {limit.shortest}"
        out_of_range |= F.col("duration") < int(limit.shortest.total_seconds())
    is_violation = (F.col("kind") == limit.kind) & out_of_range
    return Rule(
        limit.rule_id, MAINTENANCE, description, ["kind", "duration"], is_violation
    )


def _repair_departure(rows: DataFrame, _: Tables) -> DataFrame:
    """Set null or mismatched departures to midnight of the id's date, flagged in `date_check`."""
    flight_date = id_date(F.col("flightid"))
    status = (
        F.when(flight_date.isNull(), "unparsed")
        .when(flight_date == day_of("departure"), "ok")
        .otherwise("repaired")
    )
    repaired_departure = F.when(
        F.col("date_check") == "repaired", flight_date.cast("timestamp_ntz")
    )
    checked_df = rows.withColumn("date_check", status)
    return checked_df.withColumn(
        "departure", F.coalesce(repaired_departure, "departure")
    )


def _with_flight_delayed(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add `flight_delayed`: whether the first matching flight has a delay code, null if none."""
    flights = tables[FLIGHTS]
    has_delay_code = is_delayed() if "delaycode" in flights.columns else F.lit(False)
    first_row_delayed = F.min_by(has_delay_code, source_order(flights)).alias(
        "flight_delayed"
    )
    return salted_join(
        rows, flights.groupBy("flightid").agg(first_row_delayed), ["flightid"]
    )


def _with_previous_valid_flight(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the schedule of the aircraft's previous flight, ignoring rows already rejected."""
    tiebreaker = {"_source_order": source_order(tables[FLIGHTS])}
    valid_ordering = SkewAwareOrdering(
        rows.filter(~all_not_null(FAILED_RULE)).withColumns(tiebreaker),
        keys=["aircraftregistration"],
        order=["scheduleddeparture", *tiebreaker],
        alike=tables[FLIGHTS].withColumns(tiebreaker),
    )
    rejected_df = rows.filter(all_not_null(FAILED_RULE))
    return union_all(
        [
            valid_ordering.scan(previous=previous_schedule_scan()).drop(*tiebreaker),
            rejected_df,
        ]
    )
