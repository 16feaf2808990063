"""Tests for business rule boundary conditions and interactions between rules."""

from datetime import timedelta

from fleetmart.quality.rulebook import DurationLimit, build_rules
from fleetmart.quality.rules import FAILED_RULE, apply_rules
from fleetmart.schemas import FLIGHTS, INTERRUPTIONS, LOGBOOK, MAINTENANCE
from tests.compare import assert_rows_equal
from tests.rows import (
    at,
    event,
    flight,
    make_record,
    report,
    table,
    create_source_tables,
)


def assert_rule_violations(spark, table_name, cases, rules=None):
    """Validate the rows as one table and assert each row's expected failed rule, if any."""
    sources = create_source_tables(spark, **{table_name: [row for row, _ in cases]})
    result_df = apply_rules(table_name, sources, rules or build_rules())
    assert_rows_equal(
        result_df.select("src_seq", FAILED_RULE),
        [(row["src_seq"], r) for row, r in cases],
    )


def test_row_level_flight_rules(spark):
    # Without a registration, these flights cannot overlap each other.
    no_registration = {"aircraftregistration": None}
    cases = [
        (flight(0, 24, **no_registration), None),
        (flight(scheduledarrival=None, **no_registration), None),
        (flight(flightid=None, **no_registration), "BR12"),
        (flight(8, 8, **no_registration), "BR13"),
        (flight(actualarrival=None, cancelled=True, **no_registration), "BR18a"),
        (flight(actualarrival=at(8), **no_registration), "BR18b"),
        (flight(0, 24.001, **no_registration), "BR14"),
        (flight(arrivalairport="ORY", **no_registration), "BR17"),
        (flight(departureairport=None, **no_registration), "BR17"),
    ]
    assert_rule_violations(spark, FLIGHTS, cases)


def test_overlap_check_uses_only_previous_flight(spark):
    cases = [(flight(8, 18), None), (flight(9, 10), "BR16"), (flight(11, 12), None)]
    assert_rule_violations(
        spark, FLIGHTS, [*cases, (flight(12, 26), None), (flight(25, 27), "BR16")]
    )


def test_overlap_check_excludes_only_flights_rejected_by_earlier_rules(spark):
    cases = [
        (flight(1, 5, flightid="malformed"), "BR12"),
        (flight(2, 3), None),
        (flight(8, 12, arrivalairport="ORY"), "BR17"),
        (flight(9, 10), "BR16"),
        (flight(lands=23, scheduleddeparture=None), None),
    ]
    assert_rule_violations(spark, FLIGHTS, cases)


def test_overlap_check_includes_retained_cancelled_flights(spark):
    cancelled = flight(8, 12, cancelled=True, actualdeparture=None, actualarrival=None)
    cases = [
        (cancelled, None),
        (flight(9, 10), "BR16"),
        (flight(actualarrival=None), "BR18a"),
    ]
    assert_rule_violations(spark, FLIGHTS, cases, build_rules(keep_cancelled=True))


def test_flight_ordering_falls_back_to_column_values_without_source_order(spark):
    early_flight = flight(8, 10)
    rows = [
        flight(12, 14, flightid=early_flight["flightid"]),
        early_flight,
        early_flight,
        flight(9, 11),
    ]
    flights_df = table(spark, FLIGHTS, rows).drop("src_seq", "recordedat")
    result_df = apply_rules(FLIGHTS, {FLIGHTS: flights_df}, build_rules())
    assert_rows_equal(
        result_df.select("scheduleddeparture", FAILED_RULE),
        [(at(8), None), (at(8), "BR11"), (at(12), "BR11"), (at(9), "BR16")],
    )


def test_maintenance_rules(spark):
    cases = [
        (event(maintenanceid="twice", mel="E"), "BR6"),
        (event(maintenanceid="twice"), "BR3"),
        (event(airport=None), "BR7"),
        (event(airport="", mel="D"), None),
        (event("Maintenance", hours=24), None),
        (event("Maintenance", hours=24.01), "BR10a"),
        (event("Delay", hours=1), None),
        (event("Delay", hours=1.01), "BR10b"),
        (event("AircraftOnGround", hours=0.99), "BR10c"),
        (event("AircraftOnGround", hours=24.01), "BR10c"),
        (event("Revision", hours=31 * 24), None),
        (event("Revision", hours=32 * 24), "BR10d"),
        (event("Revision", hours=23), "BR10d"),
        (event("Revision", duration=None), None),
        (event("Safety", hours=9999), None),
    ]
    assert_rule_violations(spark, MAINTENANCE, cases)


def test_duration_limits_can_be_overridden(spark):
    rules = build_rules(limits=[DurationLimit("SAFE", "Safety", timedelta(hours=2))])
    cases = [(event("Safety", hours=3), "SAFE"), (event("Delay", hours=3), None)]
    assert_rule_violations(spark, MAINTENANCE, cases, rules)


def test_reporter_class_requires_exact_match(spark):
    expected = {
        "PIREP": None,
        "MAREP": None,
        "pirep": "BR5",
        "MAREP ": "BR5",
        None: "BR5",
    }
    assert_rule_violations(
        spark, LOGBOOK, [(report(reporteurclass=c), r) for c, r in expected.items()]
    )


def test_interruptions_are_repaired_and_validated_against_first_flight_record(spark):
    delayed, on_time = flight(delaycode=""), flight()
    corrected = flight(flightid=on_time["flightid"], delaycode="41")
    interruptions = [
        make_record(flightid=delayed["flightid"], departure=at(8)),
        make_record(flightid=delayed["flightid"], departure=at(34)),
        make_record(flightid=on_time["flightid"]),
        make_record(flightid="310224-none", departure=at(34)),
    ]
    flights = [delayed, corrected, on_time]
    sources = create_source_tables(
        spark, flights=flights, operationinterruption=interruptions
    )
    result_df = apply_rules(INTERRUPTIONS, sources, build_rules())
    assert_rows_equal(
        result_df.select("departure", "date_check", FAILED_RULE),
        [
            (at(8), "ok", None),
            (at(0), "repaired", None),
            (at(0), "repaired", "BR9b"),
            (at(34), "unparsed", "BR9a"),
        ],
    )
