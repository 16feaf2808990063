"""Tests for reports on hand-computed edge cases that random data is unlikely to cover."""

from datetime import date, timedelta

import pytest

from fleetmart.analytics import flights as flight_reports
from fleetmart.analytics import maintenance, utilization
from fleetmart.quality import flights as flight_checks
from fleetmart.quality import slots
from fleetmart.schemas import FLIGHTS, INTERRUPTIONS, MAINTENANCE, SLOTS
from fleetmart.star.model import AIRCRAFT, UTILIZATION
from tests.compare import assert_rows_equal
from tests.rows import AIRCRAFT_ID, DAY, at, event, flight, make_record, table

pytestmark = pytest.mark.usefixtures("tiny_hot_keys")


def create_utilization_df(spark, *rows: dict):
    defaults = {"aircraftid": AIRCRAFT_ID, "timeid": DAY} | dict.fromkeys(
        UTILIZATION.measure_names, 0
    )
    return spark.createDataFrame([defaults | row for row in rows], UTILIZATION.schema)


def test_delay_chain_can_span_all_buckets_of_a_hot_key(spark):
    route = {"departureairport": "BCN", "arrivalairport": "BCN"}
    legs = [
        flight(
            n, n + 0.5, actualdeparture=at(n + 1), actualarrival=at(n + 1.5), **route
        )
        for n in range(500)
    ]
    chains_df = flight_reports.find_delay_chains(table(spark, FLIGHTS, legs))
    assert_rows_equal(
        chains_df, [(legs[0]["flightid"], None, AIRCRAFT_ID, 500, 499 * 60.0)]
    )


def test_delay_percentiles_are_not_interpolated(spark):
    legs = [
        flight(actualarrival=at(10) + timedelta(minutes=5 * n)) for n in range(1, 11)
    ]
    legs.append(flight(cancelled=True))
    routes_df = flight_reports.compute_route_punctuality(table(spark, FLIGHTS, legs))
    assert_rows_equal(routes_df, [("BCN", "CDG", "2024-01", 11, 1, 10, 3, 25.0, 45.0)])


def test_outlier_does_not_affect_alert_threshold_from_identical_peers(spark):
    peers = [
        {"aircraftid": a, "unscheduledoutofservice": 1, "flightcycles": 3}
        for a in "ABC"
    ]
    fact_df = create_utilization_df(
        spark, *peers, {"unscheduledoutofservice": 99, "flightcycles": 1}
    )
    alerts_df = utilization.compute_reliability_alerts(
        fact_df, spark.createDataFrame([], AIRCRAFT.schema)
    )
    triggered_df = alerts_df.filter("alert").select(
        "aircraftid", "peers", "alert_level"
    )
    assert_rows_equal(triggered_df, [(AIRCRAFT_ID, 3, 100 / 3)])


def test_idle_periods_are_bounded_by_flight_days(spark):
    flight_days = [
        {"timeid": date(2024, 1, day), "flightcycles": 1} for day in (5, 8, 12)
    ]
    cancelled_days = [
        {"timeid": date(2024, 1, day), "cancellations": 2} for day in (1, 9, 30)
    ]
    assert_rows_equal(
        utilization.find_idle_periods(
            create_utilization_df(spark, *flight_days, *cancelled_days)
        ),
        [(AIRCRAFT_ID, date(2024, 1, 9), date(2024, 1, 11), 3, 0, 0, 2)],
    )


def test_downtime_merges_overlapping_events_and_splits_by_month(spark):
    month_end = date(2024, 1, 31)
    events = [
        event("Revision", starttime=at(12, month_end), hours=36),
        event("Safety", starttime=at(6, month_end), hours=18),
    ]
    assert_rows_equal(
        maintenance.compute_monthly_downtime(table(spark, MAINTENANCE, events * 2)),
        [
            (AIRCRAFT_ID, "2024-01", 0.5, 0.75, 0.75),
            (AIRCRAFT_ID, "2024-02", 1.0, 0.0, 1.0),
        ],
    )


def test_interruption_matching_breaks_ties_by_earliest_event(spark):
    interrupted_flight = flight(8, 10)
    events = [
        event("Delay", starts=14),
        event("Safety", starts=2),
        event("Delay", starts=2),
    ]
    matches_df = maintenance.match_interruptions_to_events(
        table(
            spark, INTERRUPTIONS, [make_record(flightid=interrupted_flight["flightid"])]
        ),
        table(spark, FLIGHTS, [interrupted_flight]),
        table(spark, MAINTENANCE, [*events, event("Revision", starts=8)]),
    )
    assert_rows_equal(matches_df.select("kind", "offset_minutes"), [("Safety", -360.0)])


def test_transitive_flight_duplicates_form_one_cluster(spark):
    versions = [flight(n // 2, 99, flightid=f"F{(n + 1) // 2}") for n in range(40)]
    unrelated = [flight(80, 81, flightid=""), *[flight(90, 91, flightid="")] * 2]
    clusters_df = flight_checks.find_duplicate_clusters(
        table(spark, FLIGHTS, versions + unrelated)
    )
    cluster_id = versions[0]["src_seq"]
    assert_rows_equal(
        clusters_df,
        [(row["src_seq"], row["flightid"], cluster_id, 40) for row in versions],
    )


def test_dropped_slot_does_not_block_later_slots(spark):
    cases = {
        (6, 12): True,
        (7, 8): False,
        (9, 13): False,
        (12, 15): False,
        (12, 14): True,
    }
    schedule_df = slots.resolve_slot_conflicts(
        table(spark, SLOTS, [flight(*hours) for hours in cases])
    )
    assert_rows_equal(
        schedule_df,
        [
            (AIRCRAFT_ID, at(s), at(e), is_accepted)
            for (s, e), is_accepted in cases.items()
        ],
    )
