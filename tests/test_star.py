"""Tests for star schema dimensions, facts and constraints against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from fleetmart.incremental.jobs import utilization_incremental_merge
from fleetmart.schemas import FLIGHTS, LOGBOOK, PERSONNEL_LOOKUP
from fleetmart.sources.zones import Staging
from fleetmart.star import dimensions, facts
from fleetmart.star.jobs import aircraft_utilization_fact
from fleetmart.star.model import LOAD_ORDER, PEOPLE, REPORTING, UTILIZATION
from fleetmart.star.staging import read_rejects, stage_fact
from tests.compare import assert_rows_equal
from tests.rows import (
    AIRCRAFT_ID,
    DAY,
    at,
    event,
    flight,
    report,
    table,
    create_source_tables,
)

NULL_ACTUAL_TIMES = {"actualdeparture": None, "actualarrival": None}


@pytest.mark.parametrize(
    ("flights", "expected"),
    [
        pytest.param(
            [flight(8, 10.5)], {"flighthours": 2}, id="half_goes_down_to_even"
        ),
        pytest.param([flight(8, 11.5)], {"flighthours": 4}, id="half_goes_up_to_even"),
        pytest.param(
            [flight(8, 8.4), flight(9, 9.4)], {"flighthours": 1}, id="sum_is_rounded"
        ),
        pytest.param([flight(8, 8.1)] * 15, {"flighthours": 2}, id="sum_is_exact"),
        pytest.param(
            [flight(23.75, 26, actualdeparture=at(24.25), delaycode="93")],
            {"timeid": DAY, "delayedminutes": 30},
            id="charged_to_the_scheduled_day",
        ),
        pytest.param(
            [flight(actualdeparture=at(9))],
            {"delays": 0, "delayedminutes": 0},
            id="late_uncoded",
        ),
        pytest.param(
            [flight(actualdeparture=at(7.5), delaycode="")],
            {"delays": 1, "delayedminutes": -30},
            id="early_but_coded",
        ),
        pytest.param(
            [flight(cancelled=True, delaycode="71", **NULL_ACTUAL_TIMES)],
            {
                "flighthours": 0,
                "flightcycles": 0,
                "cancellations": 1,
                "delayedminutes": 0,
            },
            id="cancelled",
        ),
        pytest.param(
            [flight(cancelled=None)],
            {"flightcycles": 1, "cancellations": 0},
            id="no_flag",
        ),
        pytest.param(
            [flight(actualdeparture=at(8.2), delaycode="41")] * 100,
            {
                "flighthours": 99,
                "flightcycles": 99,
                "delays": 99,
                "delayedminutes": 999,
            },
            id="capped",
        ),
        pytest.param(
            [flight(actualarrival=at(-192))],
            {"flighthours": -200},
            id="no_cap_from_below",
        ),
        pytest.param(
            [
                flight(actualarrival=datetime(2900, 1, 1, 0, 0, 0, 1)),
                flight(8, 10.5, actualdeparture=datetime(2900, 1, 1)),
            ],
            {"flighthours": 3},
            id="a_microsecond_survives_centuries",
        ),
    ],
)
def test_daily_utilization_measures(spark, flights, expected):
    (row,) = facts.build_utilization_fact(
        create_source_tables(spark, flights=flights)
    ).collect()
    assert {column: row[column] for column in expected} == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_measure_integer_overflow_raises(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    flights = [flight(actualdeparture=datetime(1024, 1, 1), delaycode="41")] * 5
    with pytest.raises(
        Exception, match=r"delayedminutes of XY-AAB, 2024-01-05 is -\d{10}"
    ):
        facts.build_utilization_fact(
            create_source_tables(spark, flights=flights)
        ).collect()


@pytest.mark.parametrize(
    ("job", "increments"),
    [
        (aircraft_utilization_fact, 1),
        (utilization_incremental_merge, 2),
    ],
)
def test_flights_are_scanned_once_per_increment(
    spark, awkward_dir, scans, job, increments
):
    job(spark, awkward_dir)
    assert scans(FLIGHTS) == increments


def test_aircraft_join_avoids_shuffle_for_small_fleet(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    flights = [flight(day=DAY + timedelta(days=n)) for n in range(3000)]
    fact_df = facts.build_utilization_fact(create_source_tables(spark, flights=flights))
    assert (
        "hashpartitioning"
        not in fact_df._jdf.queryExecution().executedPlan().toString()
    )
    assert fact_df.count() == len(flights)


def test_multi_day_event_is_counted_once_on_start_date(spark):
    events = [event("Revision", hours=240), event("unheard of", starts=30)]
    sources = create_source_tables(
        spark, maintenanceevents=events, technicallogbookorders=[report()]
    )
    assert_rows_equal(
        facts.build_utilization_fact(sources),
        [(AIRCRAFT_ID, DAY, 1, *[0] * 6), (AIRCRAFT_ID, date(2024, 1, 6), *[0] * 7)],
    )


def test_rejects_record_first_failed_key_and_are_overwritten_on_rerun(spark, tmp_path):
    staging = Staging(spark, str(tmp_path))

    def stage_and_read_rejects(events):
        flights = [
            flight(),
            flight(aircraftregistration=None),
            flight(scheduleddeparture=None),
        ]
        sources = create_source_tables(spark, flights=flights, maintenanceevents=events)
        fact_df = stage_fact(
            UTILIZATION, sources, dimensions.get_dimension_ids(sources), staging
        )
        assert_rows_equal(fact_df.select("aircraftid", "timeid"), [(AIRCRAFT_ID, DAY)])
        return read_rejects(UTILIZATION, staging).select("failed_key", "aircraftid")

    future_schedule = {"starts": 24 * 90, "duration": None}
    events = [
        event(**future_schedule),
        event(aircraftregistration="ZZ-ZZZ", **future_schedule),
    ]
    assert_rows_equal(
        stage_and_read_rejects(events),
        [("timeid", AIRCRAFT_ID), ("aircraftid", "ZZ-ZZZ")],
    )
    assert_rows_equal(stage_and_read_rejects([]), [])


@pytest.mark.parametrize(
    ("lands", "days", "months"),
    [(24, 2, ["2024-01"]), (24.01, 3, ["2024-01", "2024-02"]), (-48, 0, [])],
)
def test_date_dimension_end_rounds_up_to_midnight(spark, lands, days, months):
    sources = create_source_tables(
        spark, flights=[flight(22, lands, day=date(2024, 1, 30))]
    )
    calendar_df = dimensions.days(sources)
    assert calendar_df.count() == days
    assert_rows_equal(
        dimensions.months(calendar_df), [(month, 2024) for month in months]
    )


def test_aircraft_dimension_has_one_row_per_lookup_match_or_defaults_to_unknown(spark):
    lookup_rows = [
        {
            "aircraft_reg_code": AIRCRAFT_ID,
            "aircraft_model": "V220",
            "manufacturer": None,
        },
        {
            "aircraft_reg_code": AIRCRAFT_ID,
            "aircraft_model": "",
            "manufacturer": "Velmora",
        },
        {
            "aircraft_reg_code": None,
            "aircraft_model": "V360",
            "manufacturer": "Velmora",
        },
        {
            "aircraft_reg_code": "XY-NEW",
            "aircraft_model": "V360",
            "manufacturer": "Velmora",
        },
    ]
    sources = create_source_tables(
        spark,
        flights=[flight(), flight(aircraftregistration=None)],
        technicallogbookorders=[report(), report(aircraftregistration="xy-aab")],
        aircraft_lookup=lookup_rows,
    )
    aircraft_df = dimensions.aircraft(sources)
    matched_rows = [(AIRCRAFT_ID, "V220", "UNK"), (AIRCRAFT_ID, "", "Velmora")]
    assert_rows_equal(
        aircraft_df, [*matched_rows, (None, "UNK", "UNK"), ("xy-aab", "UNK", "UNK")]
    )


def test_reporter_with_multiple_dimension_rows_does_not_duplicate_facts(spark):
    classes = ["PIREP", "MAREP", "CABIN", None]
    logbook_df = table(
        spark, LOGBOOK, [report(reporteurclass=name) for name in classes]
    )
    people_df = dimensions.build_people_dimension(
        logbook_df, table(spark, PERSONNEL_LOOKUP, [])
    )
    assert_rows_equal(
        people_df, [("000042", "UNK", role) for role in ("P", "M", None, None)]
    )
    sources = create_source_tables(spark) | {LOGBOOK: logbook_df}
    dimension_ids = dimensions.get_dimension_ids(sources) | {PEOPLE.name: people_df}
    result_df = facts.check_foreign_keys(
        facts.build_reporting_fact(logbook_df), REPORTING, dimension_ids
    )
    assert_rows_equal(result_df, [(AIRCRAFT_ID, "2024-01", "000042", 4, None)])


def test_foreign_key_check_reports_first_failed_key(spark):
    dimension_ids = dimensions.get_dimension_ids(
        create_source_tables(spark, technicallogbookorders=[report()])
    )
    unmatched_df = table(
        spark, LOGBOOK, [report(reportingdate=date(2024, 6, 1), reporteurid="new")]
    )
    result_df = facts.check_foreign_keys(
        facts.build_reporting_fact(unmatched_df), REPORTING, dimension_ids
    )
    assert result_df.first().failed_key == "monthid"


def test_null_attribute_in_any_matching_row_is_a_lookup_miss(spark):
    lookup_rows = [
        {"reporteurid": "000042", "airport": airport} for airport in ("BCN", None)
    ]
    sources = create_source_tables(
        spark, technicallogbookorders=[report()] * 2, personnel_lookup=lookup_rows
    )
    assert_rows_equal(
        dimensions.lookup_misses(sources),
        [
            ("aircraft", AIRCRAFT_ID, "absent", 2),
            ("personnel", "000042", "null_attribute", 2),
        ],
    )


def test_capped_counters_are_logged(spark, tmp_path, caplog):
    sources = create_source_tables(spark, technicallogbookorders=[report()] * 100)
    staging = Staging(spark, str(tmp_path))
    fact_df = stage_fact(
        REPORTING, sources, dimensions.get_dimension_ids(sources), staging
    )
    assert fact_df.first().counter == 99
    assert "Capped 1 values of counter at 99." in caplog.messages


def create_star_tables(spark, **rows_by_table):
    return {
        t.name: spark.createDataFrame(rows_by_table.get(t.name, []), t.schema)
        for t in LOAD_ORDER
    }
