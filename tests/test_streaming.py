"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import pytest

from fleetmart.schemas import FLIGHTS, INTERRUPTIONS
from fleetmart.sources import filesystem
from fleetmart.sources.batch_tables import BatchTable
from fleetmart.sources.zones import Zone
from fleetmart.streaming import checks, jobs, sql, totals
from fleetmart.streaming.feed import read_stream
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import stopping_at
from tests.rows import AIRCRAFT_ID, at, flight, write_source_tables

STREAMING_JOB_NAMES = [name for name in vars(jobs) if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOB_NAMES)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, name):
    job = getattr(jobs, name)
    work_dir = str(tmp_path / "work")
    shuffled_tables = generate_edge_case_tables(seed=2)

    def write_chunk(offset: int) -> str:
        return write_source_tables(
            tmp_path / "data",
            {t: rows[offset::3] for t, rows in shuffled_tables.items()},
        )

    job(spark, write_chunk(0), work_dir)
    with stopping_at(BatchTable, "append", after=True):
        job(spark, write_chunk(1), work_dir)
    data_dir = write_chunk(2)
    assert_matches_sql(
        job(spark, data_dir, work_dir), data_dir, getattr(sql, name.upper())
    )


def test_interruptions_match_across_batches_with_different_time_ranges(spark, tmp_path):
    def make_flight_record(recorded_hour: int, **overrides) -> dict:
        return flight(flightid="F", recordedat=at(recorded_hour), **overrides)

    interruption = make_flight_record(48)
    batches = [
        ({FLIGHTS: [make_flight_record(-500, delaycode="41")]}, None),
        ({INTERRUPTIONS: [interruption]}, (0, "unmatched")),
        ({FLIGHTS: [make_flight_record(0)]}, (1, "not_delayed")),
        ({FLIGHTS: [make_flight_record(96, delaycode="41")]}, (2, "delayed")),
        ({FLIGHTS: [make_flight_record(97)]}, (2, "delayed")),
    ]
    for rows_by_table, expected in batches:
        data_dir = write_source_tables(tmp_path / "data", rows_by_table)
        result_df = jobs.stream_interruption_match(
            spark, data_dir, str(tmp_path / "work")
        )
        assert_rows_equal(
            result_df, [(interruption["src_seq"], "F", *expected)] if expected else []
        )


def test_every_streamed_flight_is_either_clean_or_quarantined(
    spark, awkward_dir, tmp_path
):
    feed = checks.flight_quarantine_feed(
        read_stream(spark, awkward_dir, FLIGHTS), str(tmp_path)
    )
    quarantined_df = feed.catch_up().drop("failed_rule")
    combined_df = (
        checks.clean_flights_table(spark, str(tmp_path))
        .read()
        .unionByName(quarantined_df)
    )
    assert_rows_equal(combined_df, Zone(spark, awkward_dir).read(FLIGHTS))


def test_out_of_order_flight_does_not_overwrite_latest_aircraft_position(
    spark, tmp_path
):
    data_dir = write_source_tables(tmp_path / "data", {})
    feed = totals.aircraft_positions(
        read_stream(spark, data_dir, FLIGHTS), str(tmp_path / "work")
    )
    query = feed.start()
    try:
        for arrival_hour, airport, expected in [
            (10, "CDG", "CDG"),
            (9, "LIS", "CDG"),
            (10, "OSL", "OSL"),
        ]:
            write_source_tables(
                tmp_path / "data",
                {FLIGHTS: [flight(8, arrival_hour, arrivalairport=airport)]},
            )
            query.processAllAvailable()
            assert_rows_equal(
                feed.table.read().drop("flightid"), [(AIRCRAFT_ID, expected, at(10))]
            )
    finally:
        query.stop()


def test_file_operations_per_trigger_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    def count_file_operations(num_batches: int) -> int:
        work_dir = tmp_path / str(num_batches)
        for batch_id in range(num_batches):
            markers = [
                f"{name}/batch={batch_id}/_SUCCESS"
                for name in ("arrivals", "table/changes")
            ]
            markers += [f"table/snapshots/batch={batch_id // 100 * 100}/_SUCCESS"]
            for marker in (*markers, f"arrivals/_spans/{batch_id}_0_0"):
                (work_dir / marker).parent.mkdir(parents=True, exist_ok=True)
                (work_dir / marker).touch()
        data_dir = write_source_tables(work_dir / "data", {})
        sources = (
            read_stream(spark, data_dir, name) for name in (INTERRUPTIONS, FLIGHTS)
        )
        feed = checks.interruption_matches(*sources, str(work_dir))
        batch_df = spark.createDataFrame(
            [(1, "F", 10**15, False, None)], feed.rows.schema
        )
        feed.store(batch_df, num_batches)

        operations = []
        locate = filesystem.locate
        list_names = filesystem.list_names

        def list_names_spy(*args) -> list[str]:
            names = list_names(*args)
            operations.extend(names)
            return names

        with monkeypatch.context() as patch:
            patch.setattr(
                filesystem,
                "locate",
                lambda *args: operations.append(args) or locate(*args),
            )
            patch.setattr(filesystem, "list_names", list_names_spy)
            feed.store(batch_df, num_batches + 1)
        return len(operations)

    assert count_file_operations(num_batches=350) == count_file_operations(
        num_batches=3
    )


def test_stream_compacts_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(checks, "BATCHES_PER_MERGE", 2)
    for _ in range(4):
        data_dir = write_source_tables(
            tmp_path / "data", {FLIGHTS: [flight(), flight(flightid="odd")]}
        )
    flights_df = read_stream(spark, data_dir, FLIGHTS, max_files_per_batch=1)
    quarantined_df = checks.flight_quarantine_feed(
        flights_df, str(tmp_path / "work")
    ).catch_up()
    assert quarantined_df.count() == 4 and len(quarantined_df.inputFiles()) == 2
