"""Tests for incremental loads with replayed, out-of-order and interrupted batches."""

from datetime import date
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetmart.errors import SchemaError
from fleetmart.incremental import jobs
from fleetmart.incremental.facts import (
    IncrementalUtilization,
    MonthlyLogbookFact,
    replay_rejects,
)
from fleetmart.incremental.lookups import AircraftHistory, PersonnelLookup
from fleetmart.incremental.progress import OffsetTracker
from fleetmart.incremental.raw import (
    IncrementalExtract,
    UpsertTable,
    SchemaEvolvingTable,
)
from fleetmart.operators.rows import no_rows
from fleetmart.schemas import (
    ACTIVITY_TABLES,
    FLIGHTS,
    LOGBOOK,
    LOOKUP_FILES,
    MAINTENANCE,
    SOURCE_SCHEMAS,
)
from fleetmart.sources.batch_tables import BatchTable
from fleetmart.sources.reject_files import RejectFiles
from fleetmart.sources.zones import Staging, Zone
from fleetmart.star import facts
from fleetmart.star.dimensions import get_dimension_ids
from fleetmart.star.model import UTILIZATION
from fleetmart.star.staging import read_rejects, stage_fact
from tests.compare import assert_rows_equal
from tests.deliveries import parse_deliveries
from tests.faults import stopping_at
from tests.rows import (
    AIRCRAFT_ID,
    at,
    event,
    flight,
    read_source_rows,
    report,
    table,
    create_source_tables,
    write_source_tables,
)

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def part(df, column: str, bucket: int, num_buckets: int):
    """Return the rows whose `column` hashes to the given bucket."""
    return df.filter(F.pmod(F.hash(column), num_buckets) == bucket)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_extract_is_exactly_once_despite_failures_and_timestamp_ties(spark, tmp_path):
    first = flight(recordedat=at(1))
    tied = flight(recordedat=at(1))
    late = flight(day=date(2023, 10, 1), recordedat=at(2))
    extract = IncrementalExtract(spark, str(tmp_path), SOURCE_SCHEMAS[FLIGHTS])
    with stopping_at(BatchTable, "append", call=2):
        extract.run(table(spark, FLIGHTS, [first, first]))
    source_df = table(spark, FLIGHTS, [first, first, tied, late])
    assert [extract.run(source_df) for _ in range(4)] == [1, 2, 3, 4]
    assert_rows_equal(extract.staged.read(), source_df)


def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, tmp_path):
    original = flight(flightid="F", delaycode="41")
    corrected = flight(flightid="F")
    null_key_row = flight(flightid=None)
    target = UpsertTable(spark, str(tmp_path), SOURCE_SCHEMAS[FLIGHTS], "flightid")
    for batch_id, rows in [
        (0, [corrected, corrected, null_key_row]),
        (1, [original]),
        (0, [corrected, corrected, null_key_row]),
    ]:
        target.apply(table(spark, FLIGHTS, rows), batch_id)
    assert_rows_equal(target.current.read(), table(spark, FLIGHTS, [corrected]))
    assert_rows_equal(target.quarantine.read(), table(spark, FLIGHTS, [null_key_row]))


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, tmp_path):
    target = SchemaEvolvingTable(spark, str(tmp_path))
    target.append(spark.sql("SELECT 1 AS id"), 0)
    initial_mtimes = get_parquet_mtimes(tmp_path)
    target.append(spark.sql("SELECT 'BCN' AS airport, 2 AS id"), 1)
    with pytest.raises(SchemaError, match="column id from int to string"):
        target.append(spark.sql("SELECT '3' AS id"), 2)
    target.append(spark.sql("SELECT 3 AS id"), 2)
    assert_rows_equal(target.read(), [(1, None), (2, "BCN"), (3, None)])
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_incremental_merge_matches_full_rebuild(spark, awkward_dir, tmp_path):
    sources = Zone(spark, awkward_dir).read_all(ACTIVITY_TABLES)
    batches = [
        {name: part(df, "src_seq", n, 3) for name, df in sources.items()}
        for n in range(3)
    ]
    target = IncrementalUtilization(spark, str(tmp_path))
    target.merge(batches[0], 0)
    with stopping_at(BatchTable, "append", call=5):
        target.merge(batches[1], 1)
    with pytest.raises(ValueError, match="Increment 1 must be applied before"):
        target.merge(batches[2], 2)
    for batch_id in (1, 2, 1, 2):
        IncrementalUtilization(spark, str(tmp_path)).merge(batches[batch_id], batch_id)
    assert_rows_equal(target.fact.read(), facts.build_utilization_fact(sources))


@pytest.mark.parametrize(
    "job",
    [
        jobs.flights_latest_upsert,
        jobs.staging_schema_update,
        jobs.utilization_incremental_merge,
    ],
)
def test_rerun_ingests_new_rows_and_matches_full_rebuild(spark, tmp_path, job):
    def write_sources(*days: int) -> str:
        overrides = [{"recordedat": at(24 * day)} for day in days]
        flights = [flight(flightid="F", **fields) for fields in overrides]
        events = [event(**fields) for fields in overrides]
        return write_source_tables(
            tmp_path / "data", {FLIGHTS: flights, MAINTENANCE: events}
        )

    job(spark, write_sources(0, 40), str(tmp_path / "work"))
    data_dir = write_sources(40, 50)
    assert_rows_equal(
        job(spark, data_dir, str(tmp_path / "work")), job(spark, data_dir)
    )


def test_failed_batch_retries_same_rows_and_backdated_rows_are_logged(
    spark, tmp_path, caplog
):
    first, tied, later = (flight(recordedat=at(hour)) for hour in (5, 5, 6))
    applied_batches = []

    class Target:
        def apply(self, batch, batch_id):
            applied_batches.append(
                (batch_id, sorted(row.src_seq for row in batch[FLIGHTS].collect()))
            )

    def catch_up(*rows):
        sources = {FLIGHTS: table(spark, FLIGHTS, rows)}
        OffsetTracker(spark, str(tmp_path)).catch_up(
            sources, Target().apply, ["2030-01-01"]
        )

    catch_up(first)
    with stopping_at(Target, "apply"):
        catch_up(first, tied)
    catch_up(first, tied, later)
    assert not caplog.messages
    catch_up(first, tied, later, flight(recordedat=at(1)))
    ids = [[row["src_seq"]] for row in (first, tied, later)]
    assert applied_batches == [(0, ids[0]), (1, []), (2, ids[1]), (3, ids[2])]
    assert caplog.messages == ["1 rows of flights are backdated and need a rebuild."]


def test_backfill_overwrites_or_clears_only_requested_partitions(spark, tmp_path):
    december = report(reportingdate=date(2023, 12, 1))
    january = report()
    february = report(reportingdate=date(2024, 2, 29))
    fact = MonthlyLogbookFact(spark, str(tmp_path))
    fact.build(table(spark, LOGBOOK, [december, january]))
    december_mtimes = get_parquet_mtimes(Path(fact.path, "monthid=2023-12"))
    corrected_df = table(spark, LOGBOOK, [december, december, february])
    for _ in range(2):
        fact.backfill(corrected_df, ["2024-01", "2024-02"])
        result_df = fact.read().select("monthid", "counter", "rebuilt")
        assert_rows_equal(result_df, [("2023-12", 1, False), ("2024-02", 1, True)])
    assert december_mtimes and december_mtimes == get_parquet_mtimes(
        Path(fact.path, "monthid=2023-12")
    )
    with pytest.raises(ValueError, match="yyyy-MM"):
        fact.backfill(corrected_df, ["../2024-01"])


def test_replay_rejects_is_idempotent(spark, tmp_path):
    events = [
        event(aircraftregistration=registration)
        for registration in ("XY-NEW", "ZZ-ZZZ")
    ]
    events.append(event(aircraftregistration="XY-NEW", starts=24 * 90, duration=None))
    initial_sources = create_source_tables(
        spark, flights=[flight()], maintenanceevents=events
    )
    updated_sources = initial_sources | {
        LOGBOOK: table(spark, LOGBOOK, [report(aircraftregistration="XY-NEW")])
    }
    staging = Staging(spark, str(tmp_path))
    stage_fact(
        UTILIZATION, initial_sources, get_dimension_ids(initial_sources), staging
    )
    with stopping_at(RejectFiles, "write"):
        replay_rejects(UTILIZATION, get_dimension_ids(updated_sources), staging)
    # Simulate the worst case: an interrupted write leaves the reject files empty.
    empty_df = no_rows(spark, read_rejects(UTILIZATION, staging).schema)
    staging.rejects.write(UTILIZATION.name, UTILIZATION.key_names, empty_df)
    for _ in range(2):
        replay_rejects(UTILIZATION, get_dimension_ids(updated_sources), staging)
        fact_df = staging.transformed.read_as_stored(UTILIZATION.name)
        assert_rows_equal(fact_df.select("aircraftid"), [(AIRCRAFT_ID,), ("XY-NEW",)])
        rejects_df = read_rejects(UTILIZATION, staging).select(
            "failed_key", "aircraftid"
        )
        assert_rows_equal(rejects_df, [("aircraftid", "ZZ-ZZZ"), ("timeid", "XY-NEW")])


def compute_expected_history(data_dir: str) -> list[tuple]:
    snapshots_by_aircraft = {}
    for r in parse_deliveries(data_dir):
        if r["lookupname"] == "aircraft" and "lookup_key" in r:
            attributes = (r.get("model", "UNK"), r.get("manufacturer", "UNK"))
            snapshots_by_aircraft.setdefault(r["lookup_key"], {})[
                r["deliveredat"]
            ] = attributes
    history = []
    for aircraft_id, snapshots in snapshots_by_aircraft.items():
        starts = [
            next(timestamps) for _, timestamps in groupby(snapshots, key=snapshots.get)
        ]
        for start, end in zip(starts, [*starts[1:], None], strict=True):
            history.append((aircraft_id, start, end, *snapshots[start], end is None))
    return history


def compute_expected_personnel(data_dir: str) -> list[tuple]:
    airports_by_person = {}
    for row in read_source_rows(data_dir, "personnel_lookup"):
        airports_by_person.setdefault(row["reporteurid"], set()).add(row["airport"])
    initial = {
        p: min(airports - {None}, default=None)
        for p, airports in airports_by_person.items()
        if p is not None
    }
    updates = [
        r for r in parse_deliveries(data_dir) if {"lookup_key", "airport"} <= set(r)
    ]
    merged = initial | {r["lookup_key"]: r["airport"] for r in updates}
    merge_actions = {
        p: "unchanged" if merged[p] == initial[p] else "updated" for p in initial
    }
    return [
        (p, airport, initial.get(p), merge_actions.get(p, "inserted"))
        for p, airport in merged.items()
    ]


@parametrize_data_dirs
def test_aircraft_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        jobs.aircraft_lookup_history(spark, data_dir),
        compute_expected_history(data_dir),
    )


@parametrize_data_dirs
def test_personnel_upsert(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        jobs.personnel_lookup_upsert(spark, data_dir),
        compute_expected_personnel(data_dir),
    )


@pytest.mark.usefixtures("tiny_hot_keys")
def test_lookup_updates_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    source = Zone(spark, awkward_dir)
    history = AircraftHistory(spark, str(tmp_path / "aircraft"))
    personnel = PersonnelLookup(spark, str(tmp_path / "personnel"))
    personnel.start(source.read("personnel_lookup"))
    for bucket in (2, 0, 1, 2):
        files_df = part(source.read(LOOKUP_FILES), "filename", bucket, 3)
        history.apply(files_df)
        personnel.apply(files_df)
    assert_rows_equal(history.read(), compute_expected_history(awkward_dir))
    assert_rows_equal(
        personnel.read(), [row[:2] for row in compute_expected_personnel(awkward_dir)]
    )


def test_late_arriving_delivery_backdates_valid_from(spark, tmp_path):
    def create_delivery_df(hour: int, model: str, aircraft_id: str = AIRCRAFT_ID):
        content = f"aircraft_reg_code,aircraft_model,manufacturer\n{aircraft_id},{model},Velmora"
        metadata = {
            "filename": f"{hour}.csv",
            "lookupname": "aircraft",
            "deliveredat": at(hour),
        }
        return table(spark, LOOKUP_FILES, [{**metadata, "content": content}])

    history = AircraftHistory(spark, str(tmp_path))
    history.apply(create_delivery_df(1, "V220").union(create_delivery_df(9, "V225")))
    with stopping_at(BatchTable, "append", call=2):
        history.apply(create_delivery_df(5, "V225"))
    history.apply(create_delivery_df(10, "V360", aircraft_id="XY-NEW"))
    assert_rows_equal(
        history.read().select("model", "valid_from", "valid_to"),
        [("V220", at(1), at(5)), ("V225", at(5), None), ("V360", at(10), None)],
    )
