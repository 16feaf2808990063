"""Tests for I/O: type conversions, CSV, databases, scratch directories and batch tables."""

import csv
import io
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from fleetmart.schemas import (
    AIRCRAFT_LOOKUP,
    FLIGHTS,
    LOGBOOK,
    MAINTENANCE,
    PERSONNEL_LOOKUP,
)
from fleetmart.sources import filesystem, scratch
from fleetmart.sources.batch_tables import BatchTable, KeyedTable
from fleetmart.sources.conform import conform_to_schema
from fleetmart.sources.jobs import INCOMPLETE_FILES_REPORT, csv_lookup_scan
from fleetmart.sources.reject_files import RejectFiles
from fleetmart.sources.zones import Staging
from tests.compare import assert_rows_equal
from tests.deliveries import parse_deliveries
from tests.faults import stopping_at
from tests.rows import at, write_source_tables


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_csv_lookup_scan_matches_stdlib_csv_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records_df = csv_lookup_scan(spark, data_dir)
    expected = [
        tuple(map(record.get, records_df.columns))
        for record in parse_deliveries(data_dir)
    ]
    assert_rows_equal(records_df, expected)


def test_reports_files_with_missing_columns(spark, tmp_path):
    contents = {
        "a": "reporteurid;Airport\n1;BCN",
        "b": "",
        "c": '"airport";reporteurid\nBCN;007',
    }
    files = [
        {
            "filename": name,
            "lookupname": "personnel",
            "deliveredat": at(0),
            "content": content,
        }
        for name, content in contents.items()
    ]
    data_dir = write_source_tables(tmp_path / "data", {"lookup_files": files})
    records_df = csv_lookup_scan(spark, data_dir, str(tmp_path))
    assert_rows_equal(records_df, [("c", 1, "personnel", "007", None, None, "BCN")])
    assert_rows_equal(
        Staging(spark, str(tmp_path)).reports.read_as_stored(INCOMPLETE_FILES_REPORT),
        [("a", "personnel", "airport"), ("b", "personnel", "reporteurid,airport")],
    )


def test_conform_to_schema_normalizes_column_names_and_types(spark):
    events_df = spark.sql(
        "SELECT 7 AS MaintenanceID, TIMESTAMP '2024-03-10 02:30:00Z' AS STARTTIME, "
        "INTERVAL 2 DAYS AS duration, 'x' AS unrelated"
    )
    conformed_df = conform_to_schema(events_df, MAINTENANCE)
    assert conformed_df.columns == ["maintenanceid", "starttime", "duration"]
    assert_rows_equal(conformed_df, [("7", datetime(2024, 3, 10, 2, 30), 172_800)])
    reports_df = spark.sql(
        "SELECT 12.0 AS workorderid, TIMESTAMP_NTZ '2024-01-31 23:00' AS reportingdate"
    )
    assert_rows_equal(conform_to_schema(reports_df, LOGBOOK), [(12, date(2024, 1, 31))])


def test_conform_to_schema_parses_interval_strings_to_seconds(spark):
    seconds = {
        "02:00:00": 7200,
        "-00:45:00": -2700,
        "1 day": 86_400,
        "3 days 04:05:06": 273_906,
    }
    seconds |= {
        "-1 days -02:00:00": -93_600,
        "-1 days +02:00:00": -79_200,
        "90": 90,
        None: None,
    }
    events_df = spark.createDataFrame(
        [(text, text) for text in seconds], ["kind", "duration"]
    )
    assert_rows_equal(
        conform_to_schema(events_df, MAINTENANCE).select("kind", "duration"),
        seconds.items(),
    )


def test_reject_files_round_trip_keys_with_special_characters(spark, tmp_path):
    keys = ["", " a ", "\t", "a\r\nb", "\r", "\n", '"', '""', "\\", '\\"']
    keys += ["a,b", "#a", "NULL", "é\0"]
    schema = "id string, day date, hours double"
    rows = [("id", key, date(2024, 1, 5), 1 / 3) for key in keys]
    rejects_df = spark.createDataFrame(rows, f"failed_key string, {schema}")
    reject_files = RejectFiles(spark, str(tmp_path))
    reject_files.write("Fact", ["id", "day"], rejects_df)
    assert_rows_equal(reject_files.read("Fact", ["id", "day"], schema), rows)
    csv_text = next(Path(reject_files.path("Fact", "id")).glob("*.csv")).read_text()
    assert next(csv.reader(io.StringIO(csv_text))) == ["id", "day", "hours"]

    reject_files.write("Fact", ["id", "day"], rejects_df.limit(0))
    assert_rows_equal(reject_files.read("Fact", ["id", "day"], schema), [])


def test_scratch_scope_deletes_only_data_created_in_scope(spark):
    def get_storage_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_storage_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_storage_dir(scratch.materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.is_relative_to(
        scratch.get_checkpoint_dir(spark).removeprefix("file:")
    )


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), spark.range(0).schema)
    assert_rows_equal(table.read(), [])
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(9).filter(F.raise_error(F.lit("disk full")).isNull()), 1
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.append(spark.range(5, 6), 1)
    assert_rows_equal(table.read_numbered(), [(0, 0), (1, 0), (5, 1)])


def test_snapshots_reduce_files_read_without_changing_results(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(spark.createDataFrame([(key, batch_id)], schema), batch_id)
    assert_rows_equal(table.read(), [("a", 2), ("b", 3), (None, 4)])
    assert_rows_equal(table.read(through=2), [("a", 2), (None, 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_recovers_from_failure_and_handles_late_batches(spark, tmp_path):
    def open_table() -> BatchTable:
        return BatchTable(spark, str(tmp_path), spark.range(0).schema)

    def assert_table_state(batch_ids: list[int], num_dirs: int) -> None:
        df = open_table().read_numbered()
        assert_rows_equal(df, [(batch_id, batch_id) for batch_id in batch_ids])
        assert len({Path(file).parent for file in df.inputFiles()}) == num_dirs

    open_table().append(spark.range(1), 0)
    table = open_table()
    table.append_numbered(spark.range(2, 12, 4).withColumn("batch", F.col("id")))
    with stopping_at(filesystem, "touch"):
        table.compact(lambda batch_id: batch_id // 10)
    assert_table_state([0, 2, 6, 10], num_dirs=4)

    table.compact(lambda batch_id: batch_id // 10)
    for batch_id in (2, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_table_state([0, 1, 2, 6, 10], num_dirs=3)
    table.compact(lambda batch_id: batch_id // 10)
    assert_table_state([0, 1, 2, 6, 10], num_dirs=2)
    assert_rows_equal(open_table().read_batch(6), [(6,)])
    assert sorted(batch_dir.name for batch_dir in tmp_path.glob("batch=*")) == [
        "batch=0",
        "batch=10",
    ]
