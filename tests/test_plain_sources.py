"""Tests for sources without metadata columns: jobs must be correct or report the missing column."""

import pyarrow.parquet as pq
import pytest
from fleetmart.operators.dedup import flag_duplicates
from fleetmart.schemas import FLIGHTS, LOGBOOK, MAINTENANCE
from tests.compare import assert_rows_equal
from tests.rows import event, flight, report, write_source_tables

SOURCE_ROWS = {
    FLIGHTS: [flight(8, 10), *[flight(12, 14, delaycode="41")] * 2, flight(33, 35)],
    MAINTENANCE: [event(), event("Delay", starts=9)],
    LOGBOOK: [report()],
}


def write_sources_without_columns(data_dir, excluded_columns) -> str:
    write_source_tables(data_dir, SOURCE_ROWS)
    for file in list(data_dir.glob("*/*.parquet")):
        table = pq.read_table(file)
        pq.write_table(
            table.select(
                [name for name in table.column_names if name not in excluded_columns]
            ),
            file,
        )
    return str(data_dir)


def test_dedup_without_sequence_column_sorts_ascending_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None), (1, "b"), (1, "a"), (1, "a")], "key int, text string"
    )
    expected = [(1, None, True), (1, "b", True), (1, "a", True), (1, "a", False)]
    assert_rows_equal(flag_duplicates(df, ["key"], "is_repeat"), expected)
