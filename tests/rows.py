"""Helpers for building small source tables. Rows are valid unless a test overrides their values."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetmart.schemas import SOURCE_SCHEMAS

AIRCRAFT_ID = "XY-AAB"
DAY = date(2024, 1, 5)

_sequence = count(1)


def at(hours: float, day: date = DAY) -> datetime:
    """Return the timestamp the given number of hours after the start of the day."""
    return datetime(day.year, day.month, day.day) + timedelta(hours=hours)


def make_record(**values: object) -> dict:
    """Build an operational record with a monotonically increasing source sequence number."""
    return {"src_seq": next(_sequence), "recordedat": at(23), **values}


def flight(
    departs: float = 8, lands: float = 10, day: date = DAY, **values: object
) -> dict:
    """Build an on-time flight record with a unique ID."""
    row = make_record(
        aircraftregistration=AIRCRAFT_ID,
        scheduleddeparture=at(departs, day),
        scheduledarrival=at(lands, day),
        departureairport="BCN",
        arrivalairport="CDG",
        actualdeparture=at(departs, day),
        actualarrival=at(lands, day),
        cancelled=False,
        delaycode=None,
    )
    flight_number = row["src_seq"] % 10_000
    return {
        **row,
        "flightid": f"{day:%d%m%y}-BCN-CDG-{flight_number:04d}-XY-AAB",
        **values,
    }


def event(
    kind: str = "Maintenance", starts: float = 1, hours: float = 1, **values: object
) -> dict:
    """Build a maintenance event with a unique ID."""
    row = make_record(
        aircraftregistration=AIRCRAFT_ID,
        starttime=at(starts),
        duration=int(3600 * hours),
        kind=kind,
        airport="BCN",
    )
    return {**row, "maintenanceid": f"M{row['src_seq']}", **values}


def report(**values: object) -> dict:
    """Build a pilot logbook report."""
    row = make_record(
        aircraftregistration=AIRCRAFT_ID,
        reporteurclass="PIREP",
        reporteurid="000042",
        reportingdate=DAY,
    )
    return {**row, "workorderid": row["src_seq"], **values}


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named source table's schema. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SOURCE_SCHEMAS[name])


def create_source_tables(
    spark: SparkSession, **rows: Sequence[Mapping]
) -> dict[str, DataFrame]:
    """Create all source tables, keyed by name. Tables with no rows supplied are empty."""
    return {name: table(spark, name, rows.get(name, ())) for name in SOURCE_SCHEMAS}


def write_source_tables(data_dir: Path, rows: Mapping[str, Sequence[Mapping]]) -> str:
    """Append one Parquet file to each source table in the directory and return the directory path."""
    for name in SOURCE_SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows.get(name, ())),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_source_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a source table without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def _to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[name]))
