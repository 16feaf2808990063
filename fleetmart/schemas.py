"""Names and declared schemas of the source tables.

Timestamps are timezone-naive, so results do not depend on the session time zone.
Operational tables have two metadata columns: `src_seq`, the source sequence number (rows that
share it are exact duplicates), and `recordedat`, the time the source stored the row.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLIGHTS = "flights"
SLOTS = "slots"
MAINTENANCE = "maintenanceevents"
LOGBOOK = "technicallogbookorders"
INTERRUPTIONS = "operationinterruption"
WORK_PACKAGES = "workpackages"
WORK_ORDERS = "workorders"
ATTACHMENTS = "attachments"
AIRCRAFT_LOOKUP = "aircraft_lookup"
PERSONNEL_LOOKUP = "personnel_lookup"
LOOKUP_FILES = "lookup_files"
SERVICE_PERIODS = "aircraft_service_periods"

ACTIVITY_TABLES = (FLIGHTS, MAINTENANCE, LOGBOOK)
OPERATIONAL_TABLES = (
    *ACTIVITY_TABLES,
    INTERRUPTIONS,
    WORK_PACKAGES,
    WORK_ORDERS,
    ATTACHMENTS,
)
LOOKUP_TABLES = (AIRCRAFT_LOOKUP, PERSONNEL_LOOKUP)
STAR_INPUTS = (*ACTIVITY_TABLES, *LOOKUP_TABLES)

METADATA_COLUMNS = ("src_seq", "recordedat")

# Columns that the star schema does not use. They are extracted only for validation.
EXTRA_COLUMNS = {
    MAINTENANCE: ("airport", "mel"),
    AIRCRAFT_LOOKUP: ("manufacturer_serial_number",),
}

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampNTZType()
_DATE = DateType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _operational_schema(**columns: DataType) -> StructType:
    return _table(src_seq=_LONG, **columns, recordedat=_TIMESTAMP)


SOURCE_SCHEMAS = {
    FLIGHTS: _operational_schema(
        flightid=_STRING,
        aircraftregistration=_STRING,
        scheduleddeparture=_TIMESTAMP,
        scheduledarrival=_TIMESTAMP,
        departureairport=_STRING,
        arrivalairport=_STRING,
        actualdeparture=_TIMESTAMP,
        actualarrival=_TIMESTAMP,
        cancelled=BooleanType(),
        delaycode=_STRING,
    ),
    SLOTS: _table(
        aircraftregistration=_STRING,
        scheduleddeparture=_TIMESTAMP,
        scheduledarrival=_TIMESTAMP,
    ),
    # The duration is in seconds.
    MAINTENANCE: _operational_schema(
        maintenanceid=_STRING,
        aircraftregistration=_STRING,
        starttime=_TIMESTAMP,
        duration=_LONG,
        kind=_STRING,
        airport=_STRING,
        mel=_STRING,
    ),
    LOGBOOK: _operational_schema(
        workorderid=_LONG,
        aircraftregistration=_STRING,
        reporteurclass=_STRING,
        reporteurid=_STRING,
        reportingdate=_DATE,
    ),
    INTERRUPTIONS: _operational_schema(
        flightid=_STRING, departure=_TIMESTAMP, delaycode=_STRING
    ),
    WORK_PACKAGES: _operational_schema(
        workpackageid=_LONG, executiondate=_DATE, executionplace=_STRING
    ),
    WORK_ORDERS: _operational_schema(
        workorderid=_LONG,
        workpackageid=_LONG,
        aircraftregistration=_STRING,
        executiondate=_DATE,
    ),
    ATTACHMENTS: _operational_schema(
        file=_STRING, maintenanceid=_STRING, sizebytes=_LONG
    ),
    AIRCRAFT_LOOKUP: _table(
        aircraft_reg_code=_STRING,
        manufacturer_serial_number=_STRING,
        aircraft_model=_STRING,
        manufacturer=_STRING,
    ),
    PERSONNEL_LOOKUP: _table(reporteurid=_STRING, airport=_STRING),
    LOOKUP_FILES: _table(
        filename=_STRING, lookupname=_STRING, deliveredat=_TIMESTAMP, content=_STRING
    ),
    SERVICE_PERIODS: _table(
        aircraftregistration=_STRING, entrydate=_DATE, retirementdate=_DATE
    ),
}


def required_columns(table_name: str, include: Collection[str] = ()) -> list[str]:
    """Return the required columns, omitting metadata and extra columns not listed in `include`."""
    optional_columns = {
        *METADATA_COLUMNS,
        *EXTRA_COLUMNS.get(table_name, ()),
    }.difference(include)
    return [
        name
        for name in SOURCE_SCHEMAS[table_name].names
        if name not in optional_columns
    ]
