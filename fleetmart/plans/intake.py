"""Ingestion of sources in their native schemas, with a validation result for every row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.rows import union_all
from fleetmart.plans.extract import extract_tables
from fleetmart.plans.validate import validate
from fleetmart.quality.rulebook import build_rules
from fleetmart.quality.rules import FAILED_RULE
from fleetmart.schemas import FLIGHTS, LOGBOOK, MAINTENANCE
from fleetmart.sources.origins import Origin
from fleetmart.sources.zones import Staging

_RECORD_IDS = {
    FLIGHTS: "flightid",
    MAINTENANCE: "maintenanceid",
    LOGBOOK: "workorderid",
}


def ingest_sources(origins: Mapping[str, Origin], staging: Staging) -> DataFrame:
    """Extract and validate flights, maintenance and logbook, and return each staged row's result.

    Metadata columns are optional, and durations may be interval strings. Rules that depend on a
    column missing from the source are skipped.
    """
    extract_tables(_RECORD_IDS, origins, staging.raw, omitted={})
    validate(staging.raw, staging, build_rules())
    staged_dfs = (
        zone.read_as_stored(name).withColumns(
            {"table_name": F.lit(name), "record_id": F.col(id_col).cast("string")}
        )
        for name, id_col in _RECORD_IDS.items()
        for zone in (staging.clean, staging.quarantine)
    )
    columns = [
        "table_name",
        "record_id",
        "aircraftregistration",
        "duration",
        FAILED_RULE,
    ]
    return union_all(staged_dfs).select(*columns)
