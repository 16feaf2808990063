"""Ingestion job for delivered CSV lookup files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.operators.rows import union_all
from fleetmart.schemas import LOOKUP_FILES
from fleetmart.session import run_concurrently
from fleetmart.sources.deliveries import (
    LOOKUP_FORMATS,
    delivered_records,
    incomplete_files,
)
from fleetmart.sources.zones import Staging, Zone

log = logging.getLogger(__name__)

INCOMPLETE_FILES_REPORT = "incomplete_lookup_files"


def csv_lookup_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse each lookup's files, stage the records under `work_dir`, and return their union.

    Files missing a required column are skipped and listed in a report.
    """
    files_df = Zone(spark, data_dir).read(LOOKUP_FILES)
    staging = Staging(spark, work_dir)

    def report_incomplete_files() -> None:
        incomplete_count = staging.reports.write(
            INCOMPLETE_FILES_REPORT, incomplete_files(files_df)
        ).count()
        if incomplete_count:
            log.warning(
                "%d lookup files lack a column; see %s.",
                incomplete_count,
                INCOMPLETE_FILES_REPORT,
            )

    writes = [
        partial(
            staging.raw.write,
            f"{lookup.name}_deliveries",
            delivered_records(files_df, lookup),
        )
        for lookup in LOOKUP_FORMATS
    ]
    *staged_dfs, _ = run_concurrently(spark, [*writes, report_incomplete_files])
    return union_all(staged_dfs).drop("deliveredat")
