"""Write dimensions and facts to the transformed zone, along with their rejects and reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fleetmart.records import Tables
from fleetmart.schemas import LOGBOOK, PERSONNEL_LOOKUP
from fleetmart.session import run_concurrently
from fleetmart.sources.scratch import materialize, scratch_scope
from fleetmart.sources.zones import Staging, Zone
from fleetmart.star import dimensions, facts
from fleetmart.star.model import (
    AIRCRAFT,
    DAYS,
    DIMENSIONS,
    LOAD_ORDER,
    MONTHS,
    PEOPLE,
    StarTable,
)

log = logging.getLogger(__name__)

_FRACTIONAL_MEASURES = ("flighthours", "delayedminutes")


def read_star(zone: Zone, tables: tuple[StarTable, ...] = LOAD_ORDER) -> Tables:
    """Read star schema tables from a zone using their declared schemas, keyed by table name."""
    return {table.name: zone.read(table.name, table.schema) for table in tables}


def stage_dimensions(tables: Tables, staging: Staging) -> Tables:
    """Build, stage and return the four dimensions, reporting IDs missing from the lookups."""
    write = staging.transformed.write

    def stage_date_dimensions() -> None:
        days_df = write(DAYS.name, dimensions.days(tables))
        write(MONTHS.name, dimensions.months(days_df))

    def report_lookup_misses() -> None:
        misses_df = staging.reports.write(
            "lookup_misses", dimensions.lookup_misses(tables)
        )
        for lookup, count in misses_df.groupBy("lookup_name").count().collect():
            log.warning(
                "The %s lookup misses %d ids; see lookup_misses.", lookup, count
            )

    aircraft_df = dimensions.aircraft(tables)
    people_df = dimensions.build_people_dimension(
        tables[LOGBOOK], tables[PERSONNEL_LOOKUP]
    )
    run_concurrently(
        staging.spark,
        [
            partial(write, AIRCRAFT.name, aircraft_df),
            partial(write, PEOPLE.name, people_df),
            stage_date_dimensions,
            report_lookup_misses,
        ],
    )
    return read_star(staging.transformed, DIMENSIONS)


def stage_fact(
    fact: StarTable, tables: Tables, known: Tables, staging: Staging
) -> DataFrame:
    """Build, stage and return a fact table, validating its keys against the `known` dimensions.

    Rows with an unmatched foreign key are written unrounded to the reject files. Their counts are
    reported and logged as warnings.
    """

    def report_dropped_rows() -> None:
        report_df = staging.reports.write(
            key_report_name(fact), facts.summarize_key_checks(checked_df, fact)
        )
        drop_counts_df = report_df.filter(F.col("dropped") > 0).select(
            "dropped", "fact_name", "key_name"
        )
        for row in drop_counts_df.collect():
            log.warning("Dropped %d rows of %s for an unknown %s.", *row)

    with scratch_scope(staging.spark):
        checked_df = materialize(
            facts.check_foreign_keys(
                facts.build_unrounded_fact(fact, tables), fact, known
            )
        )
        staged_df, *_ = run_concurrently(
            staging.spark,
            [
                partial(
                    stage_accepted, fact, facts.filter_valid_keys(checked_df), staging
                ),
                partial(staging.rejects.write, fact.name, fact.key_names, checked_df),
                report_dropped_rows,
            ],
        )
    return staged_df


def key_report_name(fact: StarTable) -> str:
    """Return the report name under which `stage_fact` writes the `summarize_key_checks` output."""
    return f"{fact.name}_key_checks"


def stage_accepted(fact: StarTable, rows: DataFrame, staging: Staging) -> DataFrame:
    """Round and cap measures to fit the fact schema, stage the rows, and report overflows."""

    def report_overflows() -> None:
        report_df = staging.reports.write(
            f"{fact.name}_overflows", facts.summarize_overflows(rows, fact)
        )
        overflows_df = report_df.filter(F.col("rows_over") > 0).select(
            "rows_over", "measure_name", "cap"
        )
        for row in overflows_df.collect():
            log.warning("Capped %d values of %s at %d.", *row)

    # Sorting files by time lets time-range queries skip most pages, and requires no shuffle.
    output_df = facts.round_and_cap_measures(rows, fact).sortWithinPartitions(
        fact.time_key
    )
    write_fact = partial(staging.transformed.write, fact.name, output_df)
    staged_df, _ = run_concurrently(staging.spark, [write_fact, report_overflows])
    return staged_df


def read_rejects(fact: StarTable, staging: Staging) -> DataFrame:
    """Read a fact table's unrounded rejected rows, with `failed_key` as the first column."""
    key_fields = [StructField(field.name, field.kind) for field in fact.key]
    measure_fields = [
        StructField(name, DoubleType() if name in _FRACTIONAL_MEASURES else LongType())
        for name in fact.measure_names
    ]
    return staging.rejects.read(
        fact.name, fact.key_names, StructType(key_fields + measure_fields)
    )
