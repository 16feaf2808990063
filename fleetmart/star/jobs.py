"""Jobs that build or inspect individual parts of the star schema.

Each job reads source tables from `data_dir`. Jobs that write output use the staging zones under
`work_dir` (a scratch directory by default) and return the written data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.operators.rows import union_all
from fleetmart.records import DEFAULT_CUTOFF, filter_tables_by_recorded_at
from fleetmart.schemas import (
    ACTIVITY_TABLES,
    AIRCRAFT_LOOKUP,
    FLIGHTS,
    LOGBOOK,
    LOOKUP_TABLES,
    MAINTENANCE,
    PERSONNEL_LOOKUP,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.scratch import materialize, scratch_scope
from fleetmart.sources.zones import Staging, Zone, read_tables
from fleetmart.star import dimensions, facts, measures
from fleetmart.star.model import (
    AIRCRAFT,
    DAYS,
    FACTS,
    MONTHS,
    PEOPLE,
    REPORTING,
    UTILIZATION,
)
from fleetmart.star.staging import (
    key_report_name,
    read_rejects,
    stage_accepted,
    stage_fact,
)


def aircraft_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage every registration seen in flights or the logbook, with model and manufacturer."""
    tables = Zone(spark, data_dir).read_all([FLIGHTS, LOGBOOK, AIRCRAFT_LOOKUP])
    return Staging(spark, work_dir).transformed.write(
        AIRCRAFT.name, dimensions.aircraft(tables)
    )


def people_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage everyone who filed a logbook report, with home airport and role."""
    sources = read_tables(spark, data_dir, LOGBOOK, PERSONNEL_LOOKUP)
    return Staging(spark, work_dir).transformed.write(
        PEOPLE.name, dimensions.build_people_dimension(*sources)
    )


def temporal_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage a continuous calendar that spans all flight, maintenance and logbook activity."""
    calendar_df = dimensions.days(Zone(spark, data_dir).read_all(ACTIVITY_TABLES))
    return Staging(spark, work_dir).transformed.write(DAYS.name, calendar_df)


def months_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the months of the activity calendar, with their year."""
    calendar_df = dimensions.days(Zone(spark, data_dir).read_all(ACTIVITY_TABLES))
    return Staging(spark, work_dir).transformed.write(
        MONTHS.name, dimensions.months(calendar_df)
    )


def aircraft_utilization_fact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage hours, cycles, delays, cancellations and out-of-service events per aircraft and day."""
    tables = Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    staging = Staging(spark, work_dir)
    with scratch_scope(spark):
        tables = measures.with_activity_summary(tables)
        return stage_fact(
            UTILIZATION, tables, dimensions.get_dimension_ids(tables), staging
        )


def logbook_reporting_fact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage logbook report counts per aircraft, month and reporter."""
    report_counts_df = measures.count_monthly_reports(
        *read_tables(spark, data_dir, LOGBOOK)
    )
    with scratch_scope(spark):
        return stage_accepted(
            REPORTING, materialize(report_counts_df), Staging(spark, work_dir)
        )


def utilization_key_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the utilization fact and return the aircraft-days written to its reject files."""
    staging = Staging(spark, work_dir)
    aircraft_utilization_fact(spark, data_dir, staging.folder)
    return read_rejects(UTILIZATION, staging)


def logbook_key_rejects(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Stage the logbook fact against dimensions as of `cutoff` and return the rejected rows."""
    tables = Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    ids_at_cutoff = dimensions.get_dimension_ids(
        filter_tables_by_recorded_at(tables, before=cutoff)
    )
    staging = Staging(spark, work_dir)
    stage_fact(REPORTING, tables, ids_at_cutoff, staging)
    return read_rejects(REPORTING, staging)


def key_check_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage both facts and report the rows dropped per foreign key check, warning about any."""
    tables = Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    staging = Staging(spark, work_dir)
    with scratch_scope(spark):
        tables = measures.with_activity_summary(tables)
        dimension_ids = dimensions.get_dimension_ids(tables)
        run_concurrently(
            spark,
            [
                partial(stage_fact, fact, tables, dimension_ids, staging)
                for fact in FACTS
            ],
        )
    return union_all(
        staging.reports.read_as_stored(key_report_name(fact)) for fact in FACTS
    )


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aircraft without a manufacturer and the reporters without an airport."""
    tables = Zone(spark, data_dir).read_all([FLIGHTS, LOGBOOK, *LOOKUP_TABLES])
    return dimensions.lookup_misses(tables)


def overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures of the two facts overflow their warehouse columns and get capped."""
    tables = measures.with_activity_summary(
        Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    )
    daily_df = facts.build_unrounded_fact(UTILIZATION, tables)
    checked_df = facts.check_foreign_keys(
        daily_df, UTILIZATION, dimensions.get_dimension_ids(tables)
    )
    return facts.summarize_overflows(
        facts.filter_valid_keys(checked_df), UTILIZATION
    ).unionByName(
        facts.summarize_overflows(
            facts.build_unrounded_fact(REPORTING, tables), REPORTING
        )
    )


def flight_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-flight measures for drilling down from the daily fact."""
    return measures.compute_flight_measures(
        *read_tables(spark, data_dir, FLIGHTS, needs=["src_seq"])
    )


def maintenance_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maintenance event's end time, calendar keys and scheduled/unscheduled flags."""
    events = Zone(spark, data_dir, needs=["src_seq"]).read(MAINTENANCE)
    return measures.derive_maintenance_event_dates(events)


def daily_measures_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily measures and their sources, before key checks, rounding and capping."""
    flights, events = read_tables(spark, data_dir, FLIGHTS, MAINTENANCE)
    return measures.compute_daily_measures(flights, events, measures.found_in())
