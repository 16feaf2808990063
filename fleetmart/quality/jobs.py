"""Data quality jobs for the source tables in `data_dir`.

Jobs that apply business rules write clean and rejected rows to the staging zones under
`work_dir`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.logic import all_not_null
from fleetmart.operators.rows import union_all
from fleetmart.quality import flights, profiles, reconciliation, slots
from fleetmart.quality.rulebook import build_rules
from fleetmart.quality.rules import FAILED_RULE, violations
from fleetmart.quality.staging import filter_valid_tables, validate_table
from fleetmart.schemas import (
    ACTIVITY_TABLES,
    ATTACHMENTS,
    FLIGHTS,
    INTERRUPTIONS,
    LOGBOOK,
    MAINTENANCE,
    OPERATIONAL_TABLES,
    SLOTS,
    WORK_ORDERS,
    WORK_PACKAGES,
)
from fleetmart.session import map_tables_concurrently
from fleetmart.sources.zones import Staging, Zone, read_tables
from fleetmart.star import facts


def validate_flights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the flight rules and return each row's first failed rule, or null if it is valid."""
    validated_df = _run_validation(spark, data_dir, work_dir, FLIGHTS)
    return validated_df.select("src_seq", "flightid", FAILED_RULE)


def validate_maintenance_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the maintenance rules and return each row's first failed rule, or null if valid."""
    validated_df = _run_validation(spark, data_dir, work_dir, MAINTENANCE)
    return validated_df.select("src_seq", "maintenanceid", FAILED_RULE)


def validate_interruptions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair interruption dates from their flight ids and reject rows with no delayed flight."""
    validated_df = _run_validation(spark, data_dir, work_dir, INTERRUPTIONS, FLIGHTS)
    return validated_df.select(
        "src_seq", "flightid", "departure", "date_check", FAILED_RULE
    )


def validate_logbook(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Accept reports from pilots and maintenance staff, and reject all other reporter classes."""
    validated_df = _run_validation(spark, data_dir, work_dir, LOGBOOK)
    return validated_df.select("src_seq", "workorderid", "reporteurclass", FAILED_RULE)


def unique_work_packages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate work packages, keeping the first row per id and counting the rows removed."""
    validated_df = _run_validation(spark, data_dir, work_dir, WORK_PACKAGES)
    return _summarize_deduplication(
        validated_df, "workpackageid", "executiondate", "executionplace"
    )


def unique_work_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate work orders, keeping the first row per id and counting the rows removed."""
    validated_df = _run_validation(spark, data_dir, work_dir, WORK_ORDERS)
    columns = ("workpackageid", "aircraftregistration", "executiondate")
    return _summarize_deduplication(validated_df, "workorderid", *columns)


def unique_attachments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate attachments, keeping the first row per path and counting the rows removed."""
    validated_df = _run_validation(spark, data_dir, work_dir, ATTACHMENTS)
    return _summarize_deduplication(validated_df, "file", "maintenanceid", "sizebytes")


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rule each source record violates, so its owner can fix them all at once."""
    tables = Zone(spark, data_dir, needs=["src_seq"]).read_all(OPERATIONAL_TABLES)
    rules = build_rules()
    return union_all(
        map_tables_concurrently(
            spark, tables, lambda name: violations(name, tables, rules)
        ).values()
    )


def flight_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight rule per month on the raw rows, so that no rule masks another."""
    return flights.compute_monthly_rule_scores(
        *read_tables(spark, data_dir, FLIGHTS, needs=["src_seq"])
    )


def flight_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each flight id and parse its date, origin and destination."""
    return flights.parse_flight_ids(*read_tables(spark, data_dir, FLIGHTS))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conflicting columns per duplicate flight id, to show what deduplication discards."""
    flights_df = Zone(spark, data_dir, needs=["src_seq"]).read(FLIGHTS)
    return flights.find_key_conflicts(flights_df, key="flightid")


def duplicate_flight_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate records of the same flight, even if it was rescheduled and renumbered."""
    return flights.find_duplicate_clusters(
        *read_tables(spark, data_dir, FLIGHTS, needs=["src_seq"])
    )


def interruption_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match for each mistyped flight id in the interruptions table."""
    return flights.suggest_flight_ids(
        *read_tables(spark, data_dir, INTERRUPTIONS, FLIGHTS)
    )


def slot_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slots that begin before the same aircraft's preceding slot ends."""
    return slots.overlaps(*read_tables(spark, data_dir, SLOTS))


def conflict_free_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each aircraft's slot overlaps on a first-come, first-served basis."""
    return slots.resolve_slot_conflicts(*read_tables(spark, data_dir, SLOTS))


def slot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used slots, unused slots and flights without a slot, per aircraft and month."""
    return slots.compute_slot_usage(
        *read_tables(spark, data_dir, SLOTS, FLIGHTS, MAINTENANCE)
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the flights, maintenance and logbook tables."""
    return profiles.profile_columns(Zone(spark, data_dir).read_all(ACTIVITY_TABLES))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholders and hot keys: values that make up at least 1% of a key column."""
    return profiles.find_heavy_hitters(Zone(spark, data_dir).read_all(ACTIVITY_TABLES))


def recording_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late the sources record their rows, to size the backfill window."""
    return profiles.compute_recording_lags(
        Zone(spark, data_dir, ["recordedat"]).read_all(ACTIVITY_TABLES)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values in the source tables that have no matching parent row."""
    return profiles.find_orphan_references(
        Zone(spark, data_dir).read_all(OPERATIONAL_TABLES)
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each measure's total between the sources and the stored facts."""
    return reconciliation.reconcile_measure_totals(
        Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    )


def validation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which utilization rows would be removed or changed if validation were enabled."""
    tables = Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    valid_tables = filter_valid_tables(spark, tables, build_rules(keep_cancelled=True))
    return reconciliation.compute_validation_impact(
        facts.build_utilization_fact(tables), facts.build_utilization_fact(valid_tables)
    )


def _run_validation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    table: str,
    *lookup_tables: str
) -> DataFrame:
    tables = Zone(spark, data_dir, needs=["src_seq"]).read_all([table, *lookup_tables])
    return validate_table(table, tables, build_rules(), Staging(spark, work_dir))


def _summarize_deduplication(
    validated_df: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Return the retained row for each key, with the number of duplicates in `removed`."""
    retained_row = F.when(~all_not_null(FAILED_RULE), F.struct("src_seq", *columns))
    return (
        validated_df.groupBy(key)
        .agg(
            F.max(retained_row).alias("survivor"), F.count(FAILED_RULE).alias("removed")
        )
        .select(key, "survivor.*", "removed")
    )
