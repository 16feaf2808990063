"""Jobs that load the history in `data_dir` into persisted tables as a series of increments.

Increments are split on `recordedat`, the time at which the source stored each row. Tables are
written under `work_dir`, a scratch directory by default, and each job returns what it has stored.
With a persistent `work_dir`, subsequent runs ingest newly added source rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.times import month_key, timestamp_ntz_lit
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
from fleetmart.operators.rows import with_merge_action
from fleetmart.records import (
    DEFAULT_CUTOFF,
    Tables,
    filter_tables_by_recorded_at,
    filter_by_recorded_at,
)
from fleetmart.schemas import (
    ACTIVITY_TABLES,
    METADATA_COLUMNS,
    EXTRA_COLUMNS,
    FLIGHTS,
    LOGBOOK,
    LOOKUP_FILES,
    MAINTENANCE,
    PERSONNEL_LOOKUP,
)
from fleetmart.sources.batch_tables import BATCH
from fleetmart.sources.scratch import scratch_scope, resolve_work_dir
from fleetmart.sources.zones import Staging, Zone, read_tables
from fleetmart.star.dimensions import get_dimension_ids
from fleetmart.star.measures import with_activity_summary
from fleetmart.star.model import UTILIZATION
from fleetmart.star.staging import stage_fact

DEFAULT_CUTOFFS = ("2023-12-01", DEFAULT_CUTOFF)
DEFAULT_BACKFILL_MONTHS = ("2024-01", "2024-02")


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Extract flights as of each cutoff, then twice unfiltered; count rows per run and month."""
    flights_df = Zone(spark, data_dir, METADATA_COLUMNS).read(FLIGHTS)
    folder = f"{Staging(spark, work_dir).raw.folder}/{FLIGHTS}_increments"
    extract = IncrementalExtract(spark, folder, flights_df.schema)
    for cutoff in (*cutoffs, None, None):
        extract.run(filter_by_recorded_at(flights_df, before=cutoff))
    return (
        extract.staged.read_numbered()
        .groupBy(
            F.col(BATCH).cast("int").alias("run_no"),
            month_key("scheduleddeparture").alias("monthid"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max("recordedat").alias("last_recordedat"),
        )
    )


def flights_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert flights so that each correction replaces the previous version of its flight."""
    flights_df = Zone(spark, data_dir, METADATA_COLUMNS).read(FLIGHTS)
    folder = f"{resolve_work_dir(spark, work_dir)}/latest_flights"
    table = UpsertTable(spark, folder, flights_df.schema, key="flightid")
    OffsetTracker(spark, folder).catch_up(
        {FLIGHTS: flights_df},
        lambda batch, batch_id: table.apply(batch[FLIGHTS], batch_id),
        cutoffs,
    )
    return table.current.read().select(
        "flightid", *flights_df.drop("flightid", "recordedat").columns
    )


def staging_schema_update(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Stage maintenance events with the base schema, adding the extra columns from `cutoff` on."""
    extra_cols = EXTRA_COLUMNS[MAINTENANCE]
    events_df = Zone(spark, data_dir, [*METADATA_COLUMNS, *extra_cols]).read(
        MAINTENANCE
    )
    table = SchemaEvolvingTable(
        spark, f"{Staging(spark, work_dir).raw.folder}/{MAINTENANCE}_increments"
    )

    def append_batch(batch: Tables, batch_id: int) -> None:
        table.append(
            batch[MAINTENANCE] if batch_id else batch[MAINTENANCE].drop(*extra_cols),
            batch_id,
        )

    OffsetTracker(spark, table.folder).catch_up(
        {MAINTENANCE: events_df}, append_batch, [cutoff]
    )
    return table.read().select(*events_df.columns)


def utilization_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the utilization fact as of `cutoff`, merge later rows, and report the merge actions."""
    tables = Zone(spark, data_dir, METADATA_COLUMNS).read_all(ACTIVITY_TABLES)
    folder = f"{resolve_work_dir(spark, work_dir)}/utilization"
    utilization = IncrementalUtilization(spark, folder)
    OffsetTracker(spark, folder).catch_up(tables, utilization.merge, [cutoff])
    fact = utilization.fact
    return with_merge_action(fact.read(through=0), fact.read(), fact.keys).drop(
        "previous"
    )


def logbook_month_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    months: Sequence[str] = DEFAULT_BACKFILL_MONTHS,
) -> DataFrame:
    """Load the logbook fact as of `cutoff`, then backfill `months` from the full logbook."""
    logbook_df = Zone(spark, data_dir, ["recordedat"]).read(LOGBOOK)
    fact = MonthlyLogbookFact(
        spark, f"{resolve_work_dir(spark, work_dir)}/logbook_by_month"
    )
    fact.build(filter_by_recorded_at(logbook_df, before=cutoff))
    fact.backfill(logbook_df, months)
    return fact.read()


def replay_rejected_facts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Stage the utilization fact as of `cutoff`, then replay rejects against current dimensions."""
    tables = Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    staging = Staging(spark, work_dir)
    with scratch_scope(spark):
        snapshot = with_activity_summary(
            filter_tables_by_recorded_at(tables, before=cutoff)
        )
        stage_fact(UTILIZATION, snapshot, get_dimension_ids(snapshot), staging)
        return replay_rejects(
            UTILIZATION, get_dimension_ids(with_activity_summary(tables)), staging
        )


def aircraft_lookup_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the aircraft type history from files delivered before `cutoff`, then merge the rest."""
    files_df = Zone(spark, data_dir).read(LOOKUP_FILES)
    history = AircraftHistory(
        spark, f"{resolve_work_dir(spark, work_dir)}/aircraft_history"
    )
    is_before_cutoff = F.col("deliveredat") < timestamp_ntz_lit(cutoff)
    history.apply(files_df.filter(is_before_cutoff))
    history.apply(files_df.filter(~is_before_cutoff))
    return history.read()


def personnel_lookup_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert delivered personnel files into the personnel lookup and report the merge actions."""
    personnel_df, files_df = read_tables(
        spark, data_dir, PERSONNEL_LOOKUP, LOOKUP_FILES
    )
    lookup = PersonnelLookup(spark, f"{resolve_work_dir(spark, work_dir)}/personnel")
    lookup.start(personnel_df)
    lookup.apply(files_df)
    merged_df = with_merge_action(
        lookup.read(at_start=True), lookup.read(), ["reporteurid"]
    )
    previous_airport = F.col("previous.airport").alias("previous_airport")
    return merged_df.select("reporteurid", "airport", previous_airport, "merge_action")
