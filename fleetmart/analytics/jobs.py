"""Jobs that each compute one report directly from the source tables in `data_dir`.

The underlying functions take DataFrames, so they also work on the tables of a loaded warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analytics import flights, logbook, maintenance, network, utilization
from fleetmart.operators.rows import no_rows
from fleetmart.schemas import (
    ACTIVITY_TABLES,
    AIRCRAFT_LOOKUP,
    FLIGHTS,
    INTERRUPTIONS,
    LOGBOOK,
    MAINTENANCE,
    PERSONNEL_LOOKUP,
    SERVICE_PERIODS,
    SOURCE_SCHEMAS,
    WORK_ORDERS,
)
from fleetmart.sources.scratch import materialize
from fleetmart.sources.zones import Staging, Zone, read_tables
from fleetmart.star import dimensions, facts


def utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the utilization fact by fleet, manufacturer and model, and by year and month."""
    return utilization.rollup(
        _load_utilization_fact(spark, data_dir), _load_fleet(spark, data_dir)
    )


def dispatch_reliability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's monthly delay and cancellation rates."""
    return utilization.compute_dispatch_reliability(
        _load_utilization_fact(spark, data_dir)
    )


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly availability, and hours and cycles per available day, by aircraft type."""
    zone = Zone(spark, data_dir)
    periods = no_rows(spark, SOURCE_SCHEMAS[SERVICE_PERIODS])
    if zone.has(SERVICE_PERIODS):
        periods = zone.read(SERVICE_PERIODS)
    fact = materialize(_load_utilization_fact(spark, data_dir))
    downtime = maintenance.compute_daily_downtime(zone.read(MAINTENANCE))
    return utilization.availability(
        fact, downtime, periods, _load_fleet(spark, data_dir)
    )


def rolling_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day, 28-day and cumulative utilization per aircraft, filling in idle days."""
    return utilization.compute_rolling_utilization(
        _load_utilization_fact(spark, data_dir)
    )


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days on which an aircraft did not fly."""
    return utilization.find_idle_periods(_load_utilization_fact(spark, data_dir))


def reliability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag aircraft whose monthly rate of unscheduled events is an outlier for their type."""
    return utilization.compute_reliability_alerts(
        _load_utilization_fact(spark, data_dir), _load_fleet(spark, data_dir)
    )


def logbook_report_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's monthly logbook report rates relative to flight hours and cycles."""
    reports = Zone(spark, data_dir).read(LOGBOOK)
    return logbook.compute_report_rates(
        _load_utilization_fact(spark, data_dir),
        facts.build_reporting_fact(reports),
        dimensions.get_reporter_roles(reports),
    )


def maintenance_reports_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count maintenance staff reports by home airport and aircraft type."""
    reports, personnel = read_tables(spark, data_dir, LOGBOOK, PERSONNEL_LOOKUP)
    return logbook.maintenance_reports(
        facts.build_reporting_fact(reports),
        dimensions.build_people_dimension(reports, personnel),
        _load_fleet(spark, data_dir),
    )


def top_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pilots and the ten mechanics who filed the most reports in each month."""
    return logbook.get_top_reporters(*read_tables(spark, data_dir, LOGBOOK))


def open_defect_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects opened, closed and still open per aircraft and month."""
    return logbook.compute_defect_backlog(
        *read_tables(spark, data_dir, LOGBOOK, WORK_ORDERS)
    )


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cancellations, punctuality and arrival-delay percentiles for each route."""
    return flights.compute_route_punctuality(*read_tables(spark, data_dir, FLIGHTS))


def delay_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the delay causes at each airport by total delay minutes."""
    return flights.rank_delay_causes(*read_tables(spark, data_dir, FLIGHTS))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 departure delays, per airport and for the whole network."""
    return flights.estimate_delay_quantiles(*read_tables(spark, data_dir, FLIGHTS))


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground times between each aircraft's flights, flagging overlaps and missing legs."""
    return flights.compute_turnarounds(*read_tables(spark, data_dir, FLIGHTS))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how a departure delay propagates to the same aircraft's subsequent flights."""
    return flights.find_delay_chains(*read_tables(spark, data_dir, FLIGHTS))


def days_out_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's monthly downtime without double-counting overlapping events."""
    return maintenance.compute_monthly_downtime(
        *read_tables(spark, data_dir, MAINTENANCE)
    )


def maintenance_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's peak count of concurrently grounded aircraft, for hangar planning."""
    return maintenance.compute_peak_load(
        *read_tables(spark, data_dir, MAINTENANCE, needs=["airport"])
    )


def flights_during_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the sources: find events during which the aircraft is recorded as flying."""
    return maintenance.find_events_overlapping_flights(
        *read_tables(spark, data_dir, FLIGHTS, MAINTENANCE)
    )


def usage_between_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's flight cycles and hours between consecutive scheduled checks."""
    return maintenance.compute_usage_between_checks(
        *read_tables(spark, data_dir, FLIGHTS, MAINTENANCE)
    )


def interruption_event_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each interrupted flight to its aircraft's nearest unscheduled maintenance event."""
    sources = read_tables(
        spark, data_dir, INTERRUPTIONS, FLIGHTS, MAINTENANCE, needs=["src_seq"]
    )
    return maintenance.match_interruptions_to_events(*sources)


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank in the route network, to help allocate staff and spare parts."""
    return network.compute_airport_pagerank(*read_tables(spark, data_dir, FLIGHTS))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival per airport for a spare part sent from the hub at month start."""
    return network.find_earliest_arrivals(*read_tables(spark, data_dir, FLIGHTS))


def approx_distinct_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write traffic sketches under `work_dir`, and estimate distinct counts from them alone."""
    sketches = network.traffic_sketches(*read_tables(spark, data_dir, FLIGHTS))
    stored_sketches = Staging(spark, work_dir).reports.write(
        "traffic_sketches", sketches
    )
    return network.estimate_distinct_traffic(stored_sketches)


def _load_utilization_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.build_utilization_fact(Zone(spark, data_dir).read_all(ACTIVITY_TABLES))


def _load_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.listed_aircraft(*read_tables(spark, data_dir, AIRCRAFT_LOOKUP))
