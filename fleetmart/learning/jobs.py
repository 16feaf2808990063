"""Jobs that train a model on the source tables in `data_dir` and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmart.learning import aircraft, flights
from fleetmart.quality.rulebook import build_rules
from fleetmart.quality.staging import filter_valid_tables
from fleetmart.schemas import ACTIVITY_TABLES, AIRCRAFT_LOOKUP, FLIGHTS
from fleetmart.sources.zones import Zone, read_tables
from fleetmart.star import dimensions, facts

DEFAULT_FLIGHT_CUTOFF = date(2024, 3, 1)
DEFAULT_WEEK_CUTOFF = date(2024, 2, 5)


def predict_flight_delay(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_FLIGHT_CUTOFF
) -> DataFrame:
    """Predict which flights on or after `cutoff` will get a delay code."""
    return flights.delay_probabilities(*read_tables(spark, data_dir, FLIGHTS), cutoff)


def predict_flight_duration(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_FLIGHT_CUTOFF
) -> DataFrame:
    """Predict the actual duration of flights on or after `cutoff`."""
    return flights.duration_estimates(*read_tables(spark, data_dir, FLIGHTS), cutoff)


def forecast_airport_departures(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_FLIGHT_CUTOFF
) -> DataFrame:
    """Forecast each airport's daily departures for the four weeks from `cutoff`."""
    return flights.forecast_departures(*read_tables(spark, data_dir, FLIGHTS), cutoff)


def predict_unscheduled_maintenance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_WEEK_CUTOFF
) -> DataFrame:
    """Estimate each aircraft's risk of a grounding or safety event in the weeks from `cutoff`."""
    return aircraft.predict_weekly_risk(
        *read_tables(spark, data_dir, *ACTIVITY_TABLES), cutoff
    )


def cluster_aircraft_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster aircraft into four usage profiles by flight length, regularity and delays."""
    return aircraft.cluster_usage_profiles(*read_tables(spark, data_dir, FLIGHTS))


def anomalous_aircraft_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aircraft-days that pass validation by how anomalous they are for the aircraft type."""
    tables = Zone(spark, data_dir).read_all(ACTIVITY_TABLES)
    fact_df = facts.build_utilization_fact(
        filter_valid_tables(spark, tables, build_rules(keep_cancelled=True))
    )
    fleet_df = dimensions.listed_aircraft(
        *read_tables(spark, data_dir, AIRCRAFT_LOOKUP)
    )
    return aircraft.rank_anomalous_days(fact_df, fleet_df)
