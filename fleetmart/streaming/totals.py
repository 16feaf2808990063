"""Streaming aggregations for running totals and the latest state per key.

Source rows can arrive months late and must still be counted, so there is no watermark and state is
never evicted. Each task pre-aggregates its rows before they reach the state store, so hot keys do
not cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import all_not_null
from fleetmart.operators.dedup import first_per_key, last_per_key
from fleetmart.records import is_cancelled, is_delayed
from fleetmart.star.facts import round_and_cap_measures, build_reporting_fact
from fleetmart.star.measures import compute_daily_measures
from fleetmart.star.model import REPORTING, UTILIZATION
from fleetmart.streaming.feed import StreamingFeed, build_upsert_feed

# Alert when at least this many of an airport's flights, and at least half of them, are disrupted.
MIN_DISRUPTED = 3


def daily_utilization(
    flights_df: DataFrame, maintenance_df: DataFrame, folder: str
) -> StreamingFeed:
    """Build the utilization fact feed without key checks. Only the output is rounded and capped."""
    daily_df = round_and_cap_measures(
        compute_daily_measures(flights_df, maintenance_df), UTILIZATION
    )
    return build_upsert_feed(daily_df, folder, UTILIZATION.key_names)


def logbook_counts(logbook_df: DataFrame, folder: str) -> StreamingFeed:
    """Build the logbook fact feed, deduplicating redelivered reports by `src_seq`."""
    reports_df = logbook_df.select(
        "src_seq", "aircraftregistration", "reportingdate", "reporteurid"
    )
    deduplicated_df = _deduplicate_within_partitions(reports_df).dropDuplicates(
        ["src_seq"]
    )
    return build_upsert_feed(
        build_reporting_fact(deduplicated_df), folder, REPORTING.key_names
    )


def unique_flights(flights_df: DataFrame, folder: str) -> StreamingFeed:
    """Keep the first source row per flight ID, even if it arrives last, and count duplicates."""
    columns = [
        "aircraftregistration",
        "scheduleddeparture",
        "actualarrival",
        "delaycode",
    ]
    projected_df = flights_df.select("flightid", "src_seq", *columns)
    deduplicated_df = first_per_key(
        projected_df, ["flightid"], removed=F.count("*") - 1
    )
    return build_upsert_feed(deduplicated_df, folder, ["flightid"])


def aircraft_positions(flights_df: DataFrame, folder: str) -> StreamingFeed:
    """Track each aircraft's latest landing. Late data never overwrites a more recent landing."""
    has_landed = (
        all_not_null("aircraftregistration", "arrivalairport", "actualarrival")
        & ~is_cancelled()
    )
    landings_df = flights_df.filter(has_landed).select(
        F.col("aircraftregistration").alias("aircraftid"),
        F.col("arrivalairport").alias("airport"),
        F.col("actualarrival").alias("landed_at"),
        "flightid",
        "src_seq",
    )
    latest_df = last_per_key(
        landings_df, ["aircraftid"], F.struct("landed_at", "src_seq")
    )
    return build_upsert_feed(latest_df.drop("src_seq"), folder, ["aircraftid"])


def airport_disruption(flights_df: DataFrame, folder: str) -> StreamingFeed:
    """Count planned and disrupted departures per airport in three-hour windows sliding hourly."""
    planned = F.col("planned")
    disrupted = F.col("disrupted")
    window_counts_df = (
        flights_df.filter(all_not_null("departureairport", "scheduleddeparture"))
        .groupBy(
            "departureairport", F.window("scheduleddeparture", "3 hours", "1 hour")
        )
        .agg(
            F.count("*").alias("planned"),
            F.count_if(is_cancelled() | is_delayed()).alias("disrupted"),
        )
        .select(
            "departureairport",
            F.col("window.start").alias("window_start"),
            planned,
            disrupted,
            ((disrupted >= MIN_DISRUPTED) & (2 * disrupted >= planned)).alias("alert"),
        )
    )
    return build_upsert_feed(
        window_counts_df, folder, ["departureairport", "window_start"]
    )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. On a stream, `dropDuplicates` alone would shuffle every row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
