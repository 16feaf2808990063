"""Streaming data quality checks: validate flights and match interruptions to flights."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.logic import one_if, all_not_null
from fleetmart.functions.times import MICROS_PER_HOUR, to_micros
from fleetmart.operators.intervals import with_range_sums
from fleetmart.operators.joins import salted_join
from fleetmart.operators.rows import union_all
from fleetmart.quality.rulebook import flight_rules
from fleetmart.quality.rules import apply_rules, kept, rejected
from fleetmart.records import is_delayed
from fleetmart.schemas import FLIGHTS, SOURCE_SCHEMAS
from fleetmart.session import run_concurrently
from fleetmart.sources import filesystem
from fleetmart.sources.batch_tables import BatchTable, KeyedTable
from fleetmart.sources.scratch import scratch_scope
from fleetmart.streaming.feed import StreamingFeed

# Number of micro-batches compacted into one in append-only tables.
BATCHES_PER_MERGE = 100


def clean_flights_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of valid flights written by `flight_quarantine_feed` under `folder`."""
    return BatchTable(spark, f"{folder}/clean", SOURCE_SCHEMAS[FLIGHTS])


def flight_quarantine_feed(flights: DataFrame, folder: str) -> StreamingFeed:
    """Route valid flights to `clean_flights_table` and the rest to the feed's quarantine table.

    Only row-level rules are applied. Cancelled flights may have null actual times.
    """
    rules = [rule for rule in flight_rules(keep_cancelled=True) if not rule.prepare]
    checked_df = apply_rules(FLIGHTS, {FLIGHTS: flights}, rules)
    spark = flights.sparkSession
    columns = flights.columns
    clean_table = clean_flights_table(spark, folder)
    quarantine_table = BatchTable(spark, f"{folder}/quarantine", checked_df.schema)

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        writes = [
            partial(clean_table.append, kept(rows, columns), batch_id),
            partial(quarantine_table.append, rejected(rows, columns), batch_id),
        ]
        run_concurrently(spark, writes)
        _compact_when_due(batch_id, clean_table, quarantine_table)

    return StreamingFeed(checked_df, folder, quarantine_table, write_batch)


def interruption_matches(
    interruptions: DataFrame, flights: DataFrame, folder: str, max_hours: int = 48
) -> StreamingFeed:
    """For each interruption, count the matching flight rows recorded within `max_hours` of it.

    A stream-stream join would produce every pair of rows for a hot key, and would either drop late
    data or keep unbounded state in memory. Instead, both sides are appended to a narrow log table,
    and each micro-batch recomputes only the interruptions it can affect: those sharing one of its
    flight IDs and near its time range. An interruption is 'unmatched' until its flight arrives.
    """
    tolerance_micros = max_hours * MICROS_PER_HOUR
    common_columns = ["src_seq", "flightid", to_micros("recordedat").alias("at")]
    events_df = union_all(
        [
            interruptions.select(*common_columns, F.lit(False).alias("is_flight")),
            flights.filter(all_not_null("flightid")).select(
                *common_columns,
                F.lit(True).alias("is_flight"),
                one_if(is_delayed()).alias("delayed"),
            ),
        ]
    )
    spark = events_df.sparkSession
    event_log = _TimeIndexedLog(spark, f"{folder}/arrivals", events_df.schema)
    schema = events_df.schema[:2].add("matches", "long").add("status", "string")
    matches_table = KeyedTable(spark, f"{folder}/table", schema, ["src_seq"])

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = event_log.add(rows, batch_id)
        candidates_df = event_log.between(
            min_ts - 2 * tolerance_micros, max_ts + 2 * tolerance_micros
        )
        in_range = F.col("at").between(
            min_ts - tolerance_micros, max_ts + tolerance_micros
        )
        with scratch_scope(spark):
            matches_table.upsert(
                _recompute_affected_matches(
                    event_log.read_batch(batch_id),
                    candidates_df,
                    in_range,
                    tolerance_micros,
                ),
                batch_id,
            )
        _compact_when_due(batch_id, event_log)

    return StreamingFeed(events_df, folder, matches_table, write_batch)


def _compact_when_due(batch_id: int, *tables: BatchTable) -> None:
    if (batch_id + 1) % BATCHES_PER_MERGE == 0:
        for table in tables:
            table.compact(lambda stored_batch_id: stored_batch_id // BATCHES_PER_MERGE)


class _TimeIndexedLog(BatchTable):
    """A batch table indexed on the `at` timestamp. Marker files record each batch's time range."""

    def add(self, rows: DataFrame, batch_id: int) -> tuple[int, int]:
        """Append a batch and return its minimum and maximum timestamps."""
        self.append(rows, batch_id)
        min_ts, max_ts = (
            self.read_batch(batch_id).agg(F.min("at"), F.max("at")).fillna(0).first()
        )
        filesystem.touch(
            self.spark, f"{self.folder}/_spans/{batch_id}_{min_ts}_{max_ts}"
        )
        self._spans[batch_id] = min_ts, max_ts
        return min_ts, max_ts

    def between(self, start: int, end: int) -> DataFrame:
        """Return the rows in a time range, reading only the batches that overlap it."""
        batch_ids = [
            batch_id
            for batch_id, (min_ts, max_ts) in self._spans.items()
            if min_ts <= end and max_ts >= start
        ]
        return self.read(batch_ids).filter(F.col("at").between(start, end))

    @cached_property
    def _spans(self) -> dict[int, tuple[int, int]]:
        """Time range by batch ID. Marker files are listed once, when a stream starts or resumes."""
        marker_names = filesystem.list_names(self.spark, f"{self.folder}/_spans")
        spans = (map(int, name.split("_")) for name in marker_names)
        return {batch_id: (min_ts, max_ts) for batch_id, min_ts, max_ts in spans}


def _recompute_affected_matches(
    batch_df: DataFrame,
    candidates_df: DataFrame,
    in_range: Column,
    tolerance_micros: int,
) -> DataFrame:
    """Recompute match count and status for candidate interruptions that `batch_df` can affect."""
    event_ts = F.col("at")
    is_flight = F.col("is_flight")
    interruptions_df = candidates_df.filter(~is_flight & in_range)
    flight_ids_df = (
        interruptions_df.select("flightid")
        .distinct()
        .join(batch_df.select("flightid").distinct(), "flightid")
    )

    affected_df = salted_join(
        interruptions_df, flight_ids_df, ["flightid"], "left_semi"
    )
    ranges_df = affected_df.unionByName(
        batch_df.filter(~all_not_null("flightid"))
    ).select(
        "src_seq",
        "flightid",
        (event_ts - tolerance_micros).alias("start"),
        (event_ts + tolerance_micros).alias("end"),
    )
    flights_df = salted_join(
        candidates_df.filter(is_flight), flight_ids_df, ["flightid"], "left_semi"
    )
    points_df = flights_df.distinct().withColumn("matches", F.lit(1))
    status = (
        F.when(F.col("matches") == 0, "unmatched")
        .when(F.col("delayed") > 0, "delayed")
        .otherwise("not_delayed")
    )
    counts_df = with_range_sums(
        ranges_df.distinct(), points_df, ["flightid"], ["matches", "delayed"]
    )
    return counts_df.select("src_seq", "flightid", "matches", status.alias("status"))
