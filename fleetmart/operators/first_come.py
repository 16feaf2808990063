"""Greedy interval scheduling: select non-overlapping periods per key, earliest start first.

Whether a period is kept depends on every earlier decision for its key, so this needs a sequential
sweep rather than a window function. A period that overlaps no other is always kept and blocks
nothing, which a window function can detect, so only overlapping periods are swept. Keys are swept
in parallel. A hot key is split into buckets, which are also swept in parallel once each bucket's
entry time (the end of the last period kept before it) is known.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.logic import is_true, all_not_null
from fleetmart.operators.intervals import bidirectional_asof_join
from fleetmart.operators.joins import salted_join
from fleetmart.operators.ordering import (
    BUCKET_COLUMN,
    SkewAwareOrdering,
    max_before,
    min_after,
    scan_in_order,
)
from fleetmart.sources.scratch import materialize

# Sentinel time that precedes every period.
_ALWAYS = 1 - 2**63


def select_non_overlapping_periods(periods: DataFrame, key: str) -> DataFrame:
    """Select non-overlapping periods. Requires a non-null `key` and integer `start` < `end`.

    In order of start, then end, a period is kept if it starts at or after the end of the last kept
    period. Dropped periods do not block later ones.
    """
    # Among periods with the same start, only the shortest can be kept.
    shortest_df = periods.groupBy(key, "start").agg(F.min("end").alias("end"))
    scanned_df = scan_in_order(
        shortest_df,
        [key],
        ["start"],
        last_end=max_before("end"),
        next_start=min_after("start"),
    )
    overlaps = is_true(
        (F.col("start") < F.col("last_end")) | (F.col("next_start") < F.col("end"))
    )
    flagged_df = materialize(
        scanned_df.select(*shortest_df.columns, overlaps.alias("overlaps"))
    )
    ordering = SkewAwareOrdering(
        flagged_df.where("overlaps").drop("overlaps"), [key], ["start"]
    )
    bucketed_df = ordering.pieces()
    if ordering.most_pieces > 1:
        # Safe to broadcast: one row per hot-key bucket, and the ordering bounds the bucket count.
        entry_times = _compute_bucket_entry_times(
            bucketed_df.where(ordering.is_hot), key, ordering.most_pieces
        )
        bucketed_df = bucketed_df.join(
            F.broadcast(entry_times), [key, BUCKET_COLUMN], "left"
        ).where(~ordering.is_hot | (F.col("start") >= F.col("free")))
    return (
        flagged_df.where(~F.col("overlaps"))
        .drop("overlaps")
        .union(_sweep(bucketed_df, key))
    )


def _sweep(pieces: DataFrame, key: str) -> DataFrame:
    """Sweep each bucket from its first period, streaming rows with one end time as state."""

    def filter_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_end = _ALWAYS
        for batch in batches:
            bucket_ids = batch["opens"].cumsum()
            batch = batch.assign(piece=bucket_ids)[
                (bucket_ids > 0) | (batch["start"] >= last_end)
            ]
            if len(batch):
                selected = batch[
                    _compute_keep_mask(*batch[["piece", "start", "end"]].to_numpy().T)
                ]
                last_end = selected["end"].iloc[-1]
                yield selected.drop(columns="piece")

    is_bucket_start = (
        F.row_number().over(Window.partitionBy(key, BUCKET_COLUMN).orderBy("start"))
        == 1
    )
    sorted_df = (
        pieces.withColumn("opens", is_bucket_start)
        .sortWithinPartitions(key, BUCKET_COLUMN, "start")
        .select(key, "start", "end", "opens")
    )
    return sorted_df.mapInPandas(filter_batches, sorted_df.schema).drop("opens")


def _compute_keep_mask(
    pieces: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Mark the periods to keep by pointer doubling over each one's next non-overlapping period.

    Times are replaced by ranks that increase across buckets, so the last pointer in one bucket
    leads to the first period of the next.
    """
    times, ranks = np.unique([starts, ends], return_inverse=True)
    successors = np.append(
        np.searchsorted(*(ranks.reshape(2, -1) + pieces * len(times))), len(starts)
    )
    reachable = np.arange(len(successors)) == 0
    for _ in range(len(starts).bit_length()):
        reachable[successors[reachable]] = True
        successors = successors[successors]
    return reachable[:-1]


def _compute_bucket_entry_times(
    pieces: DataFrame, key: str, max_buckets: int
) -> DataFrame:
    """Return the sweep's entry time (`free`) for each bucket. Skipped buckets have no row.

    Each possible exit time of a bucket is linked to the bucket the sweep would enter next, and to
    the exit time from that bucket. The actual sweep is the path along these links from the start,
    found by pointer doubling: each iteration doubles the known path and the distance a link spans.
    """
    exit_times = materialize(_compute_bucket_exit_times(pieces, key))
    path = exit_times.select(key, F.lit(_ALWAYS).alias("free")).distinct()
    entry_times = (
        exit_times.select(key, F.col("exit").alias("free")).distinct().unionByName(path)
    )
    joined_df = bidirectional_asof_join(
        entry_times.withColumn("at", F.col("free") - 1), exit_times, [key]
    )
    links = materialize(
        joined_df.where(all_not_null("after")).select(key, "free", "after.*")
    )

    jumps = links.select(key, "free", "exit")
    for remaining in reversed(range((max_buckets - 1).bit_length())):
        next_entries = jumps.join(path, [key, "free"]).select(
            key, F.col("exit").alias("free")
        )
        path = materialize(path.unionByName(next_entries))
        if remaining:
            doubled = salted_join(
                jumps, jumps.toDF(key, "exit", "beyond"), [key, "exit"], "inner"
            )
            jumps = materialize(
                doubled.select(key, "free", F.col("beyond").alias("exit"))
            )
    return links.join(path, [key, "free"]).select(key, BUCKET_COLUMN, "free")


def _compute_bucket_exit_times(pieces: DataFrame, key: str) -> DataFrame:
    """Return each bucket's `exit` time for a sweep that enters it at or just before `at`.

    Consecutive periods usually lead to the same exit, in which case only the last is returned.
    """

    def compute_exits(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("start")
        starts = bucket["start"].to_numpy()
        ends = bucket["end"].to_numpy()
        successors = np.searchsorted(starts, ends)
        last_index = np.where(
            successors < len(bucket), successors, np.arange(len(bucket))
        )
        for _ in range(len(bucket).bit_length()):
            last_index = last_index[last_index]
        return bucket.assign(end=ends[last_index])[np.diff(last_index, append=-1) != 0]

    exit_times = pieces.groupBy(key, BUCKET_COLUMN).applyInPandas(
        compute_exits, pieces.schema
    )
    return exit_times.withColumnsRenamed({"start": "at", "end": "exit"})
