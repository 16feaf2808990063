"""Time interval operators that avoid range joins.

A range join on a hot key produces a number of pairs that is quadratic in its row count. These
operators instead union both sides into one timeline per key and compute running aggregates.

A period is a half-open interval `[start, end)` with integer bounds, such as microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.times import MICROS_DECIMAL_TYPE
from fleetmart.operators.ordering import (
    max_before,
    min_after,
    running_sum,
    scan_in_order,
)
from fleetmart.operators.rows import inline_rows, union_all


def to_disjoint_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping periods that cover the same time as the input for each key."""
    longest_per_start = periods.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    return (
        scan_in_order(
            longest_per_start, keys, ["start"], covered_until=max_before("end")
        )
        .select(*keys, F.greatest("start", "covered_until").alias("start"), "end")
        .filter(F.col("start") < F.col("end"))
    )


def compute_peak_overlap(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's `peak` number of concurrent periods and when it first occurs, `peak_at`."""
    events = inline_rows(
        [{"at": F.col("start"), "step": 1}, {"at": F.col("end"), "step": -1}]
    )
    deltas = (
        periods.select(*keys, events)
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
    )
    return (
        scan_in_order(deltas, keys, ["at"], running=running_sum("step"))
        .groupBy(*keys)
        .agg(
            F.max("running").alias("peak"),
            F.max_by("at", F.struct("running", -F.col("at"))).alias("peak_at"),
        )
    )


def with_overlap_totals(
    periods: DataFrame, other_periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each distinct period's overlap count and duration against `other_periods`, by key.

    `overlapping` is the count and `overlap` the total duration; adjacent periods do not overlap.
    The cumulative duration of `other_periods` at time t is t times the number of active periods,
    minus the sum of start times so far, plus the sum of end times so far. A period's overlap is
    the difference between the cumulative durations at its end and its start.
    """

    def mark(
        time_col: str, phase: int, opens: int = 0, step: int = 0, side: int = 0
    ) -> dict:
        return {
            "_at": F.col(time_col),
            "_phase": phase,
            "_opens": opens,
            "_step": step,
            "_side": side,
        }

    # At equal timestamps, end events sort first, then probes, then start events.
    events = inline_rows([mark("start", 2, opens=1, step=1), mark("end", 0, step=-1)])
    probes = inline_rows([mark("start", 1, side=-1), mark("end", 1, side=1)])
    timeline = union_all(
        [
            periods.select("*", _tiebreak(periods), probes),
            other_periods.select(*keys, _tiebreak(other_periods), events),
        ]
    )
    event_time = F.col("_at").cast(MICROS_DECIMAL_TYPE)
    side = F.col("_side")
    scanned = scan_in_order(
        timeline,
        keys,
        ["_at", "_phase", "_tiebreak"],
        _started=running_sum("_opens"),
        _running=running_sum("_step"),
        _offset=running_sum(event_time * F.col("_step")),
    )
    ended_count = F.col("_started") - F.col("_running")
    cumulative_duration = event_time * F.col("_running") - F.col("_offset")
    return (
        scanned.filter(side != 0)
        .groupBy(*periods.columns)
        .agg(
            F.sum(F.when(side > 0, F.col("_started")).otherwise(-ended_count)).alias(
                "overlapping"
            ),
            F.sum(side * cumulative_duration).alias("overlap"),
        )
    )


def with_range_sums(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add to each distinct range the sums of `value_cols` over the points it contains, by key.

    A point's time is in its `at` column. Unlike a period, a range is closed: `[start, end]`.
    """
    probes = inline_rows(
        [{"at": F.col("start"), "_side": -1}, {"at": F.col("end"), "_side": 1}]
    )
    timeline = union_all(
        [
            ranges.select("*", _tiebreak(ranges), probes),
            points.select(*keys, "at", _tiebreak(points), *value_cols),
        ]
    ).fillna(0, ["_side", *value_cols])
    running_totals = {f"_{name}": running_sum(name) for name in value_cols}
    return (
        scan_in_order(timeline, keys, ["at", "_side", "_tiebreak"], **running_totals)
        .filter(F.col("_side") != 0)
        .groupBy(*ranges.columns)
        .agg(
            *(
                F.sum(F.col("_side") * F.col(f"_{name}")).alias(name)
                for name in value_cols
            )
        )
    )


def bidirectional_asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join `left` to `right` by key, both backward and forward on the `at` column.

    Adds `before`, the latest right row at or before the left row, and `after`, the earliest right
    row strictly after it. Each is a struct of `at` and the other non-key columns of `right`, or
    null if there is no match. `right` must have at most one row per key and timestamp.
    """
    value_cols = [name for name in right.columns if name not in (*keys, "at")]
    timeline = union_all(
        [
            left.select("*", _tiebreak(left), F.lit(True).alias("_is_row")),
            right.select(*keys, "at", F.struct("at", *value_cols).alias("_mark")),
        ]
    )
    scanned = scan_in_order(
        timeline,
        keys,
        ["at", "_is_row", "_tiebreak"],
        before=max_before("_mark"),
        after=min_after("_mark"),
    )
    return scanned.filter("_is_row").select(*left.columns, "before", "after")


def _tiebreak(df: DataFrame) -> Column:
    """Return a row hash that breaks timestamp ties, so tied rows can be split across partitions."""
    return F.xxhash64(*df.columns).alias("_tiebreak")
