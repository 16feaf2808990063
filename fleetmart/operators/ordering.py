"""Skew-aware window functions for keys that may be too large for one task.

A regular window sorts all rows of a key in one task. Here each hot key is range-partitioned into
buckets at sampled boundaries, and the window runs per bucket. State needed from the key's other
buckets (the previous row, a running total) is aggregated to one row per bucket and joined back.
Sampling only determines the boundaries and never affects the result. Without hot keys, the plan
is a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetmart.functions.logic import one_if
from fleetmart.operators.skew import find_hot_keys, key_hash
from fleetmart.sources.scratch import materialize

BUCKET_COLUMN = "_piece"

# Using every few samples as a boundary gives more balanced buckets than using every sample.
_SAMPLES_PER_BUCKET = 4

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps so that it can be evaluated per bucket."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the window function within one bucket."""
    summary: Callable[[Column], Column]
    """Computes a bucket's partial aggregate, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a bucket's carry-over from the partial aggregates of the key's other buckets."""
    combine: Callable[[Column, Column], Column]
    """Merges the `within` and `across` values into the final result."""
    backwards: bool = False


def previous_row(*columns: str) -> Scan:
    """Build a scan for a struct of the previous row's `columns`; null for a key's first row."""
    row = F.struct(*columns)
    return Scan(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def running_sum(value: Column | str) -> Scan:
    """Build a scan that sums a non-null value over the current and all preceding rows."""
    return Scan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=_add_offset,
    )


def key_total(value: Column | str) -> Scan:
    """Build a scan that sums a non-null value over all rows of the key."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - summary,
        combine=_add_offset,
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum value over all preceding rows, ignoring nulls."""
    return _extremum_scan(value, F.max, F.greatest, backwards=False)


def min_after(value: Column | str) -> Scan:
    """Build a scan for the minimum value over all following rows, ignoring nulls."""
    return _extremum_scan(value, F.min, F.least, backwards=True)


class SkewAwareOrdering:
    """Orders each key's rows by `order` (ascending, nulls first), splitting hot keys into buckets.

    `rows` is read several times and should be materialized. `order` should be unique within a key,
    because tied rows always fall in the same bucket. Pass `alike` to sample the boundaries from a
    table that has a similar distribution of keys and order values but is cheaper to read.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        alike: DataFrame | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order)
        self._position = F.struct(key_hash(keys).alias("_key_hash"), *order)
        sampled = F.sort_array(F.collect_set(self._position))
        as_json = F.transform(
            sampled, lambda sort_key: F.to_json(sort_key, _JSON_OPTIONS)
        )
        self._cuts_by_key = {
            key.key_hash: key.positions[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
            for key in find_hot_keys(
                rows if alike is None else alike, keys, as_json.alias("positions")
            )
        }
        self._cuts = [
            bound
            for key in sorted(self._cuts_by_key)
            for bound in self._cuts_by_key[key]
        ]

    @property
    def most_pieces(self) -> int:
        """An upper bound on the number of buckets per key."""
        return 1 + max(map(len, self._cuts_by_key.values()), default=0)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot and therefore split into buckets."""
        return key_hash(self._keys).isin(*self._cuts_by_key)

    def pieces(self) -> DataFrame:
        """Return the rows with a bucket ID that is non-decreasing in each key's sort order.

        The ID is the number of boundaries at or before the row. The binary search is unrolled into
        one projection per step, which Spark compiles; a loop in an expression would be interpreted.
        """
        rows = self._rows.withColumns(
            {BUCKET_COLUMN: F.lit(0), "_position": F.when(self.is_hot, self._position)}
        )
        schema = ArrayType(rows.schema["_position"].dataType)
        for power in reversed(range(len(self._cuts).bit_length())):
            midpoints = ",".join(self._cuts[2**power - 1 :: 2 ** (power + 1)])
            mid = F.get(
                F.from_json(F.lit(f"[{midpoints}]"), schema, _JSON_OPTIONS),
                BUCKET_COLUMN,
            )
            upper_half = one_if(F.col("_position") >= mid)
            rows = rows.withColumn(
                BUCKET_COLUMN, F.shiftleft(BUCKET_COLUMN, 1).bitwiseOR(upper_half)
            )
        return rows.drop("_position")

    def scan(self, **scans: Scan) -> DataFrame:
        """Return the rows with one additional column per scan."""
        if not self._cuts:
            return self._rows.withColumns(self._within(self._keys, scans))
        bucketed = self.pieces()
        bucket_keys = [*self._keys, BUCKET_COLUMN]
        windowed = bucketed.withColumns(self._within(bucket_keys, scans))
        # Safe to broadcast: one row per hot key bucket, and the sample size bounds their number.
        carry_over = F.broadcast(self._carried(bucketed, scans))
        combined = {
            n: scan.combine(F.col(n), F.col("_carried")[n]) for n, scan in scans.items()
        }
        return (
            windowed.join(
                carry_over, F.struct(*bucket_keys) == F.col("_carried_to"), "left"
            )
            .withColumns(combined)
            .drop(BUCKET_COLUMN, "_carried_to", "_carried")
        )

    def _within(self, keys: Sequence[str], scans: dict[str, Scan]) -> dict[str, Column]:
        return {
            n: scan.within(_window(keys, self._order, scan))
            for n, scan in scans.items()
        }

    def _carried(self, bucketed: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per hot key bucket, with each scan's carry-over from the other buckets."""
        sort_key = F.struct(*self._order)
        summaries = (
            bucketed.filter(self.is_hot)
            .groupBy(*self._keys, BUCKET_COLUMN)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        carried = [
            scan.across(F.col(name), _window(self._keys, [BUCKET_COLUMN], scan)).alias(
                name
            )
            for name, scan in scans.items()
        ]
        return summaries.select(
            F.struct(*self._keys, BUCKET_COLUMN).alias("_carried_to"),
            F.struct(*carried).alias("_carried"),
        )


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Materialize `rows` and add one column per scan, partitioned by `keys`, sorted by `order`."""
    return SkewAwareOrdering(materialize(rows), keys, order).scan(**scans)


def _extremum_scan(
    value: Column | str, agg_fn: Callable, combine: Callable, backwards: bool
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(_preceding_frame(window)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(_preceding_frame(window)),
        combine=combine,
        backwards=backwards,
    )


def _window(keys: Sequence[str], order: Sequence[str], scan: Scan) -> WindowSpec:
    """Build the window spec for a scan.

    Look-ahead scans sort descending, because unbounded following frames take quadratic time.
    """
    direction = F.desc if scan.backwards else F.asc
    return Window.partitionBy(*keys).orderBy(*map(direction, order))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_offset(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))
