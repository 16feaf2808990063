"""Timestamp arithmetic with microsecond precision, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Wide enough to sum microseconds without overflow or precision loss.
MICROS_DECIMAL_TYPE = "decimal(28,0)"

_EPOCH = "1970-01-01"

# Matches a day count, an HH:MM:SS duration or both, each with its own optional sign.
_INTERVAL_PATTERN = (
    r"\A(?=[+-]?\d)(?:([+-]?\d{1,12}) days?(?:,? (?=.)|\z))?"
    r"(?:([+-]?)(\d{1,12}):([0-5]\d):([0-5]\d)(?:\.0+)?)?\z"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(moment: str | date) -> Column:
    """Create a `timestamp_ntz` literal. A plain `lit` would apply the local time zone."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the integer microseconds from `start` to `end`; null if either is null."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from `start` to `end`; null if either is null."""
    return micros_to_minutes(micros_between(start, end))


def total_micros(micros: Column | str) -> Column:
    """Sum integer microseconds exactly; 0 if there are no values.

    A floating-point sum of hours depends on row order, which can change how a tie is rounded, and
    a sum of longs overflows on a hot key. Durations are summed as wide decimals, then converted.
    """
    return F.coalesce(F.sum(_to_column(micros).cast(MICROS_DECIMAL_TYPE)), F.lit(0))


def micros_to_minutes(micros: Column | str) -> Column:
    """Convert microseconds to fractional minutes."""
    return _to_column(micros).cast("double") / MICROS_PER_MINUTE


def micros_to_hours(micros: Column | str) -> Column:
    """Convert microseconds to fractional hours."""
    return _to_column(micros).cast("double") / MICROS_PER_HOUR


def to_micros(moment: Column | str) -> Column:
    """Convert a `timestamp_ntz` to epoch microseconds."""
    return micros_between(timestamp_ntz_lit(_EPOCH), moment)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz`; the inverse of `to_micros`."""
    return timestamp_ntz_lit(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * _to_column(
        micros
    )


def add_seconds(moment: Column | str, seconds: Column | str) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return _to_column(moment) + F.expr("INTERVAL 1 SECOND") * _to_column(seconds)


def add_minutes(moment: Column | str, minutes: int) -> Column:
    """Add a fixed number of minutes, which may be negative, to a timestamp."""
    return add_seconds(moment, F.lit(60 * minutes))


def parse_interval_seconds(text: Column | str) -> Column:
    """The whole seconds of text such as `02:00:00` or `-1 days -02:00:00`; null for other text."""
    text = F.trim(text)

    def extract_long(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract(text, _INTERVAL_PATTERN, group).try_cast("long"), F.lit(0)
        )

    sign = F.when(F.regexp_extract(text, _INTERVAL_PATTERN, 2) == "-", -1).otherwise(1)
    seconds = 86_400 * extract_long(1) + sign * (
        3600 * extract_long(3) + 60 * extract_long(4) + extract_long(5)
    )
    return F.when(text.rlike(_INTERVAL_PATTERN), seconds)


def day_of(moment: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(moment).cast("date")


def day_ceiling(moment: Column | str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its own date."""
    day = day_of(moment)
    return F.when(
        _to_column(moment) > day.cast("timestamp_ntz"), F.date_add(day, 1)
    ).otherwise(day)


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from `start` to `end` inclusive; null if the range is empty."""
    day_diff = F.datediff(end, start)
    offsets = F.when(day_diff >= 0, F.sequence(F.lit(0), day_diff))
    return F.transform(offsets, lambda offset: F.date_add(start, offset))


def month_key(moment: Column | str) -> Column:
    """Format a timestamp or date as `yyyy-MM`. Unlike `date_format`, this uses no time zone."""
    return F.substring_index(day_of(moment).cast("string"), "-", 2)


def year_of_month(month: Column | str) -> Column:
    """Extract the year from a `yyyy-MM` key."""
    return F.substring_index(month, "-", 1).cast("int")
