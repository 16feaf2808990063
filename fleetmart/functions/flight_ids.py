"""Reading flight ids such as `050124-BCN-CDG-0042-XY-AAB`.

An id joins the day (day, month, year), origin, destination, flight number and registration.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format mask: 9 matches an ASCII digit and A matches an uppercase ASCII letter.
FLIGHT_ID_FORMAT = "999999-AAA-AAA-9999-AA-AAA"
_ALPHABETS = {"9": string.digits, "A": string.ascii_uppercase, "-": "-"}
_FLIGHT_ID_PATTERN = (
    r"\A" + FLIGHT_ID_FORMAT.replace("9", "[0-9]").replace("A", "[A-Z]") + r"\z"
)

# Two-digit years at or above the pivot are parsed as 19xx.
_CENTURY_PIVOT = "69"


def is_well_formed(flight_id: Column) -> Column:
    """Return whether the entire string matches the flight ID format; false for null."""
    return F.coalesce(flight_id.rlike(_FLIGHT_ID_PATTERN), F.lit(False))


def id_date(flight_id: Column) -> Column:
    """Parse the first six characters as a `ddMMyy` date; null if they are not a valid date."""
    day, month, year = (F.substring(flight_id, start, 2) for start in (1, 3, 5))
    century = F.when(year >= _CENTURY_PIVOT, "19").otherwise("20")
    iso_date = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(flight_id.rlike(r"\A[0-9]{6}"), iso_date.try_cast("date"))


def extract_origin(flight_id: Column) -> Column:
    """Extract the origin airport (second hyphen-separated field); null if missing."""
    return F.get(F.split(flight_id, "-", 3), 1)


def extract_destination(flight_id: Column) -> Column:
    """Extract the destination airport (third hyphen-separated field); null if missing."""
    return F.get(F.split(flight_id, "-", 4), 2)


def tidied(flight_id: Column) -> Column:
    """Normalize a flight ID by trimming spaces and uppercasing ASCII letters only."""
    return F.translate(
        F.trim(flight_id), string.ascii_lowercase, string.ascii_uppercase
    )


def ids_within_one_edit(text: Column) -> Column:
    """Return all well-formed IDs within a Levenshtein distance of 1 from `text`.

    The format allows at most a few hundred candidates, so enumerating them turns fuzzy matching
    into an equi-join.
    """
    positions = [
        pos
        for pos, symbol in enumerate(FLIGHT_ID_FORMAT, 1)
        for _ in _ALPHABETS[symbol]
    ]
    chars = "".join(_ALPHABETS[symbol] for symbol in FLIGHT_ID_FORMAT)
    length_diff = F.length(text) - len(FLIGHT_ID_FORMAT)
    insertions_or_substitutions = F.transform(
        F.from_json(F.lit(str(positions)), "array<int>"),
        lambda pos, i: F.overlay(
            text, F.substring(F.lit(chars), i + 1, 1), pos, length_diff + 1
        ),
    )
    deletions = F.transform(
        F.sequence(F.lit(1), F.lit(len(FLIGHT_ID_FORMAT) + 1)),
        lambda pos: F.overlay(text, F.lit(""), pos, 1),
    )
    candidates = F.when(length_diff.isin(-1, 0), insertions_or_substitutions).when(
        length_diff == 1, deletions
    )
    return F.array_distinct(F.filter(candidates, is_well_formed))
