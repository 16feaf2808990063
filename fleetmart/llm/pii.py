"""Detect personally identifiable information (PII) using built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context keywords raise or lower their scores. The patterns use possessive quantifiers and start only
at the beginning of a run of same-class characters. This does not change the matches, but keeps the
runtime linear and the stack depth constant on inputs such as a million digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import let

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"

# Country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


@dataclass(frozen=True)
class Recognizer:
    """The pattern, validator and scoring rules for one kind of PII."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    """The base score of a validated span with no context keyword nearby."""
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()
    marks: str = "0123456789"
    """Prefilter characters. Every match contains one, so texts without any are skipped."""


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum."""

    def weight_digit(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(number)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an IBAN, with or without spaces, passes the ISO 7064 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _is_card(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(14, 19) & passes_luhn(number)


def _is_phone(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(10, 15)


def _is_ipv4_address(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_issuable_ssn(number: Column) -> Column:
    return ~number.rlike("^(000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    alternatives = "|".join(
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{alternatives})(?![A-Za-z0-9])"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        score=0.8,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        marks="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        score=0.7,
        supporting=("ip", "address", "host", "server", "client"),
        doubting=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        score=0.7,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        doubting=("order", "serial", "tracking"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        score=0.7,
        supporting=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        marks="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        passes_mod97,
        score=0.8,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issuable_ssn,
        score=0.3,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=("order", "part", "serial"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        score=0.3,
        supporting=("phone", "tel", "call", "mobile", "fax"),
        doubting=("order", "part", "serial"),
    ),
)


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `spans` with the `kind`, `start`, `end` and `score` of each match, without a shuffle.

    Offsets are zero-based and counted in code points, and ends are exclusive. Spans are sorted by
    start, then by recognizer order. Each kind yields its leftmost non-overlapping matches, minus
    those that fail validation; different kinds may overlap. At the default `min_score`, `ssn` and
    `local_phone` need a supporting keyword nearby, while the other kinds are kept even when a
    negative keyword lowers their score.

    Each row is processed independently, including duplicates. Null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    all_spans = F.concat(
        *(_spans(text, recognizer, rank) for rank, recognizer in enumerate(recognizers))
    )
    accepted_spans = F.sort_array(
        F.filter(all_spans, lambda span: span["score"] >= min_score)
    )
    return documents.withColumn(
        "spans",
        F.transform(
            accepted_spans,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
            ),
        ),
    )


def _spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated spans for one recognizer.

    Spark returns the matched text but not its offset. Splitting on the same pattern yields the gaps
    between matches, whose lengths determine the offsets and whose edges provide the context.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.confirms(matches[index]), span)

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(
            F.transform(let(offset_deltas, _cumulative_sums), build_span)
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    gap_texts = F.split(text, recognizer.pattern)
    spans = let(
        candidates,
        lambda matches: F.when(
            F.size(matches) > 0,
            let(gap_texts, lambda gaps: locate_matches(matches, gaps)),
        ),
    )
    passes_prefilter = F.exists(
        F.lit(list(recognizer.marks)), lambda char: F.contains(text, char)
    )
    return F.coalesce(F.when(passes_prefilter, spans), F.array().cast(_SPANS_SCHEMA))


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(before, context_size), F.left(after, context_size)
    )
    score = F.lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if keywords:
            alternatives = "|".join(rf"\Q{word}\E" for word in keywords)
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{alternatives})\b"), adjustment
            ).otherwise(0.0)
    return F.least(F.round(score, 2), F.lit(1.0))


def _cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array.

    Appending copies the array, so the sums are built in chunks of sqrt(n) elements.
    """

    def append_chunk_sums(summed_chunks: Column, chunk: Column) -> Column:
        sums = F.aggregate(
            chunk,
            F.slice(F.element_at(summed_chunks, -1), -1, 1),
            lambda acc, number: F.concat(acc, F.array(F.element_at(acc, -1) + number)),
        )
        return F.concat(summed_chunks, F.array(F.slice(sums, 2, F.size(chunk))))

    chunk_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    chunk_starts = F.sequence(F.lit(1), F.size(numbers), chunk_size)
    chunks = F.transform(
        chunk_starts, lambda start: F.slice(numbers, start, chunk_size)
    )
    initial_value = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    return F.slice(
        F.flatten(F.aggregate(chunks, initial_value, append_chunk_sums)),
        2,
        F.size(numbers),
    )
