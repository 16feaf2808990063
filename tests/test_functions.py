"""Edge case tests for column expressions."""

import string
from datetime import date, datetime

from pyspark.sql import functions as F

from fleetmart.functions import flight_ids, times
from fleetmart.functions.logic import first_matching_label, is_true, safe_ratio

VALID_FLIGHT_ID = "050124-BCN-CDG-0042-XY-AAB"
VALUE_COLUMN = "value"


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    """Assert that an expression over the column `value` maps each key of `cases` to its value."""
    df = spark.createDataFrame(
        [(value,) for value in cases], f"{VALUE_COLUMN} {data_type}"
    )
    assert (
        dict(df.select(VALUE_COLUMN, expression(F.col(VALUE_COLUMN))).collect())
        == cases
    )


def test_day_ceiling_rounds_up_except_at_midnight(spark):
    cases = {
        datetime(2024, 1, 31): date(2024, 1, 31),
        datetime(2024, 1, 31, 0, 0, 0, 1): date(2024, 2, 1),
        datetime(1969, 12, 31, 12): date(1970, 1, 1),
        None: None,
    }
    assert_expression_results(spark, times.day_ceiling, cases, "timestamp_ntz")


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst = times.timestamp_ntz_lit("2024-03-10 01:30:00")
    diff_cases = {
        datetime(2024, 3, 10, 3, 30, 0, 7): 2 * times.MICROS_PER_HOUR + 7,
        None: None,
    }
    assert_expression_results(
        spark,
        lambda end: times.micros_between(before_dst, end),
        diff_cases,
        "timestamp_ntz",
    )
    add_cases = {
        3600: datetime(2024, 3, 10, 2, 30),
        -1: datetime(2024, 3, 10, 1, 29, 59),
    }
    assert_expression_results(
        spark, lambda seconds: times.add_seconds(before_dst, seconds), add_cases, "long"
    )


def test_micros_round_trip_is_lossless(spark):
    timestamps = [datetime(1, 1, 1), datetime(2024, 3, 10, 2, 30, 0, 1), datetime.max]
    assert_expression_results(
        spark,
        lambda ts: times.from_micros(times.to_micros(ts)) == ts,
        dict.fromkeys(timestamps, True),
        "timestamp_ntz",
    )


def test_month_key(spark):
    cases = {
        datetime(2024, 2, 29, 23, 59, 59): "2024-02",
        datetime(987, 11, 1): "0987-11",
    }
    assert_expression_results(spark, times.month_key, cases, "timestamp_ntz")


def test_is_well_formed_requires_full_ascii_match(spark):
    invalid_ids = [
        None,
        "",
        VALID_FLIGHT_ID.lower(),
        VALID_FLIGHT_ID + "\n",
        " " + VALID_FLIGHT_ID,
        "٣" + VALID_FLIGHT_ID[1:],
    ]
    assert_expression_results(
        spark,
        flight_ids.is_well_formed,
        {VALID_FLIGHT_ID: True, **dict.fromkeys(invalid_ids, False)},
    )


def test_id_date_parses_day_first_and_infers_century(spark):
    cases = {
        VALID_FLIGHT_ID: date(2024, 1, 5),
        "010168": date(2068, 1, 1),
        "010169": date(1969, 1, 1),
        "290200": date(2000, 2, 29),
        **dict.fromkeys(
            ["310224", "290223", "000124", "011324", "1 0124", "01012", None]
        ),
    }
    assert_expression_results(spark, flight_ids.id_date, cases)


def test_airport_extraction_handles_empty_and_missing_segments(spark):
    cases = {
        VALID_FLIGHT_ID: ["BCN", "CDG"],
        "a--": ["", ""],
        "a-b": ["b", None],
        "": [None, None],
    }
    assert_expression_results(
        spark,
        lambda c: F.array(
            flight_ids.extract_origin(c), flight_ids.extract_destination(c)
        ),
        cases,
    )


def test_ids_within_one_edit_covers_each_edit_type(spark):
    substitution_count = 10 * (len(string.digits) - 1) + 11 * (
        len(string.ascii_uppercase) - 1
    )
    cases = {
        VALID_FLIGHT_ID: 1 + substitution_count,
        VALID_FLIGHT_ID.replace("N", "é"): len(string.ascii_uppercase),
        VALID_FLIGHT_ID.replace("-", "", 1): 1,
        VALID_FLIGHT_ID + "!": 1,
        VALID_FLIGHT_ID.replace("-", "_", 2): 0,
        VALID_FLIGHT_ID + "!!": None,
    }
    assert_expression_results(
        spark,
        lambda flight_id: F.array_size(flight_ids.ids_within_one_edit(flight_id)),
        cases,
    )


def test_conditions_and_ratios_handle_nulls_and_zeros(spark):
    assert_expression_results(
        spark, lambda n: is_true(n > 0), {1: True, 0: False, None: False}, "int"
    )
    assert_expression_results(
        spark,
        lambda n: safe_ratio(F.lit(3), n, per=100),
        {4: 75.0, 0: None, -1: None},
        "int",
    )
    label_cases = {20: "big", 1: "some", 0: None, None: None}
    assert_expression_results(
        spark,
        lambda n: first_matching_label({"big": n > 9, "some": n > 0}),
        label_cases,
        "int",
    )
