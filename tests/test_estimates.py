"""Check that approximate and iterative reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from fleetmart.analytics import jobs as analytics
from fleetmart.analytics.network import find_earliest_arrivals
from fleetmart.analytics.sql import DEDUPLICATED_FLIGHTS
from fleetmart.quality.jobs import approx_dominant_keys
from fleetmart.quality.profiles import KEY_COLUMNS
from fleetmart.schemas import FLIGHTS
from tests.compare import as_tuples, assert_rows_equal, run_sql
from tests.rows import at, flight, read_source_rows, table

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_traffic_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT departureairport, strftime(scheduleddeparture, '%Y-%m') AS monthid, count(*),
               count(DISTINCT flightid), count(DISTINCT aircraftregistration)
        FROM flights WHERE departureairport IS NOT NULL AND scheduleddeparture IS NOT NULL
        GROUP BY CUBE (departureairport, monthid) HAVING count(*) > 0
        """,
    )
    estimated = as_tuples(analytics.approx_distinct_traffic(spark, data_dir))
    for estimate, expected in zip(estimated, as_tuples(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for row in read_source_rows(data_dir, FLIGHTS):
        required_values = (
            row["departureairport"],
            row["scheduleddeparture"],
            row["actualdeparture"],
        )
        if None not in required_values and not row["cancelled"]:
            for group in (required_values[0], None):
                delays[group].append(
                    (required_values[2] - required_values[1]) / timedelta(minutes=1)
                )
    actual = as_tuples(analytics.approx_delay_quantiles(spark, data_dir))
    assert Counter(row[0] for row in actual) == Counter(delays.keys())
    for airport, delay_count, *estimates in actual:
        observed = sorted(delays[airport])
        assert delay_count == len(observed) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(observed, estimate)
            upper_rank = bisect_right(observed, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * delay_count
            assert upper_rank >= (quantile - 0.005) * delay_count


def test_dominant_keys_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    reported = {
        row[:3]: row[3:] for row in as_tuples(approx_dominant_keys(spark, data_dir))
    }
    for name, columns in KEY_COLUMNS.items():
        rows = read_source_rows(data_dir, name)
        for column in columns:
            counts = Counter(row[column] for row in rows if row[column] is not None)
            non_null_count = counts.total()
            for value, count in counts.items():
                actual = reported.pop((name, column, value), None)
                if actual is None:
                    assert count < 0.01 * non_null_count
                else:
                    assert count >= 0.005 * non_null_count
                    assert actual == (
                        non_null_count,
                        pytest.approx(count, abs=0.005 * non_null_count),
                    )
    assert not reported


def test_airport_scores_solve_the_pagerank_equations(spark, data_dir):
    legs = as_tuples(
        run_sql(
            data_dir,
            f"""SELECT departureairport, arrivalairport FROM ({DEDUPLICATED_FLIGHTS})
                WHERE cancelled IS NOT TRUE AND departureairport <> arrivalairport""",
        )
    )
    index = {
        airport: n
        for n, airport in enumerate({endpoint for leg in legs for endpoint in leg})
    }
    flight_counts = np.zeros((len(index), len(index)), int)
    for origin, destination in legs:
        flight_counts[index[origin], index[destination]] += 1
    transition_matrix = np.where(
        flight_counts.any(axis=1, keepdims=True), flight_counts, 1.0
    )
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T, np.full(len(index), 0.15)
    )
    columns = (
        flight_counts.sum(axis=1),
        flight_counts.sum(axis=0),
        scores / max(len(index), 1),
    )
    expected = zip(index, *(column.tolist() for column in columns), strict=True)
    assert_rows_equal(analytics.airport_network_rank(spark, data_dir), expected)


def test_earliest_arrival_prefers_tight_connections_over_later_direct_flight(spark):
    def make_leg(origin, destination, departure_hour, arrival_hour):
        return flight(
            departure_hour,
            arrival_hour,
            departureairport=origin,
            arrivalairport=destination,
        )

    connecting_legs = [make_leg(f"A{n}", f"A{n + 1}", n, n + 0.25) for n in range(8)]
    other_legs = [
        make_leg("A0", "A8", 20, 21),
        make_leg("A0", "A8", 22, 23),
        make_leg("A1", "MISSED", 0.99, 2),
    ]
    arrivals_df = find_earliest_arrivals(
        table(spark, FLIGHTS, connecting_legs + other_legs)
    )
    assert_rows_equal(
        arrivals_df, [("2024-01", f"A{n + 1}", "A0", at(n + 0.25)) for n in range(8)]
    )
