"""Reports on flight punctuality, turnarounds and delay propagation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import is_true, all_not_null
from fleetmart.functions.times import (
    micros_to_minutes,
    micros_between,
    minutes_between,
    month_key,
    add_minutes,
    total_micros,
)
from fleetmart.operators.dedup import first_per_id
from fleetmart.operators.ordering import (
    key_total,
    max_before,
    previous_row,
    running_sum,
    scan_in_order,
)
from fleetmart.operators.rows import sum_columns
from fleetmart.records import get_flown_flights, is_cancelled

# Maximum delay, inclusive, for a flight to count as on time.
ON_TIME_MINUTES = 15
# Minimum time needed to prepare an aircraft for its next flight.
MIN_TURNAROUND_MINUTES = 30

_FLIGHT_SORT_COLUMNS = ["actualdeparture", "flightid"]


def compute_route_punctuality(flights: DataFrame) -> DataFrame:
    """Compute cancellations, on-time arrivals and exact delay percentiles per route and month.

    Flights are pre-aggregated by delay value and percentiles are derived from cumulative counts,
    which avoids collecting all of a busy route's delays in a single task.
    """
    airport_cols = ["departureairport", "arrivalairport"]
    group_keys = [*airport_cols, "monthid"]
    time_cols = ["scheduleddeparture", "scheduledarrival", "actualarrival"]
    delay = F.when(
        ~is_cancelled(), minutes_between("scheduledarrival", "actualarrival")
    )
    delay_counts = (
        first_per_id(flights, "flightid", *airport_cols, *time_cols, "cancelled")
        .filter(all_not_null(*airport_cols, "scheduleddeparture"))
        .groupBy(
            *airport_cols,
            month_key("scheduleddeparture").alias("monthid"),
            delay.alias("delay"),
        )
        .agg(
            F.count("*").alias("planned"),
            F.count_if(is_cancelled()).alias("cancellations"),
            F.count(delay).alias("measured"),
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("in_all"), F.col("delay"))
        )

    cumulative_counts = scan_in_order(
        delay_counts,
        group_keys,
        ["delay"],
        so_far=running_sum("measured"),
        in_all=key_total("measured"),
    )
    on_time_count = F.when(
        F.col("delay") <= ON_TIME_MINUTES, F.col("measured")
    ).otherwise(0)
    return cumulative_counts.groupBy(*group_keys).agg(
        *sum_columns(["planned", "cancellations", "measured"]),
        F.sum(on_time_count).alias("on_time"),
        percentile(50).alias("median_delay"),
        percentile(90).alias("p90_delay"),
    )


def rank_delay_causes(flights: DataFrame) -> DataFrame:
    """Rank each airport's delay codes by total delay minutes, with their cumulative share."""
    time_cols = ["scheduleddeparture", "actualdeparture"]
    total_delay = total_micros(micros_between(*time_cols))
    causes = (
        first_per_id(flights, "flightid", "departureairport", "delaycode", *time_cols)
        .filter(all_not_null("departureairport", "delaycode"))
        .filter(F.col("actualdeparture") > F.col("scheduleddeparture"))
        .groupBy("departureairport", "delaycode")
        .agg(
            F.count("*").alias("delays"),
            total_delay.alias("lost"),
            (-total_delay).alias("worst_first"),
        )
    )
    ranked = scan_in_order(
        causes,
        ["departureairport"],
        ["worst_first", "delaycode"],
        place=running_sum(F.lit(1)),
        so_far=running_sum("lost"),
        in_all=key_total("lost"),
    )
    return ranked.select(
        "departureairport",
        "delaycode",
        "delays",
        micros_to_minutes("lost").alias("delayedminutes"),
        F.col("place").cast("int"),
        (F.col("so_far").cast("double") / F.col("in_all").cast("double")).alias(
            "cumulative_share"
        ),
    )


def estimate_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 departure delays per airport and overall (null airport).

    Each estimate is an observed delay with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    delay = minutes_between("scheduleddeparture", "actualdeparture")
    estimates = F.percentile_approx("delay", list(quantiles.values()), accuracy)
    return (
        flights.filter(
            all_not_null("departureairport", "scheduleddeparture", "actualdeparture")
        )
        .filter(~is_cancelled())
        .select("departureairport", delay.alias("delay"))
        .rollup("departureairport")
        .agg(
            F.count("*").alias("measured"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def compute_turnarounds(flights: DataFrame) -> DataFrame:
    """Compute the ground time before each flight, excluding each aircraft's first flight.

    `status` is 'overlap' if the flight departed before the previous one landed, 'turn' if it
    departed from the previous arrival airport, and otherwise 'break', which suggests a missing leg.
    """
    legs = scan_in_order(
        get_flown_flights(flights, "departureairport", "arrivalairport"),
        ["aircraftid"],
        _FLIGHT_SORT_COLUMNS,
        previous=previous_row("flightid", "actualarrival", "arrivalairport"),
    )
    ground_minutes = minutes_between("previous.actualarrival", "actualdeparture")
    status = (
        F.when(ground_minutes < 0, "overlap")
        .when(F.col("previous.arrivalairport") == F.col("departureairport"), "turn")
        .otherwise("break")
    )
    return legs.filter(all_not_null("previous")).select(
        "flightid",
        "aircraftid",
        F.col("previous.flightid").alias("previous_flightid"),
        ground_minutes.alias("ground_minutes"),
        status.alias("status"),
    )


def find_delay_chains(flights: DataFrame) -> DataFrame:
    """Find chains of delays that propagate across an aircraft's consecutive flights.

    A late flight is a knock-on delay if the previous flight was also late and reached its departure
    airport too late for the minimum turnaround. Any other late flight is a root delay. Returns one
    row per root delay with at least one knock-on delay.
    """
    is_late = is_true(
        F.col("actualdeparture") > add_minutes("scheduleddeparture", ON_TIME_MINUTES)
    )
    flown_flights = get_flown_flights(
        flights, "scheduleddeparture", "departureairport", "arrivalairport", "delaycode"
    )
    legs = scan_in_order(
        flown_flights.withColumn("late", is_late),
        ["aircraftid"],
        _FLIGHT_SORT_COLUMNS,
        previous=previous_row("late", "actualarrival", "arrivalairport"),
    )
    is_knock_on = is_true(
        F.col("previous.late")
        & (F.col("previous.arrivalairport") == F.col("departureairport"))
        & (
            add_minutes("previous.actualarrival", MIN_TURNAROUND_MINUTES)
            > F.col("scheduleddeparture")
        )
    )
    late_legs = legs.filter("late").select(
        "aircraftid",
        *_FLIGHT_SORT_COLUMNS,
        "delaycode",
        is_knock_on.alias("knock_on"),
        micros_between("scheduleddeparture", "actualdeparture").alias("delay"),
    )
    root_flight = F.when(
        ~F.col("knock_on"), F.struct(*_FLIGHT_SORT_COLUMNS, "delaycode")
    )
    return (
        scan_in_order(
            late_legs,
            ["aircraftid"],
            _FLIGHT_SORT_COLUMNS,
            root=max_before(root_flight),
        )
        .filter("knock_on")
        .groupBy(
            F.col("root.flightid").alias("root_flightid"),
            F.col("root.delaycode").alias("root_delaycode"),
            "aircraftid",
        )
        .agg(
            (F.count("*") + 1).alias("legs"),
            micros_to_minutes(total_micros("delay")).alias("knock_on_minutes"),
        )
    )
