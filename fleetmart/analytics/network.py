"""Reports on the route network: airport centrality, earliest arrivals and traffic volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import all_not_null
from fleetmart.functions.times import month_key, add_minutes
from fleetmart.operators.dedup import first_per_id
from fleetmart.operators.joins import salted_join
from fleetmart.operators.pagerank import pagerank
from fleetmart.operators.rows import inline_rows, sum_columns
from fleetmart.operators.skew import find_hot_keys
from fleetmart.records import is_cancelled
from fleetmart.sources.scratch import RollingCheckpoint, materialize

# Minimum time needed to transfer freight between connecting flights.
MIN_CONNECTION_MINUTES = 45

# Sketches of 2^14 registers take at most 16 KiB each and have a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14

_AIRPORT_COLUMNS = ["departureairport", "arrivalairport"]


def compute_airport_pagerank(flights: DataFrame) -> DataFrame:
    """Compute each airport's departure count, arrival count and PageRank over operated flights."""
    routes = materialize(
        first_per_id(flights, "flightid", *_AIRPORT_COLUMNS, "cancelled")
        .filter(
            ~is_cancelled() & (F.col("departureairport") != F.col("arrivalairport"))
        )
        .groupBy(
            F.col("departureairport").alias("source"),
            F.col("arrivalairport").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    endpoints = inline_rows(
        [
            {"airport": F.col("source"), "departures": F.col("weight"), "arrivals": 0},
            {"airport": F.col("target"), "departures": 0, "arrivals": F.col("weight")},
        ]
    )
    traffic = (
        routes.select(endpoints)
        .groupBy("airport")
        .agg(*sum_columns(["departures", "arrivals"]))
    )
    return traffic.join(
        pagerank(routes).withColumnRenamed("node", "airport"), "airport"
    )


def find_earliest_arrivals(flights: DataFrame) -> DataFrame:
    """Find the earliest arrival from the hub per airport and month, using that month's flights.

    The hub is the airport with the most departures. The search runs for all months at once. Each
    iteration adds one leg from the airports whose arrival time just improved, until convergence.
    """
    schedule_cols = ["scheduleddeparture", "scheduledarrival"]
    legs = materialize(
        first_per_id(
            flights, "flightid", *_AIRPORT_COLUMNS, *schedule_cols, "cancelled"
        )
        .filter(all_not_null(*_AIRPORT_COLUMNS) & ~is_cancelled())
        .filter(F.col("scheduledarrival") > F.col("scheduleddeparture"))
        .groupBy(*_AIRPORT_COLUMNS, "scheduleddeparture")
        .agg(
            F.min("scheduledarrival").alias("scheduledarrival"),
            F.count("*").alias("flights"),
        )
        .withColumn("monthid", month_key("scheduleddeparture"))
    )
    departure_counts = legs.groupBy("departureairport").agg(
        F.sum("flights").alias("flights")
    )
    busiest_airport = F.min_by(
        "departureairport", F.struct(-F.col("flights"), "departureairport")
    )
    hub = F.lit(departure_counts.agg(busiest_airport).first()[0]).cast("string")
    legs = legs.filter(F.col("arrivalairport") != hub)
    join_keys = ["monthid", "departureairport"]
    hot_keys = find_hot_keys(legs, join_keys)

    checkpoint = RollingCheckpoint(flights.sparkSession)
    arrivals = checkpoint.store(
        _keep_earliest_arrivals(
            _get_candidate_arrivals(legs.filter(F.col("departureairport") == hub))
        )
    )
    while not arrivals.filter("is_new").isEmpty():
        frontier = arrivals.filter("is_new").select(
            "monthid",
            F.col("airport").alias("departureairport"),
            add_minutes("earliest_arrival", MIN_CONNECTION_MINUTES).alias("ready"),
        )
        onward_legs = salted_join(legs, frontier, join_keys, "inner", hot_keys)
        candidates = _get_candidate_arrivals(
            onward_legs.filter(F.col("scheduleddeparture") >= F.col("ready"))
        )
        arrivals = checkpoint.store(
            _keep_earliest_arrivals(
                candidates.unionByName(arrivals.withColumn("is_new", F.lit(False)))
            )
        )
    return arrivals.select("monthid", "airport", hub.alias("hub"), "earliest_arrival")


def traffic_sketches(flights: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of flights and aircraft per airport and month."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first: sketches ignore empty strings, which must be counted here.
        return F.hll_sketch_agg(
            F.when(all_not_null(col_name), F.xxhash64(col_name)), _SKETCH_PRECISION_BITS
        )

    return (
        flights.filter(all_not_null("departureairport", "scheduleddeparture"))
        .groupBy("departureairport", month_key("scheduleddeparture").alias("monthid"))
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("flightid").alias("flights"),
            build_sketch("aircraftregistration").alias("aircraft"),
        )
    )


def estimate_distinct_traffic(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `traffic_sketches` by airport, month, both, and overall."""
    return sketches.cube("departureairport", "monthid").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("flights")).alias("distinct_flights"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("distinct_aircraft"),
    )


def _get_candidate_arrivals(legs: DataFrame) -> DataFrame:
    return legs.select(
        "monthid",
        F.col("arrivalairport").alias("airport"),
        F.col("scheduledarrival").alias("earliest_arrival"),
        F.lit(True).alias("is_new"),
    )


def _keep_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep the earliest arrival per month and airport, preferring the existing one on ties."""
    earliest = F.min(F.struct("earliest_arrival", "is_new")).alias("earliest")
    earliest_arrivals = arrivals.groupBy("monthid", "airport").agg(earliest)
    return earliest_arrivals.select("monthid", "airport", "earliest.*")
