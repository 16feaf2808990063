"""Reports built on the daily utilization fact table.

The fact table has at most one row per aircraft and day, so the size of a per-aircraft window
partition is bounded by the number of days, regardless of flight volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.logic import is_true, all_not_null, safe_ratio
from fleetmart.functions.times import date_range, month_key, year_of_month
from fleetmart.operators.daily import fill_missing_days
from fleetmart.operators.joins import lookup_join, salted_join
from fleetmart.operators.rows import sum_columns, union_all
from fleetmart.operators.skew import find_hot_keys
from fleetmart.sources.scratch import materialize
from fleetmart.star.dimensions import with_aircraft_type
from fleetmart.star.model import UTILIZATION

# A rate must exceed its alert level by this margin, so floating-point error cannot trigger alerts.
_ALERT_MARGIN = 1e-6


def aggregate_monthly_utilization(fact_df: DataFrame) -> DataFrame:
    """Sum the measures and count the fact rows per aircraft and month."""
    return fact_df.groupBy("aircraftid", month_key("timeid").alias("monthid")).agg(
        F.count("*").alias("aircraft_days"), *sum_columns(UTILIZATION.measure_names)
    )


def rollup(fact_df: DataFrame, fleet_df: DataFrame) -> DataFrame:
    """Compute all-time, yearly and monthly totals at the fleet, manufacturer and model levels.

    Grouping columns that are not part of a row's grouping set are null.
    """
    type_levels = [[], ["manufacturer"], ["manufacturer", "model"]]
    time_levels = [[], ["y"], ["y", "monthid"]]
    grouping_sets = [
        type_cols + time_cols for type_cols in type_levels for time_cols in time_levels
    ]
    return (
        with_aircraft_type(aggregate_monthly_utilization(fact_df), fleet_df)
        .withColumn("y", year_of_month("monthid"))
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            F.count_distinct("aircraftid").alias("aircraft"),
            *sum_columns(["aircraft_days", *UTILIZATION.measure_names]),
        )
    )


def compute_dispatch_reliability(fact_df: DataFrame) -> DataFrame:
    """Compute delays and cancellations per 100 planned flights and the prior month's delay rate."""
    planned = F.col("flightcycles") + F.col("cancellations")
    rates_df = aggregate_monthly_utilization(fact_df).select(
        "aircraftid",
        "monthid",
        planned.alias("planned"),
        safe_ratio(F.col("delays"), planned, per=100).alias("delay_rate"),
        safe_ratio(F.col("cancellations"), planned, per=100).alias("cancellation_rate"),
        safe_ratio(F.col("delayedminutes"), F.col("delays")).alias("minutes_per_delay"),
    )
    month_index = 12 * year_of_month("monthid") + F.substring("monthid", -2, 2).cast(
        "int"
    )
    prev_month_window = (
        Window.partitionBy("aircraftid").orderBy(month_index).rangeBetween(-1, -1)
    )
    return rates_df.withColumn(
        "previous_delay_rate", F.first("delay_rate").over(prev_month_window)
    )


def availability(
    fact_df: DataFrame,
    downtime_df: DataFrame,
    periods_df: DataFrame,
    fleet_df: DataFrame,
) -> DataFrame:
    """Compute availability and utilization per in-service day, by aircraft type and month.

    Only observed days are counted: those with a flight for any aircraft in `fact_df`. An aircraft
    is counted on every observed day within its service periods (`periods_df`), even when idle.
    Aircraft without a valid period fall back to their first and last dates in the fact table.
    `downtime_df` is the output of `compute_daily_downtime`.
    """
    keys = UTILIZATION.key_names
    measures = ["flighthours", "flightcycles", "down"]
    observed_df = fact_df.filter(
        F.col("flightcycles") + F.col("cancellations") > 0
    ).select("timeid")
    min_day, max_day = (
        observed_df.select(agg_fn("timeid")).scalar() for agg_fn in (F.min, F.max)
    )
    valid_periods_df = periods_df.filter(
        F.col("entrydate") <= F.coalesce("retirementdate", "entrydate")
    ).select(
        F.col("aircraftregistration").alias("aircraftid"), "entrydate", "retirementdate"
    )
    inferred_periods_df = fact_df.groupBy("aircraftid").agg(
        F.min("timeid"), F.max("timeid")
    )
    date_spine_df = (
        valid_periods_df.filter(all_not_null("aircraftid"))
        .union(inferred_periods_df.join(valid_periods_df, "aircraftid", "left_anti"))
        .select(
            "aircraftid",
            F.greatest("entrydate", min_day),
            F.least("retirementdate", max_day),
        )
        .toDF("aircraftid", "first_day", "last_day")
        .select(
            "aircraftid", F.explode(date_range("first_day", "last_day")).alias("timeid")
        )
    )
    aircraft_days_df = lookup_join(
        date_spine_df, observed_df.distinct(), ["timeid"], "inner"
    )
    monthly_df = (
        union_all([aircraft_days_df.withColumn("days", F.lit(1)), fact_df, downtime_df])
        .groupBy(*keys)
        .agg(F.max("days").alias("days"), *sum_columns(measures))
        .filter(all_not_null("days"))
        .groupBy("aircraftid", month_key("timeid").alias("monthid"))
        .agg(*sum_columns(["days", *measures]))
    )
    days_in_service = F.col("days") - F.col("down")
    return (
        with_aircraft_type(monthly_df.fillna(0), fleet_df)
        .groupBy("manufacturer", "model", "monthid")
        .agg(F.count("*").alias("aircraft"), *sum_columns(["days", *measures]))
        .select(
            "manufacturer",
            "model",
            "monthid",
            "aircraft",
            days_in_service.alias("days_in_service"),
            (days_in_service / F.col("days")).alias("availability"),
            safe_ratio(F.col("flighthours"), days_in_service).alias("hours_per_day"),
            safe_ratio(F.col("flightcycles"), days_in_service).alias("cycles_per_day"),
        )
    )


def compute_rolling_utilization(fact_df: DataFrame) -> DataFrame:
    """Fill date gaps per aircraft, then add rolling 7- and 28-day hours and cumulative cycles."""
    aircraft_window = Window.partitionBy("aircraftid").orderBy("timeid")

    def rolling_sum(col_name: str, frame_start: int) -> Column:
        return F.sum(col_name).over(aircraft_window.rowsBetween(frame_start, 0))

    return fill_missing_days(
        fact_df, "aircraftid", ["flighthours", "flightcycles"]
    ).withColumns(
        {
            "hours_7d": rolling_sum("flighthours", -6),
            "hours_28d": rolling_sum("flighthours", -27),
            "cycles_to_date": rolling_sum("flightcycles", Window.unboundedPreceding),
        }
    )


def find_idle_periods(fact_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` between an aircraft's flight days, with event counts."""
    has_flights = F.col("flightcycles") > 0
    flight_day = F.when(has_flights, F.col("timeid"))
    aircraft_window = Window.partitionBy("aircraftid").orderBy("timeid")
    prev_flight_day = F.max(flight_day).over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_on_idle_days(col_name: str) -> Column:
        return F.sum(F.when(has_flights, 0).otherwise(F.col(col_name)))

    return (
        fact_df.withColumn("first_day", F.date_add(prev_flight_day, 1))
        .groupBy("aircraftid", "first_day")
        .agg(
            F.date_sub(F.max(flight_day), 1).alias("last_day"),
            F.datediff(F.max(flight_day), "first_day").alias("idle_days"),
            sum_on_idle_days("scheduledoutofservice").alias("scheduled_events"),
            sum_on_idle_days("unscheduledoutofservice").alias("unscheduled_events"),
            sum_on_idle_days("cancellations").alias("cancellations"),
        )
        .filter(F.col("idle_days") >= min_days)
    )


def compute_reliability_alerts(
    fact_df: DataFrame, fleet_df: DataFrame, num_stddevs: float = 2
) -> DataFrame:
    """Compute each aircraft's monthly unscheduled events per 100 cycles and flag high outliers.

    Peers are the other aircraft of the same type that flew that month. The alert level is their
    mean rate plus `num_stddevs` sample standard deviations. Both statistics are derived from the
    group sums minus the aircraft's own contribution (leave-one-out). Rates are centered on the
    group median first to avoid catastrophic cancellation when an outlier is subtracted.
    """
    group_cols = ["manufacturer", "model", "monthid"]
    rate = safe_ratio(F.col("unscheduledoutofservice"), F.col("flightcycles"), per=100)
    active_months_df = aggregate_monthly_utilization(fact_df).filter(
        F.col("flightcycles") > 0
    )
    rates_df = materialize(
        with_aircraft_type(active_months_df, fleet_df).select(
            "aircraftid", "monthid", "manufacturer", "model", rate.alias("event_rate")
        )
    )
    hot_keys = find_hot_keys(rates_df, group_cols)
    medians_df = rates_df.groupBy(*group_cols).agg(
        F.percentile_approx("event_rate", 0.5).alias("centre")
    )
    offset = F.col("event_rate") - F.col("centre")
    group_stats_df = (
        salted_join(rates_df, medians_df, group_cols, hot=hot_keys)
        .groupBy(*group_cols, "centre")
        .agg(
            (F.count("*") - 1).alias("peers"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squares"),
        )
    )
    num_peers = F.col("peers")
    mean = (F.col("offsets") - offset) / num_peers
    variance = (F.col("squares") - offset * offset - num_peers * mean * mean) / (
        num_peers - 1
    )
    alert_level = (
        F.col("centre") + mean + num_stddevs * F.sqrt(F.greatest(variance, F.lit(0.0)))
    )
    return (
        salted_join(rates_df, group_stats_df, group_cols, hot=hot_keys)
        .select(
            *rates_df.columns,
            "peers",
            F.when(num_peers >= 2, alert_level).alias("alert_level"),
        )
        .withColumn(
            "alert", is_true(F.col("event_rate") - F.col("alert_level") > _ALERT_MARGIN)
        )
    )
