"""Predictions for upcoming flights.

Each model is trained on flights scheduled before a cutoff and scores the rest using only their
schedule data. Actual outcomes are returned alongside the predictions for evaluation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.logic import one_if, all_not_null
from fleetmart.functions.times import day_of, minutes_between, timestamp_ntz_lit
from fleetmart.learning.logistic import fit_logistic_model
from fleetmart.operators.daily import fill_missing_days
from fleetmart.operators.dedup import first_per_id
from fleetmart.operators.joins import salted_join
from fleetmart.operators.skew import find_hot_keys
from fleetmart.records import is_cancelled, is_delayed
from fleetmart.sources.scratch import materialize

# Prior weight, in flights, for smoothing a group's delay rate towards the overall rate.
_PRIOR_FLIGHTS = 30

# Minimum number of training flights required to use a route's own median duration.
_MIN_ROUTE_FLIGHTS = 3
_MEDIAN_ACCURACY = 1000

# Daily departure counts are capped at this many Poisson standard deviations above the median.
_SURGE_DEVIATIONS = 3


def delay_probabilities(flights: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each upcoming flight gets a delay code.

    A logistic regression uses the time of day, the weekday and the historical delay rates of the
    flight's two airports and its aircraft. The rates use leave-one-out target encoding to avoid
    leaking a training flight's own label. Unseen airports and aircraft get the overall rate.
    """
    categorical_cols = ["departureairport", "arrivalairport", "aircraftregistration"]
    scheduled_df = materialize(
        first_per_id(
            flights, "flightid", "scheduleddeparture", *categorical_cols, "delaycode"
        )
        .filter(all_not_null("scheduleddeparture"))
        .select(
            "flightid",
            "scheduleddeparture",
            *categorical_cols,
            is_delayed().alias("delayed"),
        )
    )
    is_train = _is_before_cutoff(cutoff)
    total_count, delayed_count = (
        scheduled_df.filter(is_train).agg(F.count("*"), F.count_if("delayed")).first()
    )
    overall_rate = (delayed_count + 1) / (total_count + 2)

    features_df = scheduled_df
    for col_name in categorical_cols:
        delay_stats_df = materialize(
            scheduled_df.filter(is_train)
            .groupBy(col_name)
            .agg(F.count("*").alias("seen"), F.count_if("delayed").alias("late"))
        )
        smoothed_delays = (
            F.col("late")
            - one_if(is_train & F.col("delayed"))
            + _PRIOR_FLIGHTS * overall_rate
        )
        smoothed_flights = F.col("seen") - one_if(is_train) + _PRIOR_FLIGHTS
        rate = F.coalesce(smoothed_delays / smoothed_flights, F.lit(overall_rate))
        features_df = salted_join(
            features_df,
            delay_stats_df,
            [col_name],
            hot=find_hot_keys(scheduled_df, [col_name]),
        )
        features_df = features_df.withColumn(
            f"{col_name}_odds", F.log(rate / (1 - rate))
        ).drop("seen", "late")

    hour = F.hour("scheduleddeparture")
    weekday = F.weekday(day_of("scheduleddeparture"))
    features = [
        hour,
        (hour - 12) ** 2,
        *(weekday == day for day in range(1, 7)),
        *(F.col(f"{col_name}_odds") for col_name in categorical_cols),
    ]
    features_df = materialize(features_df.drop(*categorical_cols))
    probability = fit_logistic_model(
        features_df.filter(is_train), F.col("delayed"), features
    )
    return features_df.filter(~is_train).select(
        "flightid", "delayed", probability.alias("probability")
    )


def duration_estimates(flights: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the actual duration of each upcoming flight.

    Schedules are padded and ignore the prevailing wind, so the estimate is the route's historical
    median duration in that direction. Routes with too little history fall back to the scheduled
    duration scaled by the median actual-to-scheduled ratio. Medians are approximated with
    bounded-size sketches, with a relative rank error of at most 0.001.
    """
    route_cols = ["departureairport", "arrivalairport"]
    scheduled_cols = ["scheduleddeparture", "scheduledarrival"]
    actual_cols = ["actualdeparture", "actualarrival"]
    durations_df = materialize(
        first_per_id(
            flights, "flightid", *route_cols, *scheduled_cols, *actual_cols, "cancelled"
        )
        .filter(~is_cancelled())
        .select(
            "flightid",
            *route_cols,
            "scheduleddeparture",
            minutes_between(*scheduled_cols).alias("scheduled_minutes"),
            minutes_between(*actual_cols).alias("actual_minutes"),
        )
        .filter((F.col("scheduled_minutes") > 0) & (F.col("actual_minutes") > 0))
    )
    train_df = durations_df.filter(_is_before_cutoff(cutoff))
    median_duration = _approx_median(F.col("actual_minutes"))
    has_min_flights = F.count("*") >= _MIN_ROUTE_FLIGHTS
    routes_df = materialize(
        train_df.groupBy(*route_cols).agg(
            F.when(has_min_flights, median_duration).alias("usual")
        )
    )
    duration_ratio = F.col("actual_minutes") / F.col("scheduled_minutes")
    median_ratio = F.coalesce(
        train_df.select(_approx_median(duration_ratio)).scalar(), F.lit(1.0)
    )
    estimate = F.coalesce("usual", F.col("scheduled_minutes") * median_ratio)
    return salted_join(
        durations_df.filter(~_is_before_cutoff(cutoff)), routes_df, route_cols
    ).select(
        "flightid",
        "scheduled_minutes",
        "actual_minutes",
        estimate.alias("predicted_minutes"),
    )


def forecast_departures(
    flights: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return actual and forecast daily departures per known airport for `horizon_days` from cutoff.

    Schedules repeat weekly, so the forecast is the airport's mean for that weekday since it first
    appeared, including days without flights. High outliers are capped before averaging. An airport
    with no history for a weekday falls back to its mean over all days.
    """
    airport_col = "departureairport"
    end_date = cutoff + timedelta(horizon_days)
    counts_df = (
        first_per_id(flights, "flightid", airport_col, "scheduleddeparture")
        .filter(all_not_null(airport_col) & _is_before_cutoff(end_date))
        .groupBy(airport_col, day_of("scheduleddeparture").alias("timeid"))
        .agg(F.count("*").alias("departures"))
    )
    daily_df = fill_missing_days(counts_df, airport_col, ["departures"], until=end_date)
    train_departures = F.when(F.col("timeid") < cutoff, F.col("departures"))
    weekday_window = Window.partitionBy(airport_col, F.weekday("timeid"))
    upper_bound = F.ceil(
        F.col("median") + _SURGE_DEVIATIONS * F.sqrt(F.col("median") + 1)
    )
    capped = F.when(train_departures > upper_bound, upper_bound).otherwise(
        train_departures
    )
    forecast = F.coalesce(
        F.avg(capped).over(weekday_window),
        F.avg(capped).over(Window.partitionBy(airport_col)),
    )
    return (
        daily_df.withColumn("median", F.median(train_departures).over(weekday_window))
        .select(airport_col, "timeid", "departures", forecast.alias("forecast"))
        .filter((F.col("timeid") >= cutoff) & all_not_null("forecast"))
    )


def _is_before_cutoff(cutoff: date) -> Column:
    return F.col("scheduleddeparture") < timestamp_ntz_lit(cutoff)


def _approx_median(column: Column) -> Column:
    return F.percentile_approx(column, 0.5, _MEDIAN_ACCURACY)
