"""Aircraft-level models: failure risk, usage clustering and daily anomaly detection."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.logic import one_if, all_not_null
from fleetmart.functions.times import (
    day_of,
    micros_to_hours,
    micros_between,
    total_micros,
)
from fleetmart.learning.logistic import fit_logistic_model
from fleetmart.operators.joins import salted_join
from fleetmart.operators.ordering import running_sum, scan_in_order
from fleetmart.operators.rows import sum_columns, union_all
from fleetmart.records import get_flown_flights, is_delayed
from fleetmart.session import run_concurrently
from fleetmart.sources.scratch import materialize
from fleetmart.star.dimensions import with_aircraft_type
from fleetmart.star.model import UTILIZATION

# The kinds of maintenance event that take an aircraft out of service without warning.
SERIOUS_KINDS = ("AircraftOnGround", "Safety")

_RISK_FEATURES = ("flights", "serious_events", "technical_delays", "reports")
_LOOKBACK_WEEKS = 4

_KMEANS_NUM_INITS = 3
_KMEANS_MAX_ITERATIONS = 200
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def predict_weekly_risk(
    flights: DataFrame, events: DataFrame, logbook: DataFrame, cutoff: date
) -> DataFrame:
    """Predict weekly serious-event risk from `cutoff` on, for aircraft active the previous week.

    A logistic regression is trained on earlier weeks. Its features are an aircraft's flights,
    serious events, technical delays and fault reports: last week's counts, plus four-week and
    all-time weekly averages. Nothing leaks from the target week. Weeks start on Monday and must
    end within the period covered by the flight records.
    """
    weekly_df = _aggregate_weekly_features(flights, events, logbook)
    aircraft_window = Window.partitionBy("aircraftid").orderBy(F.unix_date("week"))
    lookback_window = aircraft_window.rangeBetween(-7 * (_LOOKBACK_WEEKS - 1), 0)
    weeks_observed = F.datediff("week", F.min("week").over(aircraft_window)) / 7 + 1
    recent_weeks = F.least(weeks_observed, F.lit(_LOOKBACK_WEEKS))
    features = {}
    for feature in _RISK_FEATURES:
        features[f"{feature}_last"] = F.col(feature)
        features[f"{feature}_recent"] = (
            F.sum(feature).over(lookback_window) / recent_weeks
        )
        features[f"{feature}_usual"] = (
            F.sum(feature).over(aircraft_window) / weeks_observed
        )

    next_week_events = F.coalesce(
        F.sum("serious_events").over(aircraft_window.rangeBetween(7, 7)), F.lit(0)
    )
    last_day = flights.select(day_of(F.max("scheduleddeparture"))).scalar()
    features_df = materialize(
        weekly_df.select(
            "aircraftid",
            F.date_add("week", 7).alias("week_start"),
            (next_week_events > 0).alias("had_event"),
            *(expr.alias(name) for name, expr in features.items()),
        ).filter(
            (F.col("flights_last") > 0) & (F.date_add("week_start", 6) <= last_day)
        )
    )
    is_train = F.col("week_start") < cutoff
    risk = fit_logistic_model(
        features_df.filter(is_train), F.col("had_event"), [*map(F.log1p, features)]
    )
    return features_df.filter(~is_train).select(
        "aircraftid", "week_start", "had_event", risk.alias("risk")
    )


def cluster_usage_profiles(
    flights: DataFrame, num_clusters: int = 4, min_flights: int = 20
) -> DataFrame:
    """Cluster aircraft by mean flight duration, share of days flown and share of flights delayed.

    The three features are standardised and clustered with k-means. The best of several
    initialisations is kept, since a single run can waste a cluster on one outlier. Profiles are
    numbered from the shortest flights to the longest.
    """
    feature_cols = ["mean_hours", "active_share", "delay_share"]
    span_days = F.datediff(F.max("day"), F.min("day")) + 1
    usage_df = materialize(
        get_flown_flights(flights, "delaycode")
        .groupBy("aircraftid", day_of("actualdeparture").alias("day"))
        .agg(
            F.count("*").alias("flights"),
            total_micros(micros_between("actualdeparture", "actualarrival")).alias(
                "flown"
            ),
            F.count_if(is_delayed()).alias("delays"),
        )
        .groupBy("aircraftid")
        .agg(
            F.sum("flights").alias("all_flights"),
            (micros_to_hours(F.sum("flown")) / F.sum("flights")).alias("mean_hours"),
            (F.count("*") / span_days).alias("active_share"),
            (F.sum("delays") / F.sum("flights")).alias("delay_share"),
        )
        .filter(F.col("all_flights") >= min_flights)
        .drop("all_flights")
    )
    feature_stats = usage_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_cols, feature_stats, strict=True)
        if stddev is not None and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return usage_df.withColumn("profile", F.lit(0))
    features_df = usage_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(
            k=num_clusters,
            predictionCol="profile",
            maxIter=_KMEANS_MAX_ITERATIONS,
            seed=seed,
        )
        for seed in range(_KMEANS_NUM_INITS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    profile_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(features_df)
        .withColumn("profile", F.get(profile_ids, "profile"))
        .drop("features")
    )


def rank_anomalous_days(fact: DataFrame, fleet: DataFrame) -> DataFrame:
    """Rank each type's aircraft-days by descending anomaly score, with their most extreme measure.

    A histogram per aircraft type and measure gives each value's tail probability: the share of
    days at least as extreme, in the nearer tail. A day's `score` sums the negative logs of these
    probabilities over all measures. Stored measures are small integers, so histograms stay small.
    """
    type_cols = ["manufacturer", "model"]
    keys = UTILIZATION.key_names
    daily_df = materialize(with_aircraft_type(fact, fleet))
    unpivoted_df = daily_df.unpivot(
        [*type_cols, *keys], UTILIZATION.measure_names, "measure", "value"
    )

    measure_window = Window.partitionBy(*type_cols, "measure")
    total_count = F.sum("count").over(measure_window)
    lower_tail_count = F.sum("count").over(measure_window.orderBy("value"))
    upper_tail_count = total_count - lower_tail_count + F.col("count")
    histograms_df = materialize(
        unpivoted_df.groupBy(*type_cols, "measure", "value")
        .count()
        .withColumn(
            "surprise", F.log(total_count / F.least(lower_tail_count, upper_tail_count))
        )
        .withColumn(
            "usual_value",
            F.sum(F.col("value") * F.col("count")).over(measure_window) / total_count,
        )
    )
    top_measure = F.max(F.struct("surprise", "measure", "value", "usual_value"))
    # Sum as decimals so identical days get identical scores regardless of row order.
    score = F.sum(F.col("surprise").cast("decimal(8,6)")).cast("double")
    scored_df = (
        salted_join(unpivoted_df, histograms_df, [*type_cols, "measure", "value"])
        .groupBy(*type_cols, *keys)
        .agg(
            score.alias("score"),
            (-score).alias("usualness"),
            top_measure.alias("standout"),
        )
    )
    return (
        scan_in_order(
            scored_df, type_cols, ["usualness", *keys], place=running_sum(F.lit(1))
        )
        .select(*keys, *type_cols, "place", "score", "standout.*")
        .drop("surprise")
    )


def _aggregate_weekly_features(
    flights: DataFrame, events: DataFrame, logbook: DataFrame
) -> DataFrame:
    """Aggregate the risk features, bounding the output to one row per aircraft and week."""

    def select_features(df: DataFrame, time_col: str, **counts: Column) -> DataFrame:
        return df.filter(all_not_null("aircraftregistration", time_col)).select(
            F.col("aircraftregistration").alias("aircraftid"),
            F.trunc(day_of(time_col), "week").alias("week"),
            *(
                counts.get(feature, F.lit(0)).alias(feature)
                for feature in _RISK_FEATURES
            ),
        )

    serious_flag = one_if(F.col("kind").isin(*SERIOUS_KINDS))
    delay_flag = one_if(F.col("kind") == "Delay")
    combined_df = union_all(
        [
            select_features(flights, "scheduleddeparture", flights=F.lit(1)),
            select_features(
                events,
                "starttime",
                serious_events=serious_flag,
                technical_delays=delay_flag,
            ),
            select_features(logbook, "reportingdate", reports=F.lit(1)),
        ]
    )
    return combined_df.groupBy("aircraftid", "week").agg(*sum_columns(_RISK_FEATURES))
