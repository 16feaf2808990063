"""Tests for the ML models: holdout accuracy, data leakage and robustness to poor-quality input."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetmart.analytics.sql import DEDUPLICATED_FLIGHTS, FLOWN_FLIGHTS
from fleetmart.functions.times import add_minutes, timestamp_ntz_lit
from fleetmart.learning import aircraft, flights, jobs
from fleetmart.schemas import ACTIVITY_TABLES, FLIGHTS
from fleetmart.sources.zones import read_tables
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.rows import DAY, at, flight, table, write_source_tables

CUTOFF = jobs.DEFAULT_FLIGHT_CUTOFF

# For each model: the prediction column, its valid range, and reference SQL for the other columns.
CASES = {
    jobs.predict_flight_delay: (
        "probability",
        (0, 1),
        f"""SELECT flightid, delaycode IS NOT NULL AS delayed FROM ({DEDUPLICATED_FLIGHTS})
            WHERE scheduleddeparture >= '2024-03-01'""",
    ),
    jobs.predict_flight_duration: (
        "predicted_minutes",
        (1e-12, np.inf),
        f"""SELECT flightid, epoch(scheduledarrival - scheduleddeparture) / 60 AS scheduled_minutes,
                   epoch(actualarrival - actualdeparture) / 60 AS actual_minutes
            FROM ({DEDUPLICATED_FLIGHTS}) WHERE scheduleddeparture >= '2024-03-01'
            AND cancelled IS NOT TRUE AND scheduled_minutes > 0 AND actual_minutes > 0""",
    ),
    jobs.forecast_airport_departures: (
        "forecast",
        (0, np.inf),
        f"""WITH planned AS (SELECT *, scheduleddeparture::DATE AS timeid FROM ({DEDUPLICATED_FLIGHTS}))
            SELECT departureairport, timeid, count(flightid) AS departures FROM (
                SELECT DISTINCT departureairport, DATE '2024-03-01' + unnest(range(28))::INT timeid
                FROM planned WHERE timeid < '2024-03-01' AND departureairport IS NOT NULL
            ) LEFT JOIN planned USING (departureairport, timeid) GROUP BY ALL""",
    ),
    jobs.predict_unscheduled_maintenance: (
        "risk",
        (0, 1),
        """SELECT *, EXISTS (FROM maintenanceevents WHERE aircraftregistration = aircraftid
                             AND kind IN ('AircraftOnGround', 'Safety')
                             AND date_trunc('week', starttime) = week_start) AS had_event
           FROM (SELECT DISTINCT aircraftregistration AS aircraftid,
                        date_trunc('week', scheduleddeparture)::DATE + 7 AS week_start FROM flights)
           WHERE aircraftid IS NOT NULL AND week_start >= '2024-02-05'
           AND week_start + 6 <= (SELECT max(scheduleddeparture)::DATE FROM flights)""",
    ),
    jobs.cluster_aircraft_usage: (
        "profile",
        (0, 3),
        f"""SELECT aircraftid, avg(epoch(actualarrival - actualdeparture)) / 3600 AS mean_hours,
                   count(DISTINCT actualdeparture::DATE)
                   / (max(actualdeparture::DATE) - min(actualdeparture::DATE) + 1) AS active_share,
                   count(delaycode) / count(*) AS delay_share
            FROM ({FLOWN_FLIGHTS}) GROUP BY aircraftid HAVING count(*) >= 20""",
    ),
}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("scalable_plans")
def test_each_row_gets_one_prediction_within_bounds(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    prediction_col, bounds, expected_sql = CASES[job]
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(prediction_col), data_dir, expected_sql)
    assert result_df.toArrow().to_pandas()[prediction_col].between(*bounds).all()


def test_delay_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, large_sample_dir
):
    predictions = (
        jobs.predict_flight_delay(spark, large_sample_dir).toArrow().to_pandas()
    )
    assert compute_roc_auc(predictions.probability, predictions.delayed) >= 0.60
    assert predictions.probability.mean() == pytest.approx(
        predictions.delayed.mean(), abs=0.05
    )


def test_duration_predictions_halve_schedule_baseline_mae(spark, large_sample_dir):
    predictions = (
        jobs.predict_flight_duration(spark, large_sample_dir).toArrow().to_pandas()
    )
    errors = predictions[["predicted_minutes", "scheduled_minutes"]].sub(
        predictions.actual_minutes, axis=0
    )
    assert (
        errors.predicted_minutes.abs().mean()
        <= errors.scheduled_minutes.abs().mean() / 2
    )


def test_weekly_risk_meets_auc_threshold(spark, large_sample_dir):
    predictions = (
        jobs.predict_unscheduled_maintenance(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(predictions.risk, predictions.had_event) >= 0.58


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    predictions = (
        jobs.forecast_airport_departures(spark, large_sample_dir).toArrow().to_pandas()
    )
    baseline = run_sql(
        large_sample_dir,
        f"""SELECT departureairport, scheduleddeparture::DATE + later AS timeid, count(*) AS naive
            FROM ({DEDUPLICATED_FLIGHTS}), unnest([7, 14, 21, 28]) t(later)
            WHERE scheduleddeparture::DATE BETWEEN '2024-02-23' AND '2024-02-29' GROUP BY ALL""",
    )
    predictions = predictions.merge(baseline.to_pandas(), how="left").fillna(0)
    sse = (
        predictions[["forecast", "naive"]].sub(predictions.departures, axis=0) ** 2
    ).sum()
    assert sse.forecast <= 0.9 * sse.naive


def test_usage_clusters_converge_with_low_inertia(spark, large_sample_dir):
    fleet = jobs.cluster_aircraft_usage(spark, large_sample_dir).toArrow().to_pandas()
    features = fleet[["mean_hours", "active_share", "delay_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(fleet.profile).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == fleet.profile).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= (scaled**2).to_numpy().sum() / 2


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (flights.delay_probabilities, ["flightid", "probability"]),
        (flights.duration_estimates, ["flightid", "predicted_minutes"]),
    ],
)
def test_flight_models_have_no_target_leakage(spark, sample_dir, model, columns):
    (flights_df,) = read_tables(spark, sample_dir, FLIGHTS)
    is_holdout = F.col("scheduleddeparture") >= timestamp_ntz_lit(CUTOFF)
    is_completed_holdout = is_holdout & (
        F.col("actualarrival") > F.col("actualdeparture")
    )
    perturbed_df = flights_df.withColumns(
        {
            "delaycode": F.when(is_holdout, "99").otherwise(F.col("delaycode")),
            "actualarrival": F.coalesce(
                F.when(is_completed_holdout, add_minutes("actualarrival", 500)),
                "actualarrival",
            ),
        }
    )
    assert_rows_equal(
        model(perturbed_df, CUTOFF).select(*columns),
        model(flights_df, CUTOFF).select(*columns),
    )


def test_forecast_uses_only_flights_before_cutoff(spark, sample_dir):
    (flights_df,) = read_tables(spark, sample_dir, FLIGHTS)
    masked_df = flights_df.withColumn(
        "departureairport",
        F.when(
            F.col("scheduleddeparture") < timestamp_ntz_lit(CUTOFF),
            F.col("departureairport"),
        ),
    )
    result_df, expected_df = (
        flights.forecast_departures(df, CUTOFF) for df in (masked_df, flights_df)
    )
    assert_rows_equal(result_df.drop("departures"), expected_df.drop("departures"))


def test_weekly_risk_uses_only_data_before_predicted_week(spark, sample_dir):
    flights_df, events_df, logbook_df = read_tables(spark, sample_dir, *ACTIVITY_TABLES)
    week_start = date(2024, 2, 19)

    def predict_risk(*sources):
        predictions_df = aircraft.predict_weekly_risk(
            *sources, jobs.DEFAULT_WEEK_CUTOFF
        )
        return predictions_df.where(F.col("week_start") <= week_start).drop("had_event")

    perturbed_risk_df = predict_risk(
        flights_df.unionByName(
            flights_df.where(
                F.col("scheduleddeparture") >= timestamp_ntz_lit(week_start)
            )
        ),
        events_df.where(F.col("starttime") < timestamp_ntz_lit(week_start)),
        logbook_df.where(F.col("reportingdate") < week_start),
    )
    assert_rows_equal(
        perturbed_risk_df, predict_risk(flights_df, events_df, logbook_df)
    )


def test_models_fall_back_to_defaults_without_training_data(spark):
    holdout_df = table(
        spark, FLIGHTS, [flight(8, 10, day=CUTOFF, departureairport=None)]
    )
    assert flights.delay_probabilities(holdout_df, CUTOFF).first().probability == 0.5
    assert (
        flights.duration_estimates(holdout_df, CUTOFF).first().predicted_minutes == 120
    )


def test_anomalies_are_scored_per_aircraft_model_and_exclude_invalid_days(
    spark, tmp_path
):
    days = [DAY + timedelta(days=n) for n in range(60)]
    short_haul = [flight(8, 10 + n % 2, day) for n, day in enumerate(days)]
    long_haul = [flight(1, 15, day, aircraftregistration="XY-FAR") for day in days]
    short_haul[10], short_haul[20] = flight(1, 15, days[10]), flight(1, 40, days[20])
    aircraft_models = {"XY-AAB": "V220", "XY-FAR": "V360"}
    lookup = [
        {"aircraft_reg_code": registration, "aircraft_model": model}
        for registration, model in aircraft_models.items()
    ]
    data_dir = write_source_tables(
        tmp_path, {FLIGHTS: short_haul + long_haul, "aircraft_lookup": lookup}
    )
    ranked_df = jobs.anomalous_aircraft_days(spark, data_dir)
    day_counts = {"V220": 59, "V360": 60}
    expected_ranks = [
        (model, i + 1) for model, count in day_counts.items() for i in range(count)
    ]
    assert_rows_equal(ranked_df.select("model", "place"), expected_ranks)
    assert_rows_equal(
        ranked_df.where("place = 1 AND score > 0").select(
            "aircraftid", "timeid", "measure", "value"
        ),
        [("XY-AAB", days[10], "flighthours", 14)],
    )


def test_duration_predictions_are_not_capped_for_long_routes(spark):
    legs = [
        flight(0, 2, day, actualarrival=at(30, day)) for day in (DAY, DAY, DAY, CUTOFF)
    ]
    legs.append(flight(0, 1, CUTOFF, arrivalairport="NEW"))
    predictions_df = flights.duration_estimates(table(spark, FLIGHTS, legs), CUTOFF)
    assert_rows_equal(predictions_df.select("predicted_minutes"), [(1800.0,), (900.0,)])
