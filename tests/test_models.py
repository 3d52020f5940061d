"""Test that each model beats a simple baseline on the holdout week without data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted, make_trips_df
from tripledger.models import anomalies, demand, durations, queries, segments, tips
from tripledger.models.fares import Tariff, fit_tariff
from tripledger.models.queries import CUTOFF
from tripledger.schemas import DROPOFF, PICKUP
from tripledger.sources.snapshot import read_trips


@pytest.fixture(scope="module")
def history(sample) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{sample}/stg_trips.parquet")
        .dropna(subset="trip_date")
        .set_index("business_key")
    )


def make_metered_trips(spark, miles_and_seconds):
    rows = [
        {"trip_miles": m, "trip_seconds": s, "fare": 3 + 2 * m + s / 120}
        for m, s in miles_and_seconds
    ]
    return make_trips_df(spark, rows)


def test_fit_tariff_recovers_coefficients(spark):
    tariff = fit_tariff(
        make_metered_trips(
            spark, [(1.0, 300.0), (2.0, 400.0), (5.0, 2000.0), (9.0, 700.0)]
        )
    )
    assert (tariff.base_fare, tariff.per_mile, tariff.per_minute) == pytest.approx(
        (3, 2, 0.5)
    )


@pytest.mark.parametrize(
    "rides",
    [
        [],
        [(1.0, 60.0), (2.0, 500.0)],
        [(0.1, 60.0 * n) for n in range(1, 30)],
        [(0.1 * n, 7.0 * n) for n in range(1, 30)],
    ],
    ids=["no trips", "two trips", "one distance", "one speed"],
)
def test_fit_tariff_returns_null_coefficients_when_underdetermined(spark, rides):
    assert fit_tariff(make_metered_trips(spark, rides)) == Tariff()


def test_duration_model_beats_median_per_mile_baseline(spark, sample, history):
    predictions = (
        queries.impute_trip_seconds(spark, sample).toPandas().set_index("business_key")
    )
    train_mask = (history.trip_date < CUTOFF) & (history.trip_seconds > 0)
    assert sorted(predictions.index) == sorted(history.index[~train_mask])
    assert predictions.predicted_seconds.between(0, np.inf, inclusive="neither").all()

    mile_buckets = np.floor(history.trip_miles).fillna(np.inf)
    train_seconds = history.trip_seconds[train_mask]
    baseline = mile_buckets.map(train_seconds.groupby(mile_buckets).median()).fillna(
        train_seconds.median()
    )
    holdout = predictions[predictions.held_out]
    mae = (holdout.predicted_seconds - holdout.trip_seconds).abs().mean()
    assert mae < 0.8 * (baseline[holdout.index] - holdout.trip_seconds).abs().mean()


def test_tip_model_beats_payment_type_baseline(spark, sample, history):
    predictions = (
        queries.tip_propensity(spark, sample).toPandas().set_index("business_key")
    )
    labeled = history.dropna(subset="tips").fillna({"payment_type": "(null)"})
    assert sorted(predictions.index) == sorted(
        labeled.index[labeled.trip_date >= CUTOFF]
    )
    assert predictions.tip_probability.between(0, 1, inclusive="neither").all()

    def log_loss(probability):
        return -np.log(
            np.where(predictions.tipped, probability, 1 - probability)
        ).mean()

    tipped = (labeled.tips[labeled.trip_date < CUTOFF] > 0).groupby(
        labeled.payment_type
    )
    baseline = (
        labeled.payment_type[predictions.index]
        .map((tipped.sum() + 1) / (tipped.size() + 2))
        .fillna(0.5)
    )
    assert log_loss(predictions.tip_probability) < log_loss(baseline)


def test_forecast_beats_four_week_average_baseline(spark, sample):
    forecast = queries.zone_demand_forecast(spark, sample).toPandas()
    assert (forecast.groupby(PICKUP).size() == 7).all() and (
        forecast.forecast_trips >= 0
    ).all()
    total_abs_error = (forecast.forecast_trips - forecast.actual_trips).abs().sum()
    assert (
        total_abs_error < (forecast.baseline_trips - forecast.actual_trips).abs().sum()
    )


def test_forecast_actuals_and_baseline_match_trip_counts(spark, sample, history):
    pickup_areas = history[PICKUP].fillna("").replace("", "unknown")
    daily_counts = history.groupby([pickup_areas, "trip_date"]).size()
    recent_counts = pickup_areas[
        history.trip_date.between(date(2024, 2, 5), date(2024, 3, 3))
    ].value_counts()
    forecast_rows = collect_sorted(queries.zone_demand_forecast(spark, sample))
    assert {row[0] for row in forecast_rows} == set(
        pickup_areas[history.trip_date < CUTOFF]
    )
    for area, day, actual, baseline, _ in forecast_rows:
        assert (actual, baseline) == (
            daily_counts.get((area, day), 0),
            recent_counts.get(area, 0) / 28,
        )


def test_oldest_trips_contribute_to_forecast(spark):
    def forecast_old_area(num_old_trips: int) -> float:
        ages_by_area = {"old": [200] * num_old_trips, "new": [1, 2, 3] * 100}
        rows = [
            {PICKUP: area, "trip_date": CUTOFF - timedelta(days=age)}
            for area in ages_by_area
            for age in ages_by_area[area]
        ]
        forecast_df = demand.forecast_zones(make_trips_df(spark, rows), CUTOFF)
        return (
            forecast_df.where(F.col(PICKUP) == "old")
            .agg(F.sum("forecast_trips"))
            .first()[0]
        )

    assert 0 < forecast_old_area(100) < forecast_old_area(400)


def test_forecast_is_robust_to_single_day_outage():
    days = [CUTOFF - timedelta(days=days_ago) for days_ago in range(1, 29)]
    daily_counts = {day: 50 if day.weekday() > 4 else 100 for day in days} | {
        days[2]: 1
    }
    assert demand.forecast_city(daily_counts, [date(2024, 3, 8), date(2024, 3, 9)]) == [
        100,
        50,
    ]


@pytest.mark.parametrize(
    ("predict", "outcome", "prediction"),
    [
        (durations.predict_durations, "trip_seconds", "predicted_seconds"),
        (tips.predict_tips, "tips", "tip_probability"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd, predict, outcome, prediction
):
    trips_df = read_trips(spark, odd)
    label_offset = F.when(F.col("trip_date") >= CUTOFF, 1e6).otherwise(0)
    perturbed_df = predict(
        trips_df.withColumn(outcome, F.col(outcome) + label_offset), CUTOFF
    )
    expected = dict(
        collect_sorted(predict(trips_df, CUTOFF), "business_key", prediction)
    )
    assert None not in expected.values()
    assert dict(
        collect_sorted(perturbed_df, "business_key", prediction)
    ) == pytest.approx(expected)


def test_holdout_week_does_not_leak_into_forecast(spark, odd):
    trips_df = read_trips(spark, odd)
    train_only_forecast_df = demand.forecast_zones(
        trips_df.where(F.col("trip_date") < CUTOFF), CUTOFF
    )
    assert collect_sorted(
        train_only_forecast_df.drop("actual_trips")
    ) == collect_sorted(demand.forecast_zones(trips_df, CUTOFF).drop("actual_trips"))


def test_models_without_training_rows(spark):
    trips_df = make_trips_df(spark, [{"trip_seconds": 60.0, "tips": 1.0}])
    assert (
        durations.predict_durations(trips_df, CUTOFF).first().predicted_seconds is None
    )
    assert tips.predict_tips(trips_df, CUTOFF).first().tip_probability == 0.5
    assert demand.forecast_zones(trips_df, CUTOFF).isEmpty()


def test_each_taxi_is_assigned_to_nearest_centroid(spark, sample):
    assignments = queries.taxi_segments(spark, sample).toPandas()
    features = assignments[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(assignments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(assignments.segment)


@pytest.mark.parametrize(
    "miles", [[], [1.0, 1.0], [1.0, 2.0], [1.0] * 200 + [1.01, 1.02, 900.0]]
)
def test_cluster_count_matches_distinct_feature_vectors(spark, miles):
    trips_df = make_trips_df(
        spark, [{"taxi_id": f"cab{n}", "trip_miles": m} for n, m in enumerate(miles)]
    )
    assert len(
        {row.segment for row in segments.cluster_taxis(trips_df).collect()}
    ) == len(set(miles))


def test_taxi_features(spark):
    rows = [
        {"trip_hour": 5, "trip_miles": 3.0},
        {"trip_hour": 6, "is_weekend": True},
        {"trip_hour": 20},
    ]
    rows += [
        {"trip_date": CUTOFF, "trip_miles": 1.0},
        {"trip_date": None, "trip_miles": 99.0},
    ]
    trips_df = make_trips_df(
        spark, [{"taxi_id": "a"} | row for row in rows] + [{"taxi_id": "unknown"}]
    )
    assert collect_sorted(segments.build_taxi_features(trips_df)) == [
        ("a", 2, 1, 0.5, 0.25)
    ]


def test_detects_multivariate_anomalies(spark, sample):
    # Inject synthetic trips into the sample. None of their values is an outlier on its own.
    base_trip = {
        "trip_miles": 5.0,
        "trip_seconds": 1000.0,
        "fare": 18.0,
        "trip_hour": 12,
    }
    cases = {
        "plausible": {},
        "fare": {"fare": 60.0},
        "duration": {"trip_miles": 15.0, "fare": 39.0, "trip_seconds": 200.0},
        "distance": {
            "trip_miles": 15.0,
            "fare": 46.0,
            "trip_seconds": 2400.0,
            PICKUP: "9",
            DROPOFF: "9",
        },
        "blank": dict.fromkeys(base_trip),
    }
    synthetic_df = make_trips_df(
        spark,
        [
            base_trip | overrides | {"business_key": key}
            for key, overrides in cases.items()
        ],
    )
    scores = (
        anomalies.score_anomalies(read_trips(spark, sample).unionByName(synthetic_df))
        .toPandas()
        .set_index("business_key")
    )
    for reason in ("fare", "duration", "distance"):
        assert (scores.is_anomaly[reason], scores.main_reason[reason]) == (True, reason)
    assert not scores.is_anomaly[["plausible", "blank"]].any()
    assert scores.is_anomaly.mean() < 0.1
