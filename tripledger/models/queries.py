"""Run the models on a snapshot's `stg_trips`, with the last week held out."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripledger.models import anomalies, demand, durations, fares, segments, tips
from tripledger.sources.snapshot import AS_OF, read_trips

CUTOFF = AS_OF.date() - timedelta(days=7)


def fare_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the tariff fitted on distance and duration, and each held-out trip's expected fare."""
    return fares.predict_fares(read_trips(spark, snapshot), CUTOFF)


def impute_trip_seconds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Impute missing durations, and predict durations of held-out trips for validation."""
    return durations.predict_durations(read_trips(spark, snapshot), CUTOFF)


def tip_propensity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict the probability of a recorded tip for each held-out trip."""
    return tips.predict_tips(read_trips(spark, snapshot), CUTOFF)


def zone_demand_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return forecast and actual daily trips per pickup area for the held-out week."""
    return demand.forecast_zones(read_trips(spark, snapshot), CUTOFF)


def taxi_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster taxis into four segments by active days, distance, and night and weekend share."""
    return segments.cluster_taxis(read_trips(spark, snapshot))


def trip_anomaly_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each trip for anomalous combinations of fare, distance, duration and route."""
    return anomalies.score_anomalies(read_trips(spark, snapshot))
