"""Cluster taxis by activity pattern so that dashboards can compare similar taxis."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.analytics.marts import filter_dated_trips
from tripledger.functions.measures import exact_sum, safe_divide
from tripledger.functions.text import is_known
from tripledger.scratch import materialize

FEATURES = ("active_days", "avg_miles", "night_share", "weekend_share")
SEGMENTS = 4
NIGHT_ENDS, NIGHT_BEGINS = 6, 20
MAX_RESTARTS = 10
MAX_ITERATIONS = 300


def build_taxi_features(trips: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each known `taxi_id`."""
    is_night = (F.col("trip_hour") < NIGHT_ENDS) | (F.col("trip_hour") >= NIGHT_BEGINS)
    return (
        filter_dated_trips(trips)
        .filter(is_known("taxi_id"))
        .groupBy("taxi_id")
        .agg(
            F.count_distinct("trip_date").alias("active_days"),
            safe_divide(exact_sum("trip_miles"), F.count("*")).alias("avg_miles"),
            (F.count_if(is_night) / F.count("*")).alias("night_share"),
            (F.count_if("is_weekend") / F.count("*")).alias("weekend_share"),
        )
    )


def cluster_taxis(trips: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Return each taxi's features and its `segment` from k-means on the standardized features."""
    taxis = materialize(build_taxi_features(trips))
    stats = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, taxis.agg(*stats).first()
        )
        if has_variance
    ]
    if not standardized:
        return taxis.withColumn("segment", F.lit(0))
    points = taxis.withColumn("features", array_to_vector(F.array(*standardized)))
    return _fit_kmeans(points, k).transform(points).drop("features")


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it fails to converge or leaves a cluster empty."""
    for seed in range(MAX_RESTARTS):
        model = KMeans(
            k=k,
            predictionCol="segment",
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
            initSteps=2 + seed,
            seed=seed,
        ).fit(points)
        num_used = sum(size > 0 for size in model.summary.clusterSizes)
        all_used = (
            num_used == k or num_used == points.select("features").distinct().count()
        )
        if all_used and model.summary.numIter < MAX_ITERATIONS:
            return model
    raise RuntimeError(
        f"k-means did not settle on {k} segments in {MAX_RESTARTS} attempts"
    )
