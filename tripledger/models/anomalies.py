"""Multivariate anomaly detection on trip fare, distance, duration and route.

A 40 dollar fare and a half-mile trip are each normal, so single-column outlier flags miss the
combination.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import has_outlier_flag
from tripledger.functions.text import is_known
from tripledger.models.effects import (
    approximate_median,
    log_bucket,
    fit_medians_multi_target,
)
from tripledger.schemas import DROPOFF, OUTLIER_MEASURES, PICKUP

ANOMALY_THRESHOLD = 6.0
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
MAD_SCALE_FACTOR = 1.4826
# Fares follow the tariff so closely that rounding alone would look anomalous. This floor ensures
# that residuals of 5% never do.
MIN_SIGMA = 0.05


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return three robust z-scores, a combined `anomaly_score` and a `main_reason` for each trip.

    `fare_z` scores the fare given distance and pace, `duration_z` the duration given distance and
    hour, and `distance_z` the distance given the route. A z-score with missing inputs is null and
    is ignored; if all three are null, so are the combined score and the reason.
    """
    miles = F.col("trip_miles")
    fare = F.col("fare")
    minutes = F.col("trip_seconds") / 60
    # Behaves like a log for typical values, but is also defined for zeros and negatives (reversals).
    asinh = F.asinh
    route_known = is_known(PICKUP) & is_known(DROPOFF)
    specs = {
        "fare": (
            asinh(fare) - asinh(miles),
            [[log_bucket(miles, 4)], [log_bucket(F.try_divide(minutes, miles), 3)]],
        ),
        "duration": (
            asinh(minutes) - asinh(miles),
            [[log_bucket(miles, 4)], [F.col("trip_hour")]],
        ),
        "distance": (
            F.when(route_known, asinh(miles)),
            [[F.col(PICKUP) == F.col(DROPOFF)], [F.col(PICKUP), F.col(DROPOFF)]],
        ),
    }
    valid_trips = trips.filter(
        (miles > 0) & (fare > 0) & (minutes > 0) & ~has_outlier_flag()
    )
    models = fit_medians_multi_target(valid_trips, specs)

    residuals = trips
    for name, (target, _) in specs.items():
        residuals = (
            models[name]
            .score(residuals)
            .withColumn(f"{name}_z", target - F.col("score"))
        )
    scores = {name: F.col(f"{name}_z") for name in specs}
    mads = residuals.agg(
        *(approximate_median(F.abs(resid)) for resid in scores.values())
    ).first()
    sigmas = [max((mad or 0) * MAD_SCALE_FACTOR, MIN_SIGMA) for mad in mads]
    scaled = residuals.withColumns(
        {
            f"{name}_z": resid / sigma
            for (name, resid), sigma in zip(scores.items(), sigmas)
        }
    )

    max_abs_z = F.greatest(*map(F.abs, scores.values()))
    combined = F.when(max_abs_z.isNotNull(), _euclidean_norm(list(scores.values())))
    return scaled.withColumn("anomaly_score", combined).select(
        "business_key",
        "trip_date",
        *OUTLIER_MEASURES,
        *scores.values(),
        "anomaly_score",
        F.coalesce(
            *(F.when(F.abs(score) == max_abs_z, name) for name, score in scores.items())
        ).alias("main_reason"),
        F.coalesce(F.col("anomaly_score") > ANOMALY_THRESHOLD, F.lit(False)).alias(
            "is_anomaly"
        ),
        has_outlier_flag().alias("flagged_outlier"),
    )


def _euclidean_norm(coordinates: list[Column]) -> Column:
    return F.sqrt(
        reduce(
            operator.add,
            (F.coalesce(value * value, F.lit(0.0)) for value in coordinates),
        )
    )
