"""Impute missing trip durations, which the marts count as zero."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import SATURDAY
from tripledger.models.effects import log_bucket, fit_medians


def predict_durations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict a duration for trips on or after `cutoff`, and for earlier trips that lack one.

    Log duration is fitted on distance (or fare, if distance is missing), then on hour and weekend
    to capture traffic, then on fare relative to distance. Trips with a null date are skipped.
    """
    seconds = F.col("trip_seconds")
    miles = F.col("trip_miles")
    fare = F.col("fare")
    has_duration = F.coalesce(seconds > 0, F.lit(False))
    before_cutoff = F.col("trip_date") < cutoff
    steps = (
        (
            log_bucket(miles, 6),
            F.when(log_bucket(miles, 6).isNull(), log_bucket(fare, 4)),
        ),
        (F.col("trip_hour"), F.col("weekday") >= SATURDAY),
        (log_bucket(miles, 4), log_bucket(fare, 8)),
    )
    model = fit_medians(
        trips.filter(before_cutoff & has_duration), F.log(seconds), steps
    )
    trips_to_score = trips.filter(
        F.col("trip_date").isNotNull() & ~(before_cutoff & has_duration)
    )
    return model.score(trips_to_score).select(
        "business_key",
        "trip_date",
        "trip_seconds",
        has_duration.alias("held_out"),
        F.exp("score").alias("predicted_seconds"),
    )
