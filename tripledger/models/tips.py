"""Predict the probability that a trip has a recorded tip, which depends mostly on payment type."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.models.effects import AdditiveModel, log_bucket
from tripledger.scratch import materialize_temporarily

# The ridge penalty on a cell's log-odds; about 150 typical trips outweigh it.
L2_PENALTY = 25.0
# Clamp log-odds to this magnitude so that a probability never rounds to 0 or 1.
MAX_LOG_ODDS = 30.0


def predict_tips(trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict the tip probability of each trip on or after `cutoff` with non-null `tips`.

    Log-odds are initialized from the payment type's smoothed tip rate. Fare and company effects
    are then each fitted with one regularized Newton step, so sparse cells have little effect.
    """
    labelled = trips.filter(F.col("tips").isNotNull()).withColumns(
        {"tipped": F.col("tips") > 0, "fare_band": log_bucket(F.col("fare"), 3)}
    )
    payment, fare_band, company = features = [
        F.col(name) for name in ("payment_type", "fare_band", "company")
    ]
    counts = (
        labelled.filter(F.col("trip_date") < cutoff)
        .groupBy(*features)
        .agg(F.count("*").alias("rides"), F.count_if("tipped").alias("hits"))
    )

    total = F.col("rides")
    tipped = F.col("hits")
    prob = _sigmoid(F.col("score"))
    smoothed_log_odds = F.log((F.sum(tipped) + 1) / (F.sum(total - tipped) + 1))
    newton_step = F.sum(tipped - total * prob) / (
        F.sum(total * prob * (1 - prob)) + L2_PENALTY
    )
    with materialize_temporarily(counts) as counts:
        model = AdditiveModel().refine(counts, [payment], smoothed_log_odds)
        for step in ([fare_band], [payment, fare_band], [company]):
            model = model.refine(counts, step, _clamp(newton_step, 1.0))
    scored = model.score(labelled.filter(F.col("trip_date") >= cutoff))
    return scored.select("business_key", "tipped", prob.alias("tip_probability"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-_clamp(log_odds, MAX_LOG_ODDS)))


def _clamp(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
