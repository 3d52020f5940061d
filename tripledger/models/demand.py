"""Forecast next week's trips per pickup area as citywide level * weekly seasonality * area share.

The full history is used. A day's weight decays with the square of its age and never reaches zero.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import sum_if
from tripledger.functions.text import fill_unknown
from tripledger.schemas import PICKUP
from tripledger.scratch import materialize

HORIZON_DAYS = 7
BASELINE_DAYS = 28
# Ages at which a day's weight decays to 1/4, for weekday and area patterns and the current level.
PATTERN_DECAY_DAYS = 112
LEVEL_DECAY_DAYS = 14


def recency_weight(age: float | Column, decay_days: int) -> float | Column:
    """Return the weight of an observation that is `age` days old."""
    return (1 + age / decay_days) ** -2


def forecast_city(history: Mapping[date, int], days: Sequence[date]) -> list[float]:
    """Forecast citywide trips for `days`, using medians for robustness to outages and holidays."""
    if not history:
        return [0.0] * len(days)

    def median(values: Mapping[date, float], decay_days: int) -> float:
        weights = [recency_weight((min(days) - day).days, decay_days) for day in values]
        return float(
            np.quantile([*values.values()], 0.5, weights=weights, method="inverted_cdf")
        )

    by_weekday = (
        {d: n for d, n in history.items() if d.weekday() == dow} for dow in range(7)
    )
    seasonal = [median(counts or history, PATTERN_DECAY_DAYS) for counts in by_weekday]
    level = median(
        {d: n / seasonal[d.weekday()] for d, n in history.items()}, LEVEL_DECAY_DAYS
    )
    return [level * seasonal[day.weekday()] for day in days]


def forecast_zones(trips: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast, four-week average and actual daily trips by area for the week from `cutoff`."""
    week = [cutoff + timedelta(days=offset) for offset in range(HORIZON_DAYS)]
    day = F.col("trip_date")
    age = F.datediff(F.lit(cutoff), "trip_date")
    counts = materialize(
        trips.filter(day <= week[-1]).groupBy(fill_unknown(PICKUP), "trip_date").count()
    )
    history = dict(counts.filter(age > 0).groupBy("trip_date").sum("count").collect())
    baseline = sum_if(age.between(1, BASELINE_DAYS), "count") / BASELINE_DAYS
    total = sum(
        n * recency_weight((cutoff - d).days, PATTERN_DECAY_DAYS)
        for d, n in history.items()
    )
    share = F.sum(
        F.when(age > 0, F.col("count") * recency_weight(age, PATTERN_DECAY_DAYS))
    ) / (total or 1)
    days = (
        F.struct(
            F.lit(forecast_date).alias("trip_date"),
            sum_if(day == forecast_date, "count").alias("actual_trips"),
            baseline.alias("baseline_trips"),
            # Approximate the Poisson median, which minimizes absolute error.
            F.floor(share * city_trips + 1 / 3).cast("double").alias("forecast_trips"),
        )
        for forecast_date, city_trips in zip(week, forecast_city(history, week))
    )
    areas = counts.groupBy(PICKUP).agg(
        F.min(day).alias("first_date"), F.array(*days).alias("days")
    )
    return areas.filter(F.col("first_date") < cutoff).select(PICKUP, F.inline("days"))
