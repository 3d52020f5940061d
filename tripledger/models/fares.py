"""Estimate the tariff by least-squares regression of fare on distance and duration."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import has_outlier_flag

# Relative tolerance for floating-point error in the aggregates.
EPSILON = 1e-12


@dataclass(frozen=True)
class Tariff:
    """Fitted fare coefficients. All are None if the regression has no unique solution."""

    base_fare: float | None = None
    per_mile: float | None = None
    per_minute: float | None = None


def fit_tariff(trips: DataFrame) -> Tariff:
    """Fit ordinary least squares from means and covariances computed in a single pass."""
    miles = F.col("trip_miles")
    minutes = F.col("trip_seconds") / 60
    fare = F.col("fare")
    (
        means,
        (var_miles, cov_features, cov_miles_fare),
        (_, var_minutes, cov_minutes_fare),
    ) = trips.agg(
        F.array(*map(F.avg, (miles, minutes, fare))),
        F.array(*(F.covar_pop(miles, other) for other in (miles, minutes, fare))),
        F.array(*(F.covar_pop(minutes, other) for other in (miles, minutes, fare))),
    ).first()
    mean_miles, mean_minutes, mean_fare = means
    if mean_fare is None:
        return Tariff()
    zero_variance = (
        var_miles <= (EPSILON * mean_miles) ** 2
        or var_minutes <= (EPSILON * mean_minutes) ** 2
    )
    determinant = var_miles * var_minutes - cov_features * cov_features
    if zero_variance or determinant <= EPSILON * var_miles * var_minutes:
        return Tariff()
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_features
    ) / determinant
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_features
    ) / determinant
    return Tariff(
        mean_fare - per_mile * mean_miles - per_minute * mean_minutes,
        per_mile,
        per_minute,
    )


def predict_fares(trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict fares for metered trips on or after `cutoff`, training on earlier non-outliers."""
    metered = trips.filter(
        (F.col("fare") > 0) & (F.col("trip_miles") > 0) & (F.col("trip_seconds") > 0)
    )
    tariff = asdict(
        fit_tariff(metered.filter((F.col("trip_date") < cutoff) & ~has_outlier_flag()))
    )
    expected = (
        F.col("base_fare")
        + F.col("per_mile") * F.col("trip_miles")
        + F.col("per_minute") * F.col("trip_seconds") / 60
    )
    return (
        metered.filter(F.col("trip_date") >= cutoff)
        .withColumns(
            {name: F.lit(value).cast("double") for name, value in tariff.items()}
        )
        .select("business_key", "fare", expected.alias("expected_fare"), *tariff)
    )
