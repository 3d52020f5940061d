"""Approximate metrics from mergeable sketches whose size does not grow with the trip count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.analytics.marts import filter_dated_trips
from tripledger.analytics.routes import ROUTE_KEY, filter_known_routes
from tripledger.functions.dates import explode_periods
from tripledger.functions.text import is_known, fill_unknown
from tripledger.schemas import PICKUP, Columns

# 2**13 registers: at most 8 KB per sketch, with a standard error of 1.2%.
SKETCH_BITS = 13
# The relative rank error is at most 1 / DURATION_ACCURACY.
DURATION_ACCURACY = 500

TAXI_SKETCH_SCHEMA: Columns = {
    "trip_date": "date",
    PICKUP: "string",
    "trips": "bigint",
    "taxis": "binary",
}


def build_taxi_sketches(trips_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of known taxis and count their trips per day and pickup area."""
    return (
        filter_dated_trips(trips_df)
        .filter(is_known("taxi_id"))
        .groupBy("trip_date", fill_unknown(PICKUP))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("taxi_id", SKETCH_BITS).alias("taxis"),
        )
    )


def active_taxis(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct taxis per area from `build_taxi_sketches`."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("taxis"))
    return (
        sketches_df.select(
            "*", explode_periods(F.col("trip_date"), "day", "week", "all")
        )
        .groupBy("grain", "period_start", PICKUP)
        .agg(
            F.sum("trips").alias("total_trips"),
            F.least(estimate, F.sum("trips")).alias("active_taxis"),
        )
    )


def route_durations(trips_df: DataFrame) -> DataFrame:
    """Compute approximate p50 and p90 trip durations for each route and start hour."""
    valid_df = filter_known_routes(trips_df).filter(
        F.col("trip_hour").isNotNull() & (F.col("trip_seconds") > 0)
    )
    quantiles = F.percentile_approx("trip_seconds", [0.5, 0.9], DURATION_ACCURACY)
    return valid_df.groupBy(*ROUTE_KEY, "trip_hour").agg(
        F.count("*").alias("total_trips"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p90_seconds"),
    )
