"""Per-taxi history. Trips are pre-aggregated by taxi and date to bound window partition size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.analytics.marts import filter_dated_trips
from tripledger.functions.measures import (
    kpi_columns,
    sum_columns,
    trip_totals,
    to_cents,
)
from tripledger.functions.text import is_known
from tripledger.operators.quantiles import with_cumulative_weights
from tripledger.scratch import materialize


def fleet_scorecard(trips_df: DataFrame) -> DataFrame:
    """Compute totals, activity metrics and revenue rank for each known taxi.

    Taxis with equal revenue in cents share a rank.
    """
    daily_df = (
        filter_dated_trips(trips_df)
        .filter(is_known("taxi_id"))
        .groupBy("taxi_id", "trip_date")
        .agg(*trip_totals())
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("trip_date")
    is_streak_start = ~F.datediff(
        "trip_date", F.lag("trip_date").over(taxi_window)
    ).eqNullSafe(1)
    taxis_df = materialize(
        daily_df.withColumn("resumed", F.when(is_streak_start, F.col("trip_date")))
        .withColumn(
            "streak", F.datediff("trip_date", F.max("resumed").over(taxi_window)) + 1
        )
        .groupBy("taxi_id")
        .agg(
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
            F.count("*").alias("active_days"),
            F.max("streak").cast("bigint").alias("longest_streak"),
            F.median("revenue").alias("median_daily_revenue"),
            *sum_columns("trips", "revenue", "seconds"),
        )
        .withColumn("value", -to_cents(F.col("revenue")))
    )
    ranks_df = with_cumulative_weights(
        taxis_df.groupBy("value").agg(F.count("*").alias("taxis")), [], ["taxis"]
    )
    return taxis_df.join(ranks_df, "value").select(
        "taxi_id",
        "first_date",
        "last_date",
        "active_days",
        "longest_streak",
        *kpi_columns("total_trips", "total_revenue", "revenue_per_active_hour"),
        "median_daily_revenue",
        (F.col("taxis_below") + 1).alias("revenue_rank"),
    )


def taxi_company_history(trips_df: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) tracking each taxi's company.

    Each day is assigned to the company with the most trips, breaking ties by ascending name.
    Inactive days don't end a validity period, and `valid_to` is exclusive.
    """
    valid_df = filter_dated_trips(trips_df).filter(
        is_known("taxi_id") & is_known("company")
    )
    daily_df = (
        valid_df.groupBy("taxi_id", "trip_date", "company")
        .count()
        .groupBy("taxi_id", "trip_date")
        .agg(F.min(F.struct(-F.col("count"), "company"))["company"].alias("company"))
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("trip_date")
    unbounded_window = taxi_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = daily_df.withColumns(
        {
            "days_left": F.count("*").over(unbounded_window)
            - F.row_number().over(taxi_window)
            + 1,
            "previous": F.lag("company").over(taxi_window),
        }
    ).filter(~F.col("company").eqNullSafe(F.col("previous")))
    valid_to = F.lead("trip_date").over(taxi_window)
    return changes_df.select(
        "taxi_id",
        F.col("trip_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        "company",
        valid_to.isNull().alias("is_current"),
        (F.col("days_left") - F.lead("days_left", default=0).over(taxi_window)).alias(
            "active_days"
        ),
    )
