"""Revenue and efficiency metrics over time and across dashboard dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.analytics.marts import (
    EXECUTIVE_MEASURES,
    filter_dated_trips,
    compute_executive_measures,
    fleet_total,
    aggregate_member_totals,
)
from tripledger.functions.dates import explode_periods
from tripledger.functions.measures import (
    EFFICIENCY_KPIS,
    TOTALS,
    seconds_to_hours,
    has_outlier_flag,
    kpi_columns,
    rate,
    sum_if,
    sum_columns,
    total,
    trip_totals,
)
from tripledger.functions.text import is_known, fill_unknown
from tripledger.schemas import PICKUP
from tripledger.scratch import materialize

DAYS_PER_WEEK = 7


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest `trip_date` in `df`."""
    return df.agg(
        F.explode(F.sequence(F.min("trip_date"), F.max("trip_date"))).alias("trip_date")
    )


def performance_trend(trips: DataFrame) -> DataFrame:
    """Compute rolling 7-day, week-on-week and month-to-date metrics for every calendar day."""
    daily_totals = filter_dated_trips(trips).groupBy("trip_date").agg(*trip_totals())
    lag_days = F.col("age")
    # Each day's totals contribute to that date and the following seven.
    exploded = daily_totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK)))
    )
    rolling_totals = exploded.groupBy(
        F.date_add("trip_date", lag_days).alias("trip_date")
    ).agg(
        sum_if(lag_days == 0, "trips").alias("trips"),
        sum_if(lag_days == 0, "revenue").alias("revenue"),
        sum_if(lag_days < DAYS_PER_WEEK, "revenue").alias("week_revenue"),
        sum_if(lag_days < DAYS_PER_WEEK, "seconds").alias("week_seconds"),
        sum_if(lag_days == DAYS_PER_WEEK, "revenue").alias("week_before"),
    )
    month_window = Window.partitionBy(F.trunc("trip_date", "month")).orderBy(
        "trip_date"
    )
    rolling_rate = rate(F.col("week_revenue"), seconds_to_hours(F.col("week_seconds")))
    gap_filled = (
        build_date_spine(daily_totals)
        .join(rolling_totals, "trip_date", "left")
        .fillna(0)
    )
    return gap_filled.select(
        "trip_date",
        *kpi_columns("total_trips", "total_revenue"),
        F.col("week_revenue").alias("revenue_7d"),
        rolling_rate.alias("revenue_per_active_hour_7d"),
        rate(F.col("revenue"), F.col("week_before")).alias("week_on_week_ratio"),
        total("revenue", over=month_window).alias("month_to_date_revenue"),
    )


def period_kpis(trips: DataFrame) -> DataFrame:
    """Compute executive KPIs and active taxi counts by week, by month and overall."""
    period_cols = ["grain", "period_start"]
    totals = materialize(
        aggregate_member_totals(trips)
        .select("*", explode_periods(F.col("trip_date"), "week", "month", "all"))
        .groupBy(F.struct(*period_cols).alias("period"), "dimension", "member")
        .agg(*sum_columns("trips", "revenue", "seconds"))
    )
    counts = totals.groupBy("period").agg(
        fleet_total("trips").alias("total_trips"),
        F.count_if((F.col("dimension") == "taxi") & is_known("member")).alias(
            "active_taxis"
        ),
    )
    kpis = compute_executive_measures(totals, ["period"]).join(counts, "period")
    return kpis.select("period.*", "total_trips", *EXECUTIVE_MEASURES, "active_taxis")


def weekday_hour_efficiency(trips: DataFrame) -> DataFrame:
    """Compute revenue per active hour by weekday and hour, with its min and max across dates."""
    trips_with_hour = filter_dated_trips(trips).filter(F.col("trip_hour").isNotNull())
    daily_rate = rate(F.col("revenue"), seconds_to_hours(F.col("seconds")))
    return (
        trips_with_hour.groupBy("trip_date", "trip_hour")
        .agg(*trip_totals())
        .groupBy(F.weekday("trip_date").alias("weekday"), "trip_hour")
        .agg(
            F.count("*").alias("day_count"),
            F.min(daily_rate).alias("min_daily_rate"),
            F.max(daily_rate).alias("max_daily_rate"),
            *sum_columns("trips", "revenue", "seconds"),
        )
        .select(
            "weekday",
            "trip_hour",
            "day_count",
            *kpi_columns("total_trips"),
            (F.col("trips") / F.col("day_count")).alias("avg_trips_per_day"),
            *kpi_columns("total_revenue", "revenue_per_active_hour"),
            "min_daily_rate",
            "max_daily_rate",
        )
    )


def outlier_impact(trips: DataFrame) -> DataFrame:
    """Compare daily revenue and efficiency with and without trips flagged as outliers."""
    is_outlier = F.col("flagged")
    clean_rate = rate(
        sum_if(~is_outlier, "revenue"), seconds_to_hours(sum_if(~is_outlier, "seconds"))
    )
    return (
        filter_dated_trips(trips)
        .groupBy("trip_date", has_outlier_flag().alias("flagged"))
        .agg(*trip_totals())
        .groupBy("trip_date")
        .agg(
            F.sum("trips").alias("total_trips"),
            sum_if(is_outlier, "trips").alias("flagged_trips"),
            total("revenue").alias("total_revenue"),
            sum_if(is_outlier, "revenue").alias("flagged_revenue"),
            rate(total("revenue"), seconds_to_hours(total("seconds"))).alias(
                "revenue_per_active_hour"
            ),
            clean_rate.alias("clean_revenue_per_active_hour"),
        )
    )


def kpi_cube(trips: DataFrame) -> DataFrame:
    """Cube the core measures over month, company, pickup area and payment type."""
    categorical_cols = ["company", PICKUP, "payment_type"]
    dimensions = ["trip_month", *categorical_cols]
    dated_trips = filter_dated_trips(trips).withColumns(
        {"trip_month": F.trunc("trip_date", "month")}
        | {name: fill_unknown(name) for name in categorical_cols}
    )
    # The cube expands each row into 16 grouping sets, so pre-aggregate and deduplicate first.
    totals = (
        dated_trips.groupBy(*dimensions)
        .agg(*trip_totals())
        .cube(*dimensions)
        .agg(*sum_columns(*TOTALS))
    )
    distinct_taxis = (
        dated_trips.filter(is_known("taxi_id"))
        .select(*dimensions, "taxi_id")
        .distinct()
    )
    taxi_counts = distinct_taxis.cube(*dimensions).agg(
        F.count_distinct("taxi_id").alias("active_taxis")
    )
    return (
        totals.unionByName(taxi_counts, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(*sum_columns(*TOTALS, "active_taxis"))
        .select(*dimensions, *kpi_columns(*EFFICIENCY_KPIS), "active_taxis")
        .fillna({"active_taxis": 0})
    )
