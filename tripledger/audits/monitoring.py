"""Monitoring checks for feed and warehouse anomalies that row-level validation misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.analytics.marts import filter_dated_trips
from tripledger.analytics.trends import build_date_spine
from tripledger.functions.measures import exact_row_sum, exact_sum
from tripledger.functions.text import fill_unknown
from tripledger.operators.outliers import with_outlier_flags
from tripledger.schemas import OUTLIER_FLAGS, OUTLIER_MEASURES

BASELINE_WEEKS = 4
# Minimum sample size for the median to be robust to a single anomalous day.
MIN_BASELINE_DAYS = 3
# A day is anomalous if its volume differs from the baseline by more than this factor.
VOLUME_TOLERANCE = 2
RECEIPT_COMPONENTS = ("fare", "tips", "tolls", "extras")


def volume_alerts(trips: DataFrame) -> DataFrame:
    """Compare each calendar day's trip count with the same-weekday median of the prior four weeks.

    Days without data have no mart row; here they are reported as `missing` and excluded from
    later baselines. With fewer than three baseline days, the status is `no_baseline`.
    """
    daily_counts = filter_dated_trips(trips).groupBy("trip_date").count()
    baseline_window = (
        Window.partitionBy(F.weekday("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    trip_count = F.col("total_trips")
    baseline = F.col("usual_trips")
    has_baseline = F.count("count").over(baseline_window) >= MIN_BASELINE_DAYS
    status = (
        F.when(trip_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(trip_count * VOLUME_TOLERANCE < baseline, "low")
        .when(trip_count > baseline * VOLUME_TOLERANCE, "high")
        .otherwise("ok")
    )
    return (
        build_date_spine(daily_counts)
        .join(daily_counts, "trip_date", "left")
        .select(
            "trip_date",
            F.coalesce("count", F.lit(0)).alias("total_trips"),
            F.when(
                has_baseline, F.percentile("count", 0.5).over(baseline_window)
            ).alias("usual_trips"),
        )
        .withColumn("status", status)
    )


def stale_outlier_flags(trips: DataFrame) -> DataFrame:
    """Return stored outlier flags that differ when recomputed from their date's current trips.

    Flags are set at staging, so they go stale when a day's trips are loaded from other partitions.
    """
    with_stored_flags = filter_dated_trips(trips).withColumn(
        "stored", F.struct(*OUTLIER_FLAGS)
    )
    flag_comparisons = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("reading"),
            F.coalesce(F.col("stored")[flag], F.lit(False)).alias("stored_flag"),
            F.col(flag).alias("current_flag"),
        )
        for flag, measure in zip(OUTLIER_FLAGS, OUTLIER_MEASURES)
    )
    return (
        with_outlier_flags(with_stored_flags, "trip_date")
        .select("business_key", "trip_date", F.inline(F.array(*flag_comparisons)))
        .filter(F.col("stored_flag") != F.col("current_flag"))
    )


def receipt_mismatches(trips: DataFrame) -> DataFrame:
    """Reconcile `trip_total` with its components; return mismatch counts and amounts by company."""
    discrepancy = F.col("gap")
    negated_components = (-F.col(name) for name in RECEIPT_COMPONENTS)
    return (
        trips.filter(F.col("trip_total").isNotNull())
        .select(
            fill_unknown("company"),
            exact_row_sum("trip_total", *negated_components).alias("gap"),
        )
        .withColumns(
            {
                "above": F.greatest(discrepancy, F.lit(0.0)),
                "below": F.greatest(-discrepancy, F.lit(0.0)),
            }
        )
        .groupBy("company")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(discrepancy != 0).alias("mismatches"),
            exact_sum("above").alias("above_parts"),
            exact_sum("below").alias("below_parts"),
        )
    )
