"""Taxi utilization: shift sessionization, idle time between trips and hourly occupancy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    seconds_between,
)
from tripledger.functions.measures import (
    EFFICIENCY_KPIS,
    exact_sum,
    seconds_to_hours,
    kpi_columns,
    rate,
    sum_columns,
    trip_totals,
)
from tripledger.functions.text import is_known, fill_unknown
from tripledger.operators.ordering import with_next_value
from tripledger.operators.quantiles import histogram_quantiles
from tripledger.schemas import DROPOFF, END, PICKUP, START
from tripledger.scratch import materialize

# A gap longer than this ends the shift and does not count as idle time.
SHIFT_GAP_SECONDS = 4 * 3600
MAX_TRIP_SECONDS = 24 * 3600

SPAN_TOTALS = ("trips", "revenue", "seconds")


def _filter_known_taxi_and_start(trips: DataFrame) -> DataFrame:
    return trips.filter(is_known("taxi_id") & F.col(START).isNotNull())


def aggregate_work_blocks(trips: DataFrame) -> DataFrame:
    """Aggregate each known taxi's trips into four-hour tumbling windows (`block`) by start time.

    Gaps within a block never exceed the shift gap, so its trips always belong to the same shift.
    This limits skew: even a taxi ID shared by a third of the fleet yields at most six rows per
    day. Also supports streaming DataFrames.
    """
    block = F.floor(F.unix_seconds(START) / SHIFT_GAP_SECONDS)
    return (
        _filter_known_taxi_and_start(trips)
        .groupBy("taxi_id", block.alias("block"))
        .agg(
            F.min(START).alias("shift_start"),
            F.max(F.greatest(START, END)).alias("shift_end"),
            *trip_totals(),
        )
        .drop("tips")
    )


def merge_blocks_into_shifts(blocks: DataFrame) -> DataFrame:
    """Sessionize the output of `aggregate_work_blocks` into shifts.

    A new shift starts when the gap since the latest end of all earlier trips exceeds
    `SHIFT_GAP_SECONDS`.
    """
    taxi_window = Window.partitionBy("taxi_id").orderBy("shift_start")
    max_prior_end = F.max("shift_end").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.withColumn(
            "opens",
            seconds_between(max_prior_end, F.col("shift_start")) > SHIFT_GAP_SECONDS,
        )
        .withColumn("shift", F.count_if("opens").over(taxi_window))
        .groupBy("taxi_id", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            *sum_columns(*SPAN_TOTALS),
        )
        .drop("shift")
    )


def taxi_shifts(trips: DataFrame) -> DataFrame:
    """Return one row per shift, with revenue per shift hour and per active hour."""
    shift_hours = seconds_to_hours(
        seconds_between(F.col("shift_start"), F.col("shift_end"))
    )
    return merge_blocks_into_shifts(aggregate_work_blocks(trips)).select(
        "taxi_id",
        "shift_start",
        "shift_end",
        *kpi_columns(*EFFICIENCY_KPIS),
        rate(F.col("revenue"), shift_hours).alias("revenue_per_shift_hour"),
    )


def idle_time_by_zone(trips: DataFrame) -> DataFrame:
    """Compute idle time and the share of next pickups in the same area, by dropoff area."""
    taxi_trips = _filter_known_taxi_and_start(trips).select(
        "taxi_id",
        START,
        END,
        "business_key",
        fill_unknown(PICKUP),
        fill_unknown(DROPOFF),
    )
    trips_with_next = with_next_value(
        taxi_trips, "taxi_id", [START, "business_key"], F.struct(START, PICKUP), "next"
    )
    wait_histogram = materialize(
        trips_with_next.withColumn(
            "value", seconds_between(F.col(END), F.col("next")[START])
        )
        .filter(F.col("value").between(0, SHIFT_GAP_SECONDS))
        .groupBy(DROPOFF, "value")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("next")[PICKUP] == F.col(DROPOFF)).alias("stayed"),
        )
    )
    wait_stats = wait_histogram.groupBy(DROPOFF).agg(
        F.sum("n").alias("waits"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n") / 60).alias(
            "avg_wait_minutes"
        ),
        F.when(is_known(DROPOFF), F.sum("stayed") / F.sum("n")).alias(
            "same_area_share"
        ),
    )
    return wait_stats.join(
        histogram_quantiles(wait_histogram, [DROPOFF], {"median": 0.5}), DROPOFF
    ).select(
        DROPOFF,
        "waits",
        "avg_wait_minutes",
        (F.col("median") / 60).alias("median_wait_minutes"),
        "same_area_share",
    )


def occupied_hours(trips: DataFrame) -> DataFrame:
    """Compute occupied time, prorated revenue and peak concurrent trips per clock hour.

    Peak concurrency uses a sweep line over start and end events. The running sum is computed
    within each second and then across the hour's seconds, so no task sorts a whole hour of trips.
    """
    duration = seconds_between(F.col(START), F.col(END))
    intervals = (
        trips.filter((duration > 0) & (duration <= MAX_TRIP_SECONDS))
        .groupBy(F.unix_micros(START).alias("begins"), F.unix_micros(END).alias("ends"))
        .agg(F.count("*").alias("trips"), exact_sum("fare", "tips").alias("revenue"))
    )
    start = F.col("begins")
    end = F.col("ends")
    hour = F.col("hour")
    trip_count = F.col("trips")
    hour_buckets = F.sequence(
        _floor_to(start, MICROS_PER_HOUR), end - 1, F.lit(MICROS_PER_HOUR)
    )
    overlap_start = F.greatest(start, hour)
    overlap_end = F.least(end, hour + MICROS_PER_HOUR)
    events = intervals.withColumn("hour", F.explode(hour_buckets)).select(
        "*",
        F.stack(F.lit(2), overlap_start, trip_count, overlap_end, -trip_count).alias(
            "moment", "change"
        ),
    )
    measures = {
        "trips_running": trip_count,
        "occupied_hours": (overlap_end - overlap_start) / MICROS_PER_HOUR * trip_count,
        "prorated_revenue": (overlap_end - overlap_start)
        / (end - start)
        * F.col("revenue"),
    }
    by_timestamp = events.groupBy("hour", "moment").agg(
        *(
            F.sum(F.when(F.col("change") > 0, expr)).alias(name)
            for name, expr in measures.items()
        ),
        F.sum("change").alias("change"),
        F.sum("change").alias("peak_trips"),
    )

    def roll_up_buckets(
        buckets: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        """Aggregate time buckets by `keys`, offsetting each peak by the preceding net change."""
        offset = F.sum("change").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - F.col("change")
        adjusted = buckets.withColumn("peak_trips", offset + F.col("peak_trips"))
        return adjusted.groupBy(*keys).agg(
            *sum_columns(*measures, "change"), F.max("peak_trips").alias("peak_trips")
        )

    by_second = by_timestamp.withColumn(
        "second", _floor_to(F.col("moment"), MICROS_PER_SECOND)
    )
    by_hour = roll_up_buckets(
        roll_up_buckets(by_second, ["hour", "second"], "moment"), ["hour"], "second"
    )
    return by_hour.select(
        F.timestamp_micros(hour).alias("hour_start"), *measures, "peak_trips"
    )


def _floor_to(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))
