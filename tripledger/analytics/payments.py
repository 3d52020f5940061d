"""Additional analyses that extend the payment mix mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.analytics.marts import PAYMENT_MIX, filter_dated_trips
from tripledger.functions.measures import (
    kpi_columns,
    safe_divide,
    sum_columns,
    total,
    trip_totals,
)
from tripledger.functions.text import fold_case_and_accents, fill_unknown


def _aggregate_by_payment_type(trips_df: DataFrame) -> DataFrame:
    return (
        filter_dated_trips(trips_df)
        .groupBy("trip_date", fill_unknown("payment_type"))
        .agg(*trip_totals())
    )


def payment_mix_share(trips_df: DataFrame) -> DataFrame:
    """Compute each payment type's share of daily trips and revenue."""
    date_window = Window.partitionBy("trip_date")
    return _aggregate_by_payment_type(trips_df).select(
        *PAYMENT_MIX.keys,
        *kpi_columns(*PAYMENT_MIX.measures),
        safe_divide(F.col("trips"), F.sum("trips").over(date_window)).alias(
            "trip_share"
        ),
        safe_divide(F.col("revenue"), total("revenue", over=date_window)).alias(
            "revenue_share"
        ),
    )


def payment_mix_folded(trips_df: DataFrame) -> DataFrame:
    """Compute the payment mix with case- and accent-insensitive grouping.

    Each type is labelled with its lexicographically smallest spelling across all dates, so the
    label is consistent from day to day.
    """
    normalized_df = _aggregate_by_payment_type(trips_df).withColumn(
        "folded", fold_case_and_accents(F.col("payment_type"))
    )
    return (
        normalized_df.withColumn(
            "payment_type", F.min("payment_type").over(Window.partitionBy("folded"))
        )
        .groupBy(*PAYMENT_MIX.keys)
        .agg(F.count("*").alias("spellings"), *sum_columns("trips", "revenue"))
        .select(*PAYMENT_MIX.keys, "spellings", *kpi_columns(*PAYMENT_MIX.measures))
    )
