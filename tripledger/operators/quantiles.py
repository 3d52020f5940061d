"""Exact quantiles and ranks without holding a group's values in one task.

Spark's `percentile` keeps all of a group's values in one aggregation buffer. These operators
instead build a histogram and assign the distinct values to narrow log-scale buckets. Bucket
totals identify the bucket containing a target rank, and only that bucket is sorted.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.measures import sum_columns

# Each bucket is about 0.4% wide, and all finite doubles fit in fewer than 400,000 buckets.
BUCKETS_PER_LOG_UNIT = 256


def with_cumulative_weights(
    histogram: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Add cumulative sums to a histogram with one row per group and distinct, finite `value`.

    For each weight `w`, adds `w_below`, its sum over the group's lower values, and `w_total`.
    `predicate` filters on `w`, `w_below` and `w_total`, and must hold for a range of values
    whenever it holds for any value in that range. It is applied to whole buckets first to prune
    those that cannot match.
    """
    value = F.col("value").cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    # Both join keys are non-nullable, so Spark adds no filters and both branches share one shuffle.
    group_key = F.struct(*keys) if keys else F.struct(value.isNull().alias("whole"))
    bucketed_df = histogram.select(
        group_key.alias("group"),
        F.coalesce(bucket, F.lit(0)).alias("band"),
        "value",
        *weights,
    )

    def build_preceding_sums(window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"{w}_below": F.coalesce(F.sum(w).over(preceding_window), F.lit(0))
            for w in weights
        }

    predicate = F.lit(True) if predicate is None else predicate
    group_window = Window.partitionBy("group")
    buckets = (
        bucketed_df.groupBy("group", "band")
        .agg(*sum_columns(*weights))
        .withColumns(build_preceding_sums(group_window.orderBy("band")))
        .withColumns({f"{w}_total": F.sum(w).over(group_window) for w in weights})
        .filter(predicate)
        .drop(*weights)
    )
    sums_in_bucket = build_preceding_sums(
        Window.partitionBy("group", "band").orderBy("value")
    )
    return (
        bucketed_df.join(buckets, ["group", "band"])
        .withColumns(
            {
                name: F.col(name) + local_sum
                for name, local_sum in sums_in_bucket.items()
            }
        )
        .filter(predicate)
        .withColumns({key: F.col("group")[key] for key in keys})
        .drop("group", "band")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `histogram_quantiles` of `value` for each group with at least one non-null value."""
    grouped = df.filter(value.isNotNull()).groupBy(
        *keys, value.cast("double").alias("value")
    )
    return histogram_quantiles(grouped.agg(F.count("*").alias("n")), keys, quantiles)


def histogram_quantiles(
    histogram: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles from each group's distinct `value`s and counts `n`.

    Returns the keys, `value_count`, and for each name in `quantiles`: the quantile itself,
    `<name>_floor` (the greatest value not above it) and `<name>_above` (the count above it).
    """
    start_rank = F.col("n_below")
    end_rank = F.col("n_below") + F.col("n")
    target_ranks = {
        name: (F.col("n_total") - 1) * probability
        for name, probability in quantiles.items()
    }
    is_adjacent = {
        name: (start_rank <= F.ceil(rank)) & (F.floor(rank) < end_rank)
        for name, rank in target_ranks.items()
    }

    aggregates = []
    for name, rank in target_ranks.items():
        adjacent_value = F.when(is_adjacent[name], F.col("value"))
        lower = F.min(adjacent_value)
        upper = F.max(adjacent_value)
        aggregates += [
            (lower + (upper - lower) * F.max(rank - F.floor(rank))).alias(name),
            lower.alias(f"{name}_floor"),
            F.max(F.when(is_adjacent[name], F.col("n_total") - end_rank)).alias(
                f"{name}_above"
            ),
        ]
    adjacent_df = with_cumulative_weights(
        histogram, keys, ["n"], reduce(operator.or_, is_adjacent.values())
    )
    return adjacent_df.groupBy(*keys).agg(
        F.max("n_total").alias("value_count"), *aggregates
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the keys and median of each group that has a non-null `value`."""
    return exact_quantiles(df, keys, value, {output_col: 0.5}).select(*keys, output_col)
