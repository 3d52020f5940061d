"""Row numbers, running aggregates and lead values for groups too large for one task.

A window sorts each group in a single task. These operators instead range-partition the rows into
roughly equal partitions (the `slice` column), so a large group spans many. Each partition is
processed independently, then adjusted with carry values from the same group in other partitions.
Only a partition's first and last groups can cross its boundaries, so there are at most two carry
rows per shuffle partition regardless of table size, and they are broadcast.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.groups import MergeableAggregate
from tripledger.scratch import materialize

# `monotonically_increasing_id` starts each partition at its index multiplied by this value.
IDS_PER_PARTITION = 2**33


def with_increasing_id(
    df: DataFrame, order: Sequence[str], output_col: str, scanned: bool = False
) -> DataFrame:
    """Sort `df` globally and add a unique, non-consecutive ID that increases with `order`.

    Only exact duplicates may tie. A tiebreaker is added first so that heavily duplicated rows can
    spread across tasks. It is assigned after a local sort to keep task retries deterministic.
    Set `scanned` to skip that sort for unshuffled file scans, whose order is already stable.
    """
    deterministic_df = df if scanned else df.sortWithinPartitions(*order)
    tagged_df = deterministic_df.withColumn("origin", F.monotonically_increasing_id())
    sorted_df = tagged_df.repartitionByRange(*order, "origin").sortWithinPartitions(
        *order
    )
    return sorted_df.withColumn(output_col, F.monotonically_increasing_id()).drop(
        "origin"
    )


def with_row_index(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a consecutive, 0-based row index sorted by `order`."""
    partitioned_df = _materialize_range_partitions(
        with_increasing_id(df, order, output_col)
    )
    # Safe to collect: one count per shuffle partition.
    sizes = dict(partitioned_df.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("slice")
    ]
    return partitioned_df.withColumn(
        output_col, offset + F.col(output_col) % IDS_PER_PARTITION
    ).drop("slice")


def with_preceding_aggregates(
    df: DataFrame, key: str, order: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; null for the first row.

    `key` must be non-null, and `order` must be unique within a group.
    """
    partitioned_df = _materialize_range_partitions(df.repartitionByRange(key, *order))
    preceding_frame = (Window.unboundedPreceding, -1)
    local_window = (
        Window.partitionBy("slice", key).orderBy(*order).rowsBetween(*preceding_frame)
    )
    carry_window = (
        Window.partitionBy(key).orderBy("slice").rowsBetween(*preceding_frame)
    )

    boundary_df = _aggregate_boundary_groups(
        partitioned_df,
        key,
        [agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()],
    )
    carry_cols = [
        agg_func(F.col(name)).over(carry_window).alias(name)
        for name, (agg_func, _) in aggregates.items()
    ]
    carry_df = boundary_df.select("slice", key, F.struct(*carry_cols).alias("carry"))
    result_cols = {
        name: _merge_pair(
            agg_func, agg_func(value).over(local_window), F.col("carry")[name]
        )
        for name, (agg_func, value) in aggregates.items()
    }
    joined_df = partitioned_df.join(F.broadcast(carry_df), ["slice", key], "left")
    return joined_df.withColumns(result_cols).drop("slice", "carry")


def with_next_value(
    df: DataFrame, key: str, order: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the next row's `value` within each group, like `lead`; null for the last row.

    `key` and `value` must be non-null, and `order` must be unique within a group.
    """
    partitioned_df = _materialize_range_partitions(df.repartitionByRange(key, *order))
    boundary_df = _aggregate_boundary_groups(
        partitioned_df, key, [F.min_by(value, F.struct(*order)).alias("opening")]
    )
    next_partition_value = F.lead("opening").over(
        Window.partitionBy(key).orderBy("slice")
    )
    carry_df = boundary_df.select("slice", key, next_partition_value.alias("carry"))
    local_lead = F.lead(value).over(Window.partitionBy("slice", key).orderBy(*order))
    joined_df = partitioned_df.withColumn(output_col, local_lead).join(
        F.broadcast(carry_df), ["slice", key], "left"
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, "carry")).drop(
        "slice", "carry"
    )


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    """Materialize `df` with its partition IDs, as sampled range bounds can change on reuse."""
    return materialize(df.withColumn("slice", F.spark_partition_id()))


def _aggregate_boundary_groups(
    partitioned_df: DataFrame, key: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute `aggregates` for the first and last group in each partition."""
    key_bounds = partitioned_df.groupBy("slice").agg(
        F.array(F.min(key), F.max(key)).alias("ends")
    )
    boundary_keys = key_bounds.select("slice", F.explode("ends").alias(key))
    boundary_rows = partitioned_df.join(
        F.broadcast(boundary_keys), ["slice", key], "left_semi"
    )
    return boundary_rows.groupBy("slice", key).agg(*aggregates)


def _merge_pair(agg_func: Callable, left: Column, right: Column) -> Column:
    """Merge two partial results of `agg_func`, ignoring nulls."""
    if agg_func is F.sum:
        return F.coalesce(left + right, left, right)
    return {F.min: F.least, F.max: F.greatest}[agg_func](left, right)
