"""Dry-run audits of an upsert into the trips table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import exact_row_sum
from tripledger.operators.conform import conform, last_per_key, with_key
from tripledger.schemas import CONFORMED_TRIP


def load_audit(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row of upsert counts. Attempted rows that add no new key count as updates."""
    batch = conform(staged).select("dt", "business_key")
    new_keys = (
        with_key(batch)
        .select("business_key")
        .distinct()
        .join(trips, "business_key", "left_anti")
    )
    partition_counts = batch.groupBy("dt").agg(
        F.count_if(F.col("business_key").isNull()).alias("dropped"),
        F.count("business_key").alias("attempted"),
    )
    counts = partition_counts.unionByName(
        trips.agg(F.count("*").alias("before")), allowMissingColumns=True
    )
    counts = counts.unionByName(
        new_keys.agg(F.count("*").alias("inserted")), allowMissingColumns=True
    )
    rows_dropped, rows_attempted, rows_before, rows_inserted = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("dropped", "attempted", "before", "inserted")
    )
    return counts.agg(
        F.count("dt").alias("partitions_processed"),
        rows_dropped.alias("rows_dropped"),
        rows_attempted.alias("rows_attempted"),
        rows_before.alias("rows_before"),
        rows_inserted.alias("rows_inserted"),
        (rows_before + rows_inserted).alias("rows_after"),
        (rows_attempted - rows_inserted).alias("rows_updated"),
    )


def change_log(staged: DataFrame, trips: DataFrame) -> DataFrame:
    """Classify each batch key as insert, update or unchanged, and list the columns that differ."""
    batch = last_per_key(with_key(conform(staged)))
    joined = batch.alias("new").join(
        trips.withColumn("known", F.lit(True)).alias("old"), "business_key", "left"
    )
    changed_columns = (
        F.when(~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), name)
        for name in sorted(CONFORMED_TRIP)
        if name != "business_key"
    )
    is_matched = F.col("known").isNotNull()
    has_changes = F.col("changed") != ""
    return joined.withColumn("changed", F.concat_ws(",", *changed_columns)).select(
        "business_key",
        F.when(~is_matched, "insert")
        .when(has_changes, "update")
        .otherwise("unchanged")
        .alias("action"),
        F.when(is_matched & has_changes, F.col("changed")).alias("changed_columns"),
        F.col("old.trip_date").alias("old_trip_date"),
        F.col("new.trip_date").alias("new_trip_date"),
        F.when(is_matched, exact_row_sum("old.fare", "old.tips")).alias("old_revenue"),
        exact_row_sum("new.fare", "new.tips").alias("new_revenue"),
    )
