"""Audits of trip identity conflicts between the business key and the source trip ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import exact_sum, revenue_excluding
from tripledger.functions.text import strip_to_null
from tripledger.operators.cleaning import (
    filter_valid_date_partitions,
    parse_and_key_trips,
)
from tripledger.operators.components import connected_components
from tripledger.operators.groups import GroupTable, with_group_totals
from tripledger.schemas import START
from tripledger.scratch import Workspace, materialize

DAILY_DEDUP_KEY = ["dt", "business_key"]
# Non-key fields that the source is known to correct.
CORRECTABLE_FIELDS = ("tips", "trip_seconds", "payment_type")


def key_collisions(raw_df: DataFrame) -> DataFrame:
    """Find keys where staging merges different trip IDs, with the revenue of the dropped IDs."""
    has_id = F.col("trip_id").isNotNull()
    amount_exprs = [
        F.when(has_id, F.min_by(name, "ingest_seq")).alias(name)
        for name in ("fare", "tips")
    ]
    id_stats = (
        _parse_with_keys(filter_valid_date_partitions(raw_df))
        .groupBy(*DAILY_DEDUP_KEY, "trip_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("ingest_seq").alias("ingest_seq"),
            *amount_exprs,
        )
    )
    key_stats = id_stats.groupBy(*DAILY_DEDUP_KEY).agg(
        F.sum("rows").alias("raw_rows"),
        F.count("trip_id").alias("trip_ids"),
        F.min_by(F.struct("trip_id", "fare", "tips"), "ingest_seq").alias("kept"),
        exact_sum("fare", "tips").alias("revenue"),
    )
    return key_stats.filter(F.col("trip_ids") > 1).select(
        *DAILY_DEDUP_KEY,
        "raw_rows",
        "trip_ids",
        F.col("kept.trip_id").alias("kept_trip_id"),
        revenue_excluding("kept.fare", "kept.tips").alias("dropped_revenue"),
    )


def lost_corrections(raw_df: DataFrame) -> DataFrame:
    """Find keys whose first and last versions in a partition differ; staging keeps the first."""
    trips_df = parse_and_key_trips(filter_valid_date_partitions(raw_df)).withColumn(
        "payment_type", strip_to_null(F.col("payment_type"))
    )
    correctable_values = F.struct(*CORRECTABLE_FIELDS)
    first_last_df = trips_df.groupBy(*DAILY_DEDUP_KEY).agg(
        F.count("*").alias("copies"),
        F.min("ingest_seq").alias("first_ingest_seq"),
        F.max("ingest_seq").alias("last_ingest_seq"),
        F.min_by(correctable_values, "ingest_seq").alias("first"),
        F.max_by(correctable_values, "ingest_seq").alias("last"),
    )
    comparison_cols = {
        f"{version}_{name}": F.col(version)[name]
        for name in CORRECTABLE_FIELDS
        for version in ("first", "last")
    }
    return (
        first_last_df.filter(~F.col("first").eqNullSafe(F.col("last")))
        .withColumns(comparison_cols)
        .drop("first", "last")
    )


def latest_trip_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest record across partitions per trip ID, or per business key if it has no ID."""
    version = F.struct(
        "ingest_seq", "trip_id", "business_key", START, "fare", "tips", "payment_type"
    )
    latest_per_key = (
        _parse_with_keys(filter_valid_date_partitions(raw_df))
        .groupBy("trip_id", "business_key")
        .agg(F.max(version).alias("version"), F.count("*").alias("copies"))
    )
    latest_per_trip = latest_per_key.groupBy(
        "trip_id", F.when(F.col("trip_id").isNull(), F.col("business_key"))
    ).agg(
        F.max("version").alias("version"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("key_count"),
    )
    return latest_per_trip.select("version.*", "copies", "key_count")


def resolve_trip_identities(raw_df: DataFrame) -> DataFrame:
    """Assign one group ID to all raw rows transitively linked by business key or trip ID.

    Each business key becomes one node, identified by its first `ingest_seq`. Only IDs shared by
    multiple keys create edges, so connected components runs on a small subset of the raw layer.
    Group sizes come from per-key counts, and the raw rows are joined only once, at the end.
    """
    keyed_df = materialize(
        _parse_with_keys(raw_df).select(
            "ingest_seq", F.unhex("business_key").alias("key"), "trip_id"
        )
    )
    with Workspace(raw_df.sparkSession) as workspace:
        key_id_pairs = workspace.store(
            keyed_df.groupBy("key", "trip_id").agg(
                F.min("ingest_seq").alias("first_row"), F.count("*").alias("rows")
            )
        )
        nodes = key_id_pairs.groupBy("key").agg(
            F.min("first_row").alias("node"),
            F.sum("rows").alias("key_rows"),
            F.count("*").alias("load"),
        )
        nodes = GroupTable(nodes, "key", store=workspace.store)
        trip_ids = key_id_pairs.filter(F.col("trip_id").isNotNull())
        trip_ids = workspace.store(nodes.attach_to(trip_ids).select("trip_id", "node"))
        shared_ids = trip_ids.groupBy("trip_id").agg(
            F.min("node").alias("peer"), F.count("*").alias("load")
        )
        shared_ids = GroupTable(
            shared_ids.filter(F.col("load") > 1), "trip_id", store=workspace.store
        )
        components = connected_components(
            shared_ids.attach_to(trip_ids), "node", "peer", workspace.store
        )
        key_groups = workspace.store(
            nodes.rows.join(components, "node", "left").select(
                "key", "key_rows", F.coalesce("root", "node").alias("group_id")
            )
        )
        key_groups = with_group_totals(
            key_groups,
            "group_id",
            workspace.store,
            group_rows=F.sum("key_rows"),
            group_keys=F.count("*"),
        )
        resolved_df = GroupTable(key_groups, "key", "key_rows").attach_to(keyed_df)
    return resolved_df.select("ingest_seq", "group_id", "group_rows", "group_keys")


def _parse_with_keys(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows, add the business key and trim `trip_id`, converting blanks to null."""
    return parse_and_key_trips(raw_df).withColumn(
        "trip_id", strip_to_null(F.col("trip_id"))
    )
