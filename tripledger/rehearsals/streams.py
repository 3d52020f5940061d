"""Streaming scenarios that replay full tables out of order across a query restart."""

import math
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.analytics.marts import EXECUTIVE, HOURLY
from tripledger.operators.cleaning import filter_valid_date_partitions
from tripledger.operators.drift import filter_data_file_lines
from tripledger.plans.lake import Lake
from tripledger.rehearsals.sandbox import scratch_lake
from tripledger.schemas import (
    EXTENDED_TRIP,
    STAGED_BATCH_TRIP,
    RAW_LINE,
    SOURCE_RECORD,
    STORED_TRIP,
    TRIP_FIELDS,
    TRIP_STRING_COLUMNS,
    Columns,
)
from tripledger.sources.files import mark_if_clustered
from tripledger.sources.snapshot import AS_OF, read_table, read_trips
from tripledger.sources.tables import DatePartitionedTable
from tripledger.streaming import figures, layers
from tripledger.streaming.batches import StreamConfig, read_parquet_stream


def stream_ingest_raw(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream each source record into the raw layer exactly once and return the layer's rows."""
    lake = scratch_lake(spark)
    records = read_table(spark, snapshot, "source_trips")
    replay_as_stream(
        records, SOURCE_RECORD, lake, layers.land_records, lake.raw, lake.rejects
    )
    return filter_valid_date_partitions(lake.raw.read()).select(
        "record_id", "dt", *TRIP_FIELDS
    )


def stream_stage_and_load(
    spark: SparkSession, snapshot: str, now: datetime = AS_OF
) -> DataFrame:
    """Stream raw files through staging and loading as they arrive, and return the trips table."""
    lake = scratch_lake(spark)
    raw = lake.raw
    for split_df, num_batches in split_into_deliveries(
        read_table(spark, snapshot, "raw_trips")
    ):
        days = raw.append(mark_if_clustered(split_df.drop("file_no"), "dt"))
        raw_stream = raw.read_stream(
            **_build_trigger_options(num_batches, sum(map(raw.file_count, days)))
        )
        layers.restage_and_load(
            raw_stream, lake, _get_progress(lake), now
        ).awaitTermination()
    return lake.trips.read().drop("loaded_at")


def stream_extra_fields(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream raw lines with schema drift and return the staged fields not in the warehouse schema.

    A trip with no extra fields produces one row with a null field name and value.
    """
    lake = scratch_lake(spark)

    def start_query(lines: DataFrame, config: StreamConfig) -> StreamingQuery:
        return layers.stage_arriving_lines(
            filter_data_file_lines(lines),
            lake.raw,
            lake.staged,
            lake.rejected_lines,
            config,
        )

    replay_as_stream(
        read_table(spark, snapshot, "raw_lines"), RAW_LINE, lake, start_query
    )
    extra_fields = F.explode_outer("other_fields").alias("field_name", "field_value")
    exploded = lake.staged.read_as(EXTENDED_TRIP).select("*", extra_fields)
    line_id = F.col("ingest_seq").alias("line_id")
    return exploded.select("dt", "business_key", "field_name", line_id, "field_value")


def stream_upsert_trips(
    spark: SparkSession, snapshot: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert a stream of staged rows, keeping the latest per key, and return the trips table."""
    lake = scratch_lake(spark, snapshot, "stg_trips")
    trips = lake.trips
    staged = read_table(spark, snapshot, "staged_batch")
    replay_as_stream(
        staged, STAGED_BATCH_TRIP, lake, partial(layers.upsert_staged, now=now), trips
    )
    return trips.read()


def stream_zone_demand(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return trip counts and fares per hour and pickup area from the deduplicated raw stream."""
    lake = scratch_lake(spark)
    demand = DatePartitionedTable(
        lake.warehouse, "zone_demand", figures.ZONE_DEMAND_COLUMNS
    )
    raw_trips = read_table(spark, snapshot, "raw_trips")
    replay_as_stream(
        raw_trips, TRIP_STRING_COLUMNS, lake, figures.track_zone_demand, demand
    )
    return demand.read().drop("trip_date")


def stream_hourly_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the hourly mart, updated incrementally from a stream of loaded trips."""
    lake = scratch_lake(spark)
    hourly_mart = lake.mart(HOURLY.name)
    replay_as_stream(
        read_trips(spark, snapshot),
        STORED_TRIP,
        lake,
        figures.track_hourly_kpis,
        hourly_mart,
    )
    return hourly_mart.read()


def stream_executive_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the executive mart, updated incrementally from a stream of loaded trips."""
    lake = scratch_lake(spark)
    member_totals = DatePartitionedTable(
        lake.warehouse, "member_totals", figures.MEMBER_TOTALS_COLUMNS
    )
    executive_mart = lake.mart(EXECUTIVE)
    trips = read_trips(spark, snapshot)
    replay_as_stream(
        trips,
        STORED_TRIP,
        lake,
        figures.track_executive_kpis,
        member_totals,
        executive_mart,
    )
    return executive_mart.read()


def stream_taxi_shifts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each taxi's shifts, updated incrementally from a stream of loaded trips."""
    lake = scratch_lake(spark)
    blocks = DatePartitionedTable(
        lake.warehouse, "work_blocks", figures.WORK_BLOCK_COLUMNS
    )
    shifts = DatePartitionedTable(lake.warehouse, "taxi_shifts", figures.SHIFT_COLUMNS)
    replay_as_stream(
        read_trips(spark, snapshot),
        STORED_TRIP,
        lake,
        figures.track_shifts,
        blocks,
        shifts,
    )
    return shifts.read().drop("trip_date")


def replay_as_stream(
    df: DataFrame,
    schema: Columns,
    lake: Lake,
    start_query: Callable[..., StreamingQuery],
    *sinks: object,
) -> None:
    """Write `df` to the inbox in splits, and run `start_query(stream, *sinks, config)` on each."""
    inbox = lake.root / "inbox"
    for split_df, num_batches in split_into_deliveries(df):
        writer = split_df.write.option(
            "maxRecordsPerFile", math.ceil(split_df.count() / num_batches)
        )
        writer.parquet(inbox.path, mode="append")
        stream = read_parquet_stream(
            inbox,
            schema,
            **_build_trigger_options(num_batches, inbox.count("*.parquet")),
        )
        start_query(stream, *sinks, _get_progress(lake)).awaitTermination()


def split_into_deliveries(df: DataFrame) -> list[tuple[DataFrame, int]]:
    """Split a file-backed DataFrame in two and return each split with its micro-batch count.

    Rows are assigned by a hash of their file name and row index, so that late rows, older versions
    and duplicates occur both before and after the restart.
    """
    in_first_split = F.xxhash64("_metadata.file_name", "_metadata.row_index") < 0
    return [(df.filter(in_first_split), 2), (df.filter(~in_first_split), 1)]


def _build_trigger_options(num_batches: int, num_files: int) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(max(math.ceil(num_files / num_batches), 1))}


def _get_progress(lake: Lake) -> StreamConfig:
    return StreamConfig(lake.root / "progress")
