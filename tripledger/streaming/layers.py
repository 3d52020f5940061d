"""Streaming ingest, stage and load jobs."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.parsing import parse_json_object, parse_timestamp
from tripledger.operators.cleaning import filter_valid_date_partitions
from tripledger.operators.conform import as_stored, conform, last_per_key, with_key
from tripledger.plans.ingest import guard_start_times
from tripledger.plans.lake import Lake
from tripledger.plans.load import load_changes
from tripledger.plans.stage import stage_days
from tripledger.schemas import RAW_LINE, START
from tripledger.scratch import Workspace, materialize_temporarily
from tripledger.sources.files import Folder, overwrite_partitions
from tripledger.sources.raw import RawLayer
from tripledger.sources.staged import StagedLayer
from tripledger.sources.tables import TripsTable
from tripledger.streaming.batches import ProcessedKeyStore, StreamConfig

# Key store partition date for records with a missing or unparseable start time.
SENTINEL_DATE = date(1970, 1, 1)


def land_records(
    records: DataFrame, raw: RawLayer, rejects: Folder, progress: StreamConfig
) -> StreamingQuery:
    """Append records to the raw layer, deduplicated by `record_id`.

    Records with an unparseable start time are written to `rejects`.
    """
    key_store = ProcessedKeyStore(
        progress.folder / "records", "record_id", {"record_id": "bigint"}
    )
    start_date = F.to_date(parse_timestamp(F.col(START)))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(raw.spark) as workspace:
            new_df, dates = key_store.admit(batch_df, batch_id, workspace.store)
            guard_start_times(new_df.drop("dt"), rejects, f"batch-{batch_id}")
            valid_df = new_df.filter(start_date.isNotNull()).drop("published_at", "dt")
            if progress.is_replay(batch_id):
                existing_df = raw.read(sorted(set(dates).intersection(raw.days())))
                valid_df = valid_df.join(existing_df, "record_id", "left_anti")
            raw.land(valid_df, ["start", "record_id"])

    return progress.start(
        records.withColumn("dt", F.coalesce(start_date, F.lit(SENTINEL_DATE))),
        ingest_batch,
    )


def stage_arriving_lines(
    lines: DataFrame,
    raw: RawLayer,
    staged: StagedLayer,
    set_aside: Folder,
    progress: StreamConfig,
) -> StreamingQuery:
    """Append a stream from `filter_data_file_lines` to the raw layer and restage each batch's dates.

    `line_id` serves as the ingest sequence, so results do not depend on arrival order or batching,
    including which spelling of a name is chosen for a date. Malformed lines are quarantined in
    `set_aside`, partitioned by batch.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        malformed_df = batch_df.filter("broken").select(
            *RAW_LINE, F.lit(batch_id).alias("batch")
        )
        overwrite_partitions(malformed_df, set_aside, "batch")
        valid_df = batch_df.filter("NOT broken").select("dt", "json_text", "line_id")
        dates = {row.dt for row in valid_df.select("dt").distinct().collect()}
        if progress.is_replay(batch_id):
            existing_df = raw.read_lines(sorted(dates.intersection(raw.days())))
            valid_df = valid_df.join(existing_df, "line_id", "left_anti")
        metadata_columns = {
            "ingest_seq": F.col("line_id"),
            "ingest_batch": F.lit(batch_id),
        }
        raw.append(valid_df.withColumns(metadata_columns))
        stage_days(raw, staged, sorted(dates))

    is_malformed = parse_json_object(F.col("json_text")).isNull()
    return progress.start(lines.withColumn("broken", is_malformed), stage_batch)


def restage_and_load(
    raw_stream_df: DataFrame,
    lake: Lake,
    progress: StreamConfig,
    now: datetime | None = None,
    keep: str = "first",
    set_aside: Folder | None = None,
) -> StreamingQuery:
    """Restage and load every date affected by a stream of raw layer files.

    Each date is restaged in full from the raw layer, because first-arrival deduplication and
    outlier thresholds depend on the whole partition. The stream is therefore stateless.
    If `now` is omitted, each batch uses the current time.
    """
    trips = lake.trips

    def restage_batch(batch_df: DataFrame, _: int) -> None:
        dates = [row.dt for row in batch_df.distinct().collect()]
        stage_days(lake.raw, lake.staged, dates, keep, set_aside)
        load_changes(lake.staged, trips, now or datetime.now(timezone.utc))

    return progress.start(filter_valid_date_partitions(raw_stream_df), restage_batch)


def upsert_staged(
    staged_rows: DataFrame,
    trips: TripsTable,
    progress: StreamConfig,
    now: datetime | None = None,
) -> StreamingQuery:
    """Upsert staged rows, skipping keys that already exist with a higher `stage_seq`."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with materialize_temporarily(
            as_stored(last_per_key(batch_df), now or datetime.now(timezone.utc))
        ) as latest_df:
            trips.upsert(latest_df, superseded=())

    return progress.start(with_key(conform(staged_rows)), upsert_batch)
