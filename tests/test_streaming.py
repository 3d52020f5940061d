"""Test micro-batch replay when a stream fails after writing a batch but before committing it."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    list_data_files,
    make_df,
    collect_sorted,
    make_source_df,
    make_trips_df,
)
from tripledger.analytics.marts import EXECUTIVE, HOURLY
from tripledger.operators.drift import filter_data_file_lines
from tripledger.rehearsals.sandbox import Interrupted, FailingRawLayer
from tripledger.schemas import END, PICKUP, RAW_LINE, START
from tripledger.sources.tables import DatePartitionedTable
from tripledger.streaming import figures, layers
from tripledger.streaming.batches import StreamConfig


class FailingProgress(StreamConfig):
    def start(self, stream_df, handle_batch):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise Interrupted

        return super().start(stream_df, handle_then_fail)


def feed_stream(lake, df):
    input_dir = lake.root / "inbox"
    df.write.parquet(input_dir.path, mode="append")
    return df.sparkSession.readStream.schema(df.schema).parquet(input_dir.path)


def run_with_replay(lake, start_query, first_df, second_df):
    """Stream `first_df`, then `second_df`, injecting a failure so the second batch is replayed."""
    checkpoint_dir = lake.root / "progress"
    start_query(
        feed_stream(lake, first_df), StreamConfig(checkpoint_dir)
    ).awaitTermination()
    stream_df = feed_stream(lake, second_df)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        start_query(stream_df, FailingProgress(checkpoint_dir)).awaitTermination()
    start_query(stream_df, StreamConfig(checkpoint_dir)).awaitTermination()


def test_partially_written_batch_completes_without_duplicates(spark, lake):
    source_df = make_source_df(spark, "2024-03-01", "2024-03-02", "never")
    stream_df = feed_stream(lake, source_df.union(source_df))
    config = StreamConfig(lake.root / "progress")
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        layers.land_records(
            stream_df, FailingRawLayer(lake.raw.folder), lake.rejects, config
        ).awaitTermination()
    assert collect_sorted(lake.raw.read(), "record_id") == [(0,)]
    layers.land_records(
        feed_stream(lake, source_df), lake.raw, lake.rejects, config
    ).awaitTermination()
    assert collect_sorted(lake.raw.read(), "record_id") == [(0,), (1,)]
    assert collect_sorted(
        spark.read.parquet(lake.rejects.path), "record_id", "reason"
    ) == [(2, "unreadable")]


def test_replaying_raw_file_batch_is_idempotent(spark, lake):
    def run_query(config_cls):
        stream_df = lake.raw.read_stream()
        layers.restage_and_load(
            stream_df, lake, config_cls(lake.root / "progress")
        ).awaitTermination()

    lake.raw.land(
        make_source_df(spark, "2024-03-01", "2024-03-02").drop("published_at"),
        ["start"],
    )
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        run_query(FailingProgress)
    loaded_rows = collect_sorted(lake.trips.read().drop("loaded_at"))
    run_query(StreamConfig)
    assert (
        len(loaded_rows) == 2
        and collect_sorted(lake.trips.read().drop("loaded_at")) == loaded_rows
    )


def test_stream_started_on_empty_layer_processes_new_files(spark, lake):
    config = StreamConfig(lake.root / "progress", every="1 second")
    query = layers.restage_and_load(lake.raw.read_stream(), lake, config)
    try:
        query.processAllAvailable()
        lake.raw.land(
            make_source_df(spark, "2024-03-01").drop("published_at"), ["start"]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.trips.read().count() == 1


def test_late_line_determines_field_name_variant_and_replay_is_idempotent(spark, lake):
    def make_lines_df(**payloads):
        rows = [
            (int(key[1:]), "part-1.jsonl.gz", text, "2024-03-10")
            for key, text in payloads.items()
        ]
        return make_df(spark, RAW_LINE, rows)

    def start_query(stream_df, config):
        return layers.stage_arriving_lines(
            filter_data_file_lines(stream_df),
            lake.raw,
            lake.staged,
            lake.rejected_lines,
            config,
        )

    # The third line is intentionally truncated.
    late_df = make_lines_df(
        n1='{"fare": 1, "doorNo": 1.50, "Weekday": 3}', n3='{"fare"'
    )
    run_with_replay(
        lake, start_query, make_lines_df(n2='{"fare": 2, "door_no": 2}'), late_df
    )
    assert collect_sorted(lake.staged.read(), "ingest_seq", "other_fields") == [
        (1, [("door_no", "1.50")]),
        (2, []),
    ]
    assert lake.raw.read_lines().count() == 2
    assert collect_sorted(spark.read.parquet(lake.rejected_lines.path), "line_id") == [
        (3,)
    ]


def test_zone_demand_deduplicates_refetched_and_replayed_trips(spark, lake):
    def start_query(stream_df, config):
        return figures.track_zone_demand(stream_df, demand_table, config)

    demand_table = DatePartitionedTable(
        lake.warehouse, "demand", figures.ZONE_DEMAND_COLUMNS
    )
    first_ts = "2024-03-10T10:00:00"
    second_ts = "2024-03-10T10:30:00"
    run_with_replay(
        lake,
        start_query,
        make_source_df(spark, first_ts),
        make_source_df(spark, first_ts, second_ts, second_ts),
    )
    assert collect_sorted(demand_table.read(), "total_trips", "total_fare") == [(2, 20)]


def test_upsert_ignores_stale_versions(spark, lake):
    def make_versions_df(**seq_by_key):
        df = make_trips_df(
            spark,
            [
                {"business_key": key, "fare": float(seq)}
                for key, seq in seq_by_key.items()
            ],
        )
        return df.withColumn("stage_seq", F.col("fare").cast("bigint"))

    def start_query(stream_df, config):
        return layers.upsert_staged(stream_df, table, config)

    table = lake.trips
    run_with_replay(
        lake, start_query, make_versions_df(a=5, b=2), make_versions_df(a=1, b=6, c=3)
    )
    assert collect_sorted(table.read(), "business_key", "fare") == [
        ("a", 5),
        ("b", 6),
        ("c", 3),
    ]


def test_replayed_batch_does_not_double_count_trips(spark, lake):
    def start_query(stream_df, config):
        return figures.track_hourly_kpis(stream_df, hourly_table, config)

    hourly_table = lake.mart(HOURLY.name)
    trips_df = make_trips_df(
        spark, [{"trip_hour": 7, "fare": 1.0}, {"trip_hour": None, "fare": 2.0}]
    )
    run_with_replay(lake, start_query, trips_df, trips_df)
    assert collect_sorted(
        hourly_table.read(), "trip_hour", "total_trips", "total_revenue"
    ) == [
        (7, 2, 2),
        (None, 2, 4),
    ]


def test_fare_reversal_updates_top_zones(spark, lake):
    def make_fares_df(**fare_by_area):
        return make_trips_df(
            spark, [{PICKUP: area, "fare": fare} for area, fare in fare_by_area.items()]
        )

    def start_query(stream_df, config):
        return figures.track_executive_kpis(
            stream_df, members_table, executive_table, config
        )

    members_table = DatePartitionedTable(
        lake.warehouse, "members", figures.MEMBER_TOTALS_COLUMNS
    )
    executive_table = lake.mart(EXECUTIVE)
    run_with_replay(
        lake,
        start_query,
        make_fares_df(a=50.0, b=4.0, c=3.0, d=2.0, e=1.0),
        make_fares_df(a=-50.0),
    )
    assert collect_sorted(
        executive_table.read(), "total_revenue", "revenue_share_top_3_zones"
    ) == [(10, 0.9)]


def hours_from_now(hours):
    return NOW + timedelta(hours=hours)


@pytest.fixture
def rides(spark):
    return lambda *intervals: make_trips_df(
        spark,
        [
            {
                "taxi_id": "a",
                START: hours_from_now(start),
                END: hours_from_now(end),
                "fare": 1.0,
            }
            for start, end in intervals
        ],
    )


def test_extends_long_shift_without_reading_unaffected_partitions(lake, rides):
    def run_query(*intervals):
        config = StreamConfig(lake.root / "progress")
        stream_df = feed_stream(lake, rides(*intervals))
        figures.track_shifts(
            stream_df, blocks_table, shifts_table, config
        ).awaitTermination()

    blocks_table = DatePartitionedTable(
        lake.warehouse, "blocks", figures.WORK_BLOCK_COLUMNS
    )
    shifts_table = DatePartitionedTable(lake.warehouse, "shifts", figures.SHIFT_COLUMNS)
    run_query((-500, -499), (-200, 0), (300, 301))
    # Corrupt the unaffected partitions' files so that any read of them fails.
    for path in list_data_files(lake.warehouse.folder):
        if str(hours_from_now(-200).date()) not in str(path):
            path.write_bytes(b"not parquet")
    run_query((1, 2))
    actual = collect_sorted(
        shifts_table.read_dates(
            [hours_from_now(-200).date(), hours_from_now(1).date()]
        ),
        "shift_end",
        "total_trips",
    )
    assert actual == [(hours_from_now(2), 2)]


def test_late_trip_merges_two_shifts_across_midnight(lake, rides):
    def start_query(stream_df, config):
        return figures.track_shifts(stream_df, blocks_table, shifts_table, config)

    blocks_table = DatePartitionedTable(
        lake.warehouse, "blocks", figures.WORK_BLOCK_COLUMNS
    )
    shifts_table = DatePartitionedTable(lake.warehouse, "shifts", figures.SHIFT_COLUMNS)
    run_with_replay(
        lake,
        start_query,
        rides((-60, -59), (-40, -3), (6, 7), (9, 10), (15, 16)),
        rides((1, 2)),
    )
    assert collect_sorted(
        shifts_table.read(), "shift_start", "shift_end", "total_trips"
    ) == [
        (hours_from_now(-60), hours_from_now(-59), 1),
        (hours_from_now(-40), hours_from_now(10), 4),
        (hours_from_now(15), hours_from_now(16), 1),
    ]
