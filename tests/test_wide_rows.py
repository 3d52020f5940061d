"""Check that staging, loading and repairing large date partitions shuffle keys, not full rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    measure_shuffle_bytes,
    list_data_files,
    collect_sorted,
    parse_utc,
)
from tripledger.operators import places
from tripledger.schemas import START, TRIP_FIELDS
from tripledger.scratch import materialize
from tripledger.session import SMALL_SPLIT_SETTINGS, use_small_splits
from tripledger.sources.files import mark_if_clustered

DAY = date(2024, 3, 9)
NEXT_DAY = date(2024, 3, 10)
LABELS = ("trip_id", "taxi_id", "payment_type", "company")
LABEL_BYTES = 64 * len(LABELS)


def make_raw_rows(spark, id_range: range, batch_id: int, day: date = DAY):
    """Generate synthetic trips on `DAY` with high-entropy labels and the batch ID in `tips`."""
    fields = dict.fromkeys(TRIP_FIELDS, F.lit(None).cast("string"))
    fields |= {name: F.sha2(F.concat(F.lit(name), "id"), 256) for name in LABELS}
    fields |= {
        START: F.lit(f"{DAY}T10:00:00"),
        "tips": F.lit(str(batch_id)),
        "dt": F.lit(str(day)),
    }
    fields |= {
        "ingest_seq": F.col("id") + batch_id * 10**6,
        "ingest_batch": F.lit(batch_id),
    }
    ids_df = spark.range(id_range.start, id_range.stop, numPartitions=1)
    return ids_df.withColumns(fields).withColumnRenamed("id", "record_id")


def count_trips_by_batch(lake) -> dict[float, int]:
    return dict(lake.trips.read().groupBy("tips").count().collect())


@pytest.mark.parametrize("broadcast_blocks", [0, places.BROADCAST_BLOCKS])
def test_semi_and_anti_join_by_location_across_files_and_blocks(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(places, "BROADCAST_BLOCKS", broadcast_blocks)
    df = places.with_row_location(materialize(spark.range(20_000, numPartitions=2)))
    lookup_df = df.filter("id % 7 = 0 AND id NOT BETWEEN 4000 AND 9000")
    matched_ids = {n for n in range(0, 20_000, 7) if not 4_000 <= n <= 9_000}
    unmatched_ids = set(range(20_000)) - matched_ids
    for join_fn, expected_ids in {
        places.semi_join_by_location: matched_ids,
        places.anti_join_by_location: unmatched_ids,
    }.items():
        actual = collect_sorted(join_fn(df, lookup_df, materialize), "id")
        assert sorted(actual) == [(n,) for n in sorted(expected_ids)]


def test_append_repartitions_by_date_only_to_avoid_small_files(spark, lake):
    clustered_df = mark_if_clustered(make_raw_rows(spark, range(2_000), 0), "dt")
    assert measure_shuffle_bytes(spark, lambda: lake.raw.append(clustered_df)) == 0
    unclustered_df = make_raw_rows(spark, range(2_000), 1, NEXT_DAY).repartition(8)
    lake.raw.append(mark_if_clustered(unclustered_df, "dt"))
    assert len(list_data_files(lake.raw.folder)) == 2
    assert lake.raw.read_checked([DAY, NEXT_DAY]).filter("declared").count() == 4_000


def test_use_small_splits_preserves_user_config_and_resets_on_exit(spark):
    configured_key, unset_key = SMALL_SPLIT_SETTINGS
    spark.conf.set(configured_key, "1g")
    try:
        with use_small_splits(spark):
            assert [spark.conf.get(key) for key in SMALL_SPLIT_SETTINGS] == [
                "1g",
                SMALL_SPLIT_SETTINGS[unset_key],
            ]
        assert [spark.conf.get(key, None) for key in SMALL_SPLIT_SETTINGS] == [
            "1g",
            None,
        ]
    finally:
        spark.conf.unset(configured_key)
