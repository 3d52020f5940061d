from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, uses_python_udf, with_conflicting_columns
from tests.support import evaluate, collect_sorted
from tripledger.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)


def plain_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    actual = evaluate(spark, lambda key: jump_hash(key, shards), "bigint", keys)
    assert actual == [plain_jump_hash(key, shards) for key in keys]


def test_adding_shards_reassigns_minimal_fraction_to_new_shards_only(spark):
    reassigned = collect_sorted(
        find_reassigned_rows(spark.range(20_000), 8, 10, key="id"), "grown_shard"
    )
    assert set(reassigned) == {(8,), (9,)}
    assert len(reassigned) == pytest.approx(20_000 * 2 / 10, rel=0.05)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(n, "x") for n in range(600)] + [
        (None, None),
        (None, ""),
        (7, "x"),
        (7, "y" * 10**6),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(df, 8)
    actual = collect_sorted(sharded_df, "shard", "slot", "doc_id", "cell")
    shard_sizes = Counter(shard for shard, *_ in actual)
    assert {row[:2] for row in actual} == {
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    }
    assert len(actual) == len(rows) and {row[3] for row in actual} == {"mine"}
    assert len({shard for shard, _, key, _ in actual if key == 7}) == 1
    resharded_df = assign_shards(df.repartition(3), 8)
    assert collect_sorted(resharded_df, "shard", "slot", "doc_id", "cell") == actual
    assert not uses_python_udf(sharded_df)
    assert assign_shards(documents(spark, []), 8).count() == 0


def test_slot_assignment_for_skewed_key_runs_in_parallel(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "'example.org' AS host")
    sharded_df = assign_shards(df, 8, key="host")
    shards, slots, partition_ids = zip(
        *collect_sorted(sharded_df, "shard", "slot", F.spark_partition_id())
    )
    assert len(set(shards)) == 1 and sorted(slots) == list(range(20_000))
    assert len(set(partition_ids)) > 1 or spark.sparkContext.defaultParallelism == 1


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, [f"text {n}" for n in range(50)]), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, *sharded_df.columns) == collect_sorted(sharded_df)
