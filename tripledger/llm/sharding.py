"""Assign shards with jump consistent hashing, implemented as Spark SQL expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Each key seeds a
pseudorandom generator that determines the shard counts at which the key jumps to the newest shard.
No hash ring or lookup table is needed. Scaling from n to m shards moves only (m - n) / m of the
keys, all of them to new shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.corpus import with_cumulative_offset

# Multiplier of the 64-bit linear congruential generator specified by the algorithm.
JUMP_HASH_MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. With 2^31 shards, the probability of exceeding this limit
# is below 1e-50.
MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a non-null 64-bit key, interpreted as unsigned."""
    if not 0 < num_shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit integer, not {num_shards}")

    def to_uint64(value: Column) -> Column:
        # Use decimals because Spark integers raise on overflow instead of wrapping around.
        return F.pmod(value, F.expr(f"{2**64}BD")).cast("decimal(20,0)")

    def make_accumulator(state: Column, shard: Column, next_shard: Column) -> Column:
        return F.struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            next_shard.cast("long").alias("following"),
        )

    def jump(acc: Column, _step: Column) -> Column:
        state = to_uint64(acc["state"] * F.expr(f"{JUMP_HASH_MULTIPLIER}BD") + 1)
        random_value = F.call_function("div", state, F.lit(2**33)) + 1
        next_shard = (acc["following"] + 1) * (F.lit(2.0**31) / random_value)
        next_acc = make_accumulator(state, acc["following"], next_shard)
        return F.when(acc["following"] < num_shards, next_acc).otherwise(acc)

    steps = F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS)))
    initial_acc = make_accumulator(to_uint64(key), F.lit(0), F.lit(0))
    return F.aggregate(steps, initial_acc, jump)["shard"].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type.

    Keys with the same string representation share a shard, as do all nulls.
    """
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add `shard`, determined only by `key` and `num_shards`, and `slot`, the position within it.

    Slots are contiguous from 0 and ordered by a hash of `id_col` and `seed`, so numbering is spread
    across all tasks even for a skewed key such as a host. All rows are kept: null keys share a
    shard, and rows with duplicate or null ids get adjacent slots in unspecified order. No other
    columns are read. Existing `shard` and `slot` columns are replaced; empty input stays empty.
    """
    sharded = df.withColumn("shard", shard_for_key(F.col(key), num_shards))
    shuffle_key = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    return with_cumulative_offset(
        sharded, "shard", shuffle_key, [F.col(id_col)], F.lit(1), "slot"
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with old `shard` and new `grown_shard`."""
    assignments = df.withColumns(
        {
            "shard": shard_for_key(F.col(key), num_shards),
            "grown_shard": shard_for_key(F.col(key), new_num_shards),
        }
    )
    return assignments.filter(F.col("shard") != F.col("grown_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
