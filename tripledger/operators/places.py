"""Filter wide, materialized rows without shuffling them.

A row's location is its Parquet file and row index. Rows are selected using their locations and a
few narrow columns, and the selection is applied to the scan as a bitmap. Selected rows keep their
partitioning, so data stored by date can be written by date without repartitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.scratch import Store
from tripledger.sources.files import observe_metrics

FILE, ROW = "place_file", "place_row"
PLACE = (FILE, ROW)
_BLOCK, _WORDS = "place_block", "place_words"

WORD_ROWS = 64
BLOCK_WORDS = 64
# About 35 MB, covering up to 268 million rows. Larger bitmaps fall back to a shuffle join.
BROADCAST_BLOCKS = 2**16


def with_row_location(rows: DataFrame) -> DataFrame:
    """Add the location columns (`PLACE`) to a Parquet scan, which may be filtered and projected."""
    return rows.select(
        "*",
        F.xxhash64("_metadata.file_path").alias(FILE),
        F.col("_metadata.row_index").alias(ROW),
    )


def semi_join_by_location(
    rows: DataFrame, places: DataFrame, store: Store
) -> DataFrame:
    """Keep rows whose location (`PLACE`) appears in `places`."""
    return _filter_by_location(rows, places, store, listed=True)


def anti_join_by_location(
    rows: DataFrame, places: DataFrame, store: Store
) -> DataFrame:
    """Drop rows whose location (`PLACE`) appears in `places`."""
    return _filter_by_location(rows, places, store, listed=False)


def _filter_by_location(
    rows: DataFrame, places: DataFrame, store: Store, listed: bool
) -> DataFrame:
    block_index = F.call_function("div", ROW, F.lit(WORD_ROWS * BLOCK_WORDS))
    word_index = (F.call_function("div", ROW, F.lit(WORD_ROWS)) % BLOCK_WORDS).cast(
        "int"
    )
    bit_index = (F.col(ROW) % WORD_ROWS).cast("int")

    bitmap_words = (
        places.select(*PLACE, block_index.alias(_BLOCK))
        .repartition(FILE, _BLOCK)
        .groupBy(FILE, _BLOCK, word_index.alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            ).alias("bits")
        )
    )
    bits_by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    word_indices = F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1))
    bitmap_blocks = (
        bitmap_words.groupBy(FILE, _BLOCK)
        .agg(bits_by_word.alias(_WORDS))
        .withColumn(
            _WORDS,
            F.transform(word_indices, lambda index: F.try_element_at(_WORDS, index)),
        )
    )
    bitmap_blocks, metrics = observe_metrics(bitmap_blocks, blocks=F.count("*"))
    bitmap_blocks = store(bitmap_blocks)
    can_broadcast = metrics.get["blocks"] <= BROADCAST_BLOCKS
    joined_df = rows.withColumn(_BLOCK, block_index).join(
        bitmap_blocks.hint("broadcast" if can_broadcast else "shuffle_hash"),
        [FILE, _BLOCK],
        "left",
    )
    is_matched = F.bit_get(F.get(_WORDS, word_index), bit_index).eqNullSafe(1)
    filtered_df = joined_df.filter(is_matched == listed).select(
        *(f"`{name}`" for name in rows.columns)
    )
    return filtered_df if can_broadcast else filtered_df.hint("rebalance", FILE)
