"""Shared schema conventions and helpers for document tables.

A table has an integer `doc_id` and a string `text`, either of which may be null or duplicated.
Operators read only their documented columns. Those that add columns overwrite existing columns of
the same name, and those that return findings do not pass other input columns through.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.session import get_max_shuffle_partitions

# For word counts, a word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_key() -> Column:
    """Build the `document` join key for findings, which tolerates null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def drop_flagged_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the `document` column of `findings`."""
    flagged_keys = findings.select("document").distinct().hint("shuffle_hash")
    return documents.join(
        flagged_keys, document_key() == flagged_keys["document"], "left_anti"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_cumulative_offset(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    tiebreakers: list[Column],
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative `size` of the preceding rows in each group. Nulls form their own group.

    Rows are ordered by the 64-bit `sort_hash`, then by `tiebreakers`. The leading hash bits split
    each group into buckets, which spreads large groups across all tasks; only the bucket totals
    are shuffled to a single task. The result does not depend on the number of buckets. `df` is
    evaluated twice.
    """
    bits = (8 * get_max_shuffle_partitions(df.sparkSession)).bit_length()
    bucket_col = unique_column_name(df, "cell")
    start_col = unique_column_name(df, "before_cell")
    bucketed = df.withColumn(
        bucket_col,
        F.struct(
            F.col(group_col).alias("group"),
            F.shiftright(sort_hash, 64 - bits).alias("range"),
        ),
    )
    preceding = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(f"{bucket_col}.group")
        .orderBy(f"{bucket_col}.range")
        .rowsBetween(*preceding)
    )
    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(sort_hash, *tiebreakers)
        .rowsBetween(*preceding)
    )

    totals = bucketed.groupBy(bucket_col).agg(F.sum(size).alias("total"))
    bucket_starts = totals.select(
        bucket_col, F.zeroifnull(F.sum("total").over(group_window)).alias(start_col)
    )
    joined = bucketed.join(bucket_starts.hint("shuffle_hash"), bucket_col)
    offset = F.col(start_col) + F.zeroifnull(F.sum(size).over(bucket_window))
    return joined.withColumn(output_col, offset.cast("long")).drop(
        bucket_col, start_col
    )
