"""Bounded training samples and held-out folds for the classifiers."""

from collections.abc import Hashable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.groups import with_group_totals
from tripledger.scratch import Workspace


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of texts and total characters in a training sample."""

    texts: int
    characters: int


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as text, modulo `num_folds`, is `fold`; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def collect_balanced_sample(
    examples: DataFrame, limits: SampleLimits, seed: int
) -> list[tuple[str, Hashable]]:
    """Collect distinct, untruncated `(text, label)` examples, as class-balanced as the data allows.

    Sampling is hash-based, so it does not depend on ids, row order or partitioning, and only
    selected texts leave their executors. Rows with a null text or label are skipped.
    """
    valid = examples.select("text", "label").dropna()
    valid = valid.withColumn("draw", F.xxhash64(F.lit(seed), "text", "label"))
    with Workspace(examples.sparkSession) as work:
        keys = work.store(
            valid.select("label", "draw", F.length("text").alias("size")).distinct()
        )
        counted = with_group_totals(keys, "label", work.store, peers=F.count("*"))
        # Approximate rank of the text within its label, in hash order.
        rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("peers")
        candidates = (
            counted.filter(rank <= 2 * limits.texts)
            .orderBy(rank, "draw")
            .limit(limits.texts)
        )
        selected_hashes, remaining_chars = [], limits.characters
        for row_hash, size in candidates.select("draw", "size").collect():
            if size <= remaining_chars:
                selected_hashes.append(str(row_hash))
                remaining_chars -= size
    if not selected_hashes:
        return []
    sample = valid.filter(f"draw IN ({','.join(selected_hashes)})").dropDuplicates(
        ["draw"]
    )
    return [
        (row.text, row.label)
        for row in sorted(sample.collect(), key=lambda row: row.draw)
    ]
