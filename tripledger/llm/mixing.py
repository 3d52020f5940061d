"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size token blocks.

Each source's documents, in seeded random order, form a circular token sequence split into blocks.
Each block of the mix is a seat, allocated to the source with the highest quotient
`target / (2 * seats + 1)`. Shards receive blocks in allocation order, so each has a whole number of
blocks from every source and reflects the overall proportions. A source supplies its blocks
consecutively from a seeded offset, wrapping around at the end and repeating if it is upsampled.
"""

import heapq
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.corpus import (
    document_key,
    unique_column_name,
    with_cumulative_offset,
    word_count,
)
from tripledger.scratch import materialize

Source = str | None

# Weights by source, or a function that returns them for sources sorted by code point, nulls last.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Maximum number of plan entries (one per source and shard). The plan is broadcast, so larger plans
# are rejected.
MAX_QUOTAS = 2_000_000


@dataclass(frozen=True)
class MixSettings:
    """Token budget, block size and sharding settings for a mix.

    The mix has `budget` times the corpus's token count, using each token at most `max_epochs`
    times. Blocks have `block_tokens` tokens, or fewer if needed for the smallest target to span
    `min_blocks` blocks.
    """

    budget: float = 1.0
    max_epochs: int = 2
    shards: int = 8
    block_tokens: int = 2048
    min_blocks: int = 200
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The shard quotas and per-document token ranges of a mix.

    `quotas` has the number of `blocks` and `tokens` for each `source` and `shard`.

    `documents` has `document`, `doc_id`, `source`, `size`, `source_size`, the source's `target`,
    `taken` (tokens in the mix, including repeats) and `pieces`: the selected token ranges, each
    with its `shard`, and its `start` and exclusive `end` within the document.
    """

    block_tokens: int
    quotas: DataFrame
    documents: DataFrame


def plan_mix(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Assign document token ranges to shards. Each word counts as one token.

    Null is treated as a separate source, and a source without a weight is allocated nothing. Null
    or blank text has no tokens. Rows are deduplicated on id, text and source. Ties between
    quotients go to the source that sorts first. No other columns are read, empty input produces an
    empty mix, and the result is independent of input partitioning.
    """
    spark = documents.sparkSession
    doc_sizes = documents.select(
        document_key(), "source", word_count(F.col("text")).alias("size")
    )
    doc_sizes = materialize(doc_sizes.distinct())
    sources, sizes = _collect_source_sizes(doc_sizes, MAX_QUOTAS // settings.shards)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )

    token_caps = [settings.max_epochs * size for size in sizes]
    targets = allocate_capped_targets(
        Fraction(settings.budget) * sum(sizes), source_weights, token_caps
    )
    min_target = min(filter(None, targets), default=0)
    block_tokens = max(1, min(settings.block_tokens, min_target // settings.min_blocks))
    block_caps = [cap // block_tokens for cap in token_caps]
    total_blocks = round(sum(targets) / block_tokens)
    shard_bounds = [
        total_blocks * shard // settings.shards for shard in range(settings.shards + 1)
    ]
    allocations = zip(
        *(apportion_sainte_lague(targets, bound, block_caps) for bound in shard_bounds)
    )

    plan_rows = []
    for name, size, target, cumulative_counts in zip(
        sources, sizes, targets, allocations
    ):
        start_block = random.Random(f"{settings.seed}/{name!r}").randrange(
            max(size // block_tokens, 1)
        )
        plan_rows.append(
            (
                name,
                size,
                float(target),
                [(start_block + count) * block_tokens for count in cumulative_counts],
            )
        )
    plan = spark.createDataFrame(
        plan_rows, "name string, source_size long, target double, edges array<long>"
    )
    return MixPlan(
        block_tokens,
        _compute_shard_quotas(plan, block_tokens, settings.shards),
        _select_token_ranges(doc_sizes, plan, settings),
    )


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return whole rows of `documents`, each repeated as many times as the mix samples it.

    Partially sampled documents (at most two per source) are rounded to a whole number of copies.
    Rows with the same id, text and source are deduplicated, keeping an arbitrary one.
    """
    key_col = unique_column_name(documents, "mix_key")
    repeats_col = unique_column_name(documents, "times")
    repeat_counts = mix.documents.select(
        F.struct("document", "source").alias(key_col),
        F.round(F.try_divide("taken", "size")).cast("int").alias(repeats_col),
    ).filter(F.col(repeats_col) > 0)
    keyed_docs = documents.withColumn(key_col, F.struct(document_key(), "source"))
    sampled_docs = keyed_docs.join(
        repeat_counts.hint("shuffle_hash"), key_col
    ).dropDuplicates([key_col])
    return sampled_docs.withColumn(
        repeats_col, F.explode(F.sequence(F.lit(1), repeats_col))
    ).drop(key_col, repeats_col)


def allocate_capped_targets(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `budget` by weight, redistributing any excess over a source's cap to the others."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs one weight, which is not negative")
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: caps[index] / exact_weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), budget * exact_weights[index] / remaining_weight
        )
        budget -= targets[index]
        remaining_weight -= exact_weights[index]
    return targets


def apportion_sainte_lague(
    votes: Sequence[Fraction], total_seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate `total_seats` by highest quotient, up to each party's limit; ties go to the first.

    There can be billions of seats, so all but the last few are allocated in bulk: rounding the
    exact shares of a slightly smaller total selects exactly the quotients above some divisor.
    """
    initial_shares = allocate_capped_targets(
        Fraction(max(2 * total_seats - len(votes), 0), 2), votes, limits
    )
    seats = [int(share + Fraction(1, 2)) for share in initial_shares]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * seats[party] + 1), party

    heap = sorted(make_heap_entry(party) for party, vote in enumerate(votes) if vote)
    remaining_seats = total_seats - sum(seats)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        if seats[party] < limits[party]:
            seats[party] += 1
            remaining_seats -= 1
            heapq.heappush(heap, make_heap_entry(party))
    return seats


def _collect_source_sizes(
    doc_sizes: DataFrame, max_sources: int
) -> tuple[list[Source], list[int]]:
    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"over {max_sources} sources cannot be weighted one by one; group them first"
        )
    sources = sorted(totals, key=lambda name: (name is None, name))
    return sources, [totals[name] for name in sources]


def _compute_shard_quotas(
    plan: DataFrame, block_tokens: int, num_shards: int
) -> DataFrame:
    by_shard = plan.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    num_tokens = F.col("edges")[F.col("shard") + 1] - F.col("edges")[F.col("shard")]
    num_blocks = F.call_function("div", num_tokens, F.lit(block_tokens))
    return by_shard.select(
        F.col("name").alias("source"),
        "shard",
        num_blocks.alias("blocks"),
        num_tokens.alias("tokens"),
    )


def _select_token_ranges(
    doc_sizes: DataFrame, plan: DataFrame, settings: MixSettings
) -> DataFrame:
    """Intersect each document's token range with each shard's, for every pass over the source."""
    shuffle_key = F.xxhash64(F.lit(settings.seed), "document")
    doc_offsets = with_cumulative_offset(
        doc_sizes, "source", shuffle_key, [F.col("document")], F.col("size"), "offset"
    )
    doc_offsets = doc_offsets.join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))
    )

    def get_epoch_ranges(epoch: Column) -> Column:
        doc_start = epoch * F.col("source_size") + F.col("offset")
        spans = F.transform(
            F.sequence(F.lit(0), F.lit(settings.shards - 1)),
            lambda shard: F.struct(
                shard.alias("shard"),
                F.greatest(F.col("edges")[shard] - doc_start, F.lit(0)).alias("start"),
                F.least(F.col("edges")[shard + 1] - doc_start, "size").alias("end"),
            ),
        )
        return F.filter(spans, lambda span: span["start"] < span["end"])

    epochs = F.sequence(F.lit(0), F.lit(settings.max_epochs))
    doc_ranges = doc_offsets.withColumn(
        "pieces", F.flatten(F.transform(epochs, get_epoch_ranges))
    )
    sampled_tokens = F.aggregate(
        "pieces",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return doc_ranges.withColumn("taken", sampled_tokens).select(
        "document",
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "taken",
        "pieces",
    )
