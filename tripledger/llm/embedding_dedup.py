"""Find near-duplicate vectors using LSH, exact cosine similarity and connected components.

Uses the locality-sensitive hash from Charikar, "Similarity Estimation Techniques from Rounding
Algorithms" (2002): a random hyperplane separates two vectors with probability angle / pi. Vectors
on the same side of every hyperplane in at least one hash table become candidate pairs, and are
linked only after their cosine similarity is verified.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.linking import (
    BLOCK_ITEMS,
    aggregate_duplicate_groups,
    link_items,
    propagate_links_to_duplicates,
)
from tripledger.scratch import Workspace, materialize

# Approximate shuffle bytes per hash table posting, per vector component,
# and in overhead per candidate pair.
POSTING_BYTES = 10
COMPONENT_BYTES = 4
MEETING_BYTES = 200


@dataclass(frozen=True)
class HashingRules:
    """LSH settings. Vectors are linked when their cosine similarity is at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. `tables_per_pass` limits how many hash tables are on disk at once and does
    not affect the result.
    """

    threshold: float = 0.93
    recall: float = 0.999
    seed: int = 0
    tables_per_pass: int = 32
    block_items: int = BLOCK_ITEMS

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def tables_for(self, bits: int) -> int:
        """Return the number of hash tables of `bits` hyperplanes needed for the target recall."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    def cheapest_bits(self, num_vectors: int, dim: int) -> int:
        """Return the hyperplane count per table that minimizes shuffle size for one vector space.

        More hyperplanes require more tables but produce fewer false-positive candidates to shuffle.
        The angle between unrelated vectors has a density proportional to `sin ** (dim - 2)`.
        """
        angles = np.linspace(0, math.pi, 1001)
        density = np.sin(angles) ** max(dim - 2, 0)
        bytes_per_pair = MEETING_BYTES + COMPONENT_BYTES * dim

        def estimate_shuffle_bytes(bits: int) -> float:
            collisions = num_vectors * np.average(
                (1 - angles / math.pi) ** bits, weights=density
            )
            return self.tables_for(bits) * (POSTING_BYTES + collisions * bytes_per_pair)

        return min(range(1, 63), key=estimate_shuffle_bytes)


def find_near_duplicate_vectors(
    vectors: DataFrame, rules: HashingRules = HashingRules()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per vector.

    Each `embedding` is compared, in double precision, only with those of the same dimension and
    non-null `label`. `n_links` counts directly linked vectors. `component_id` is the lowest ID in
    the connected component, and that vector is marked `kept`. Exact duplicates are always linked.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Rows are deduplicated by ID, keeping the highest digest, and rows with a null ID are dropped.
    Other columns are ignored. Empty input gives an empty result.
    """
    with Workspace(vectors.sparkSession) as workspace:
        fingerprints = workspace.store(_fingerprint_vectors(vectors))
        valid_vectors = fingerprints.dropna(subset="digest")
        duplicate_groups = workspace.store(
            aggregate_duplicate_groups(
                valid_vectors, "vec_id", F.count("*"), "embedding", "space"
            )
        )
        fingerprints = workspace.replace(
            fingerprints, fingerprints.select("vec_id", "digest")
        )
        bucket_keys = _find_shared_buckets(duplicate_groups, rules, workspace)
        verify = partial(_verify_pairs, threshold=rules.threshold)
        links = link_items(
            duplicate_groups.drop("digest"),
            bucket_keys,
            verify,
            workspace,
            rules.block_items,
        )

        singleton_cols = {"n_links": F.lit(0), "component_id": F.col("vec_id")}
        valid_results = propagate_links_to_duplicates(
            fingerprints.dropna(subset="digest"), duplicate_groups, links, workspace
        )
        results = valid_results.unionByName(
            fingerprints.where(F.col("digest").isNull()).withColumns(singleton_cols),
            allowMissingColumns=True,
        )
        is_representative = (F.col("vec_id") == F.col("component_id")).alias("kept")
        return materialize(
            results.select("vec_id", "n_links", "component_id", is_representative)
        )


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    """Return one vector per ID with its `space` (dimension and label) and a `digest` of both.

    The digest is null for vectors that cannot be linked.
    """

    @F.pandas_udf("binary")
    def digest_udf(embeddings: pd.Series, spaces: pd.Series) -> pd.Series:
        return pd.Series(map(_digest, embeddings, spaces), dtype=object)

    space = F.concat(
        F.size("embedding").cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding", space.alias("space"))
    df = df.dropna(subset="vec_id").withColumn(
        "digest", digest_udf("embedding", "space")
    )
    max_by_digest = F.max(F.struct("digest", "space", "embedding")).alias("chosen")
    return df.groupBy("vec_id").agg(max_by_digest).select("vec_id", "chosen.*")


def _digest(embedding: np.ndarray | None, space: str | None) -> bytes | None:
    if embedding is None or space is None:
        return None
    vector = np.asarray(embedding, np.float64)
    if not (np.isfinite(vector).all() and vector.any()):
        return None
    return xxhash.xxh3_128_digest(space.encode() + vector.tobytes())


def _normalize_rows(embeddings: Sequence[np.ndarray]) -> np.ndarray:
    matrix = np.array(embeddings, np.float64)
    # Rescale first to avoid overflow or underflow when squaring very large or small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _find_shared_buckets(
    duplicate_groups: DataFrame, rules: HashingRules, workspace: Workspace
) -> DataFrame:
    """Return each duplicate group that shares an LSH bucket with another, and the shared `keys`."""
    space_counts = duplicate_groups.groupBy(
        "space", F.size("embedding").alias("length")
    ).count()
    largest_space = space_counts.agg(F.max(F.struct("count", "length"))).first()[0] or (
        0,
        0,
    )
    bits = rules.cheapest_bits(*largest_space)
    with Workspace(workspace.spark) as temp_workspace:
        pass_results = [
            temp_workspace.store(
                _filter_colliding_postings(
                    _build_postings(duplicate_groups, table_ids, bits, rules.seed)
                )
            )
            for table_ids in batched(
                range(rules.tables_for(bits)), rules.tables_per_pass
            )
        ]
        by_node = (
            reduce(DataFrame.union, pass_results)
            .repartition("node")
            .groupBy("node", "size")
        )
        return workspace.store(
            by_node.agg(F.lit(1).alias("level"), F.collect_list("key").alias("keys"))
        )


def _build_postings(
    duplicate_groups: DataFrame, table_ids: Sequence[int], bits: int, seed: int
) -> DataFrame:
    """Compute each duplicate group's bucket `key` per table. All tasks use the same hyperplanes.

    `place` is the zero-based row number per key within a batch, and `crowded` flags keys that occur
    more than once in that batch.
    """

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dim, pdf in (group for batch in batches for group in batch.groupby("size")):
            unit_vectors = _normalize_rows(pdf["embedding"].tolist())
            for table_id in table_ids:
                rng = np.random.default_rng([seed, dim, table_id])
                sign_bits = unit_vectors @ rng.standard_normal((dim, bits)) > 0
                keys = (
                    pdf["space"]
                    ^ rng.integers(2**63)
                    ^ (sign_bits @ (1 << np.arange(bits)))
                )
                yield pdf[["node", "size"]].assign(
                    key=keys,
                    place=keys.groupby(keys, sort=False).cumcount(),
                    crowded=keys.duplicated(keep=False),
                )

    vectors = duplicate_groups.select(
        "node",
        "embedding",
        F.size("embedding").alias("size"),
        F.xxhash64("space").alias("space"),
    )
    return vectors.mapInPandas(
        hash_batches, "node long, size int, key long, place int, crowded boolean"
    )


def _filter_colliding_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose key occurs more than once, using a single shuffle.

    A posting whose key is unique in its batch has `place` 0, so it is partitioned with the first
    posting for that key from every other batch. The rest are already known to collide, so `place`
    acts as a salt that spreads hot keys across all tasks.
    """
    posting_count = F.count("*").over(Window.partitionBy("key", "place"))
    counted = postings.withColumn("holders", posting_count)
    return counted.where(F.col("crowded") | (F.col("holders") > 1)).select(
        "node", "size", "key"
    )


def _verify_pairs(
    left: Sequence[tuple], right: Sequence[tuple], threshold: float
) -> np.ndarray:
    """Return a boolean matrix of same-space pairs with cosine similarity of at least `threshold`.

    A tile contains a single vector space unless there is a hash collision between keys.
    """
    linked = np.zeros((len(left), len(right)), bool)
    for space in {row.space for row in left} & {row.space for row in right}:
        left_indices, right_indices = (
            [i for i, row in enumerate(side) if row.space == space]
            for side in (left, right)
        )
        similarities = (
            _normalize_rows([left[i].embedding for i in left_indices])
            @ _normalize_rows([right[i].embedding for i in right_indices]).T
        )
        linked[np.ix_(left_indices, right_indices)] = similarities >= threshold
    return linked
