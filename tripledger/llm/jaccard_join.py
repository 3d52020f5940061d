"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). A set of n shingles that
matches another at threshold t has at most `slack = n - ceil(t n)` shingles that the other lacks.
If all sets share a sort order and each is truncated to its first `slack + level` shingles, the
prefix overlap of a matching pair is at least the lower of their two levels. A higher level means
longer inverted lists but fewer verifications, so each document uses the level with the lowest
estimated cost.

The steps are:

1. Deduplicate identical sets.
2. Prefilter the many sets that overlap too little with the corpus to match anything.
3. Count the remaining shingles, sort by ascending frequency, and build adaptive prefixes.
4. Deduplicate sets that differ only in shingles unique to them.
5. Verify pairs with enough prefix overlap, tile by tile, and compute connected components.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.corpus import unique_column_name
from tripledger.llm.linking import (
    BLOCK_ITEMS,
    aggregate_duplicate_groups,
    link_items,
    propagate_links_to_duplicates,
)
from tripledger.operators.groups import GroupTable
from tripledger.scratch import Workspace, materialize

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum number of cells per incidence matrix slice when computing overlaps.
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Settings for the join: shingle size (`words`) and minimum Jaccard similarity (`percent`).

    `max_level` and `block_items` affect only how the work is divided, never the result.
    """

    words: int = 5
    percent: int = 80
    max_level: int = 8
    block_items: int = BLOCK_ITEMS

    def __post_init__(self) -> None:
        if self.words < 1 or self.max_level < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and max_level must be positive, and percent from 1 to 100"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap for a match, which is also the other set's minimum size."""
        return F.call_function(
            "div", size.cast("long") * self.percent + 99, F.lit(100)
        ).cast("int")

    def slack(self, size: Column) -> Column:
        return size.cast("int") - self.least_overlap(size)


def find_jaccard_components(
    documents: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    `component_id` is the lowest id in the document's connected component, and `n_links` counts the
    other documents it matches directly. Text is split on ASCII whitespace, with only A to Z
    lowercased. A text shorter than the shingle size forms a single shingle. Shingles are compared
    by 64-bit hash, and the threshold is inclusive.

    Null or blank text has no shingles and matches nothing. Text is never truncated. Rows with the
    same id are deduplicated by keeping the text with the highest hash, and rows with a null id are
    dropped. Other columns are not read. Empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    with Workspace(documents.sparkSession) as workspace:
        profiles = workspace.store(_profile_documents(texts, settings))
        non_empty = profiles.where(F.col("size") > 0)
        groups = workspace.store(
            aggregate_duplicate_groups(non_empty, "doc_id", F.count("*"))
        )
        representatives = profiles.join(
            groups.selectExpr("node AS doc_id", "copies"), "doc_id"
        )
        candidates = workspace.store(
            _prefilter_candidates(texts, representatives, settings)
        )
        sets = workspace.store(_build_shingle_sets(texts, candidates, settings))
        prefixed = build_adaptive_prefixes(
            _rank_shared_shingles(sets, workspace), settings
        )
        prefixed = workspace.replace(
            sets, prefixed.withColumn("digest", _equivalence_digest(settings))
        )
        links = _link_sets(prefixed, settings, workspace)

        singleton_columns = {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
        results = propagate_links_to_duplicates(
            non_empty, groups, links, workspace
        ).unionByName(
            profiles.where(F.col("size") == 0).withColumns(singleton_columns),
            allowMissingColumns=True,
        )
        return materialize(
            results.select(
                "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Keep one unchanged row for the lowest id in each component, plus all rows with a null id."""
    components = find_jaccard_components(documents, settings)
    duplicate_ids = components.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows_with_id = documents.dropna(subset="doc_id")
    canonical = rows_with_id.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    rank_col = unique_column_name(documents, "place")
    window = Window.partitionBy("doc_id").orderBy(F.xxhash64("text").desc())
    deduplicated = canonical.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) == 1
    )
    return documents.where(F.col("doc_id").isNull()).unionByName(
        deduplicated.drop(rank_col)
    )


def hash_shingles(text: str | None, shingle_size: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles, in ascending order."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - shingle_size + 1, min(len(words), 1))
    shingles = np.zeros(count, np.uint64)
    for offset in range(min(shingle_size, len(words))):
        shingles = (
            shingles ^ (shingles >> 29) ^ hashes[offset : offset + count]
        ) * _HASH_MULTIPLIER
    return np.unique(shingles.view(np.int64), return_counts=True)[0]


def build_adaptive_prefixes(
    ranked: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Choose each set's `level` and slice its prefix (`keys`) from its shared shingles (`tokens`).

    `ranked` holds each set's `size` and its shared shingles, sorted by ascending `load` (the number
    of sets containing the shingle). Shingles unique to one set would sort first but can never
    match, so they consume slack without being listed.

    The cost of scanning a prefix's inverted lists is their total length. A candidate appears in
    `level` of them, so there are at most `total / level` candidates, each costing `size` to verify.
    """
    size = F.col("size")
    min_overlap = settings.least_overlap(F.col("size"))
    remaining_slack = F.size("ranked") - min_overlap
    posting_costs = F.transform(F.col("ranked.load"), lambda frequency: frequency - 1)
    candidates = ranked.where(remaining_slack >= 0).withColumns(
        {
            "base_cost": _array_sum(F.slice(posting_costs, 1, remaining_slack)),
            "step_costs": F.slice(
                posting_costs, remaining_slack + 1, settings.max_level
            ),
        }
    )

    def estimate_cost(level: Column) -> Column:
        postings = F.col("base_cost") + _array_sum(F.slice("step_costs", 1, level))
        return F.struct(
            (postings * (1 + size / level)).alias("cost"), level.alias("level")
        )

    level = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("step_costs")), estimate_cost)
    )["level"]
    with_level = candidates.withColumns(
        {"level": level, "tokens": F.col("ranked.token")}
    )
    keys = F.slice("tokens", 1, remaining_slack + F.col("level")).alias("keys")
    return with_level.select("node", "copies", "size", "level", "tokens", keys)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _shingle_column(settings: JaccardJoinSettings) -> Column:
    @F.pandas_udf("array<long>")
    def compute_shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hash_shingles(text, settings.words))

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in filters.
    return compute_shingles.asNondeterministic()("text").alias("tokens")


def _profile_documents(texts: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Return each id's highest text `version`, with the `size` and `digest` of its shingle set."""

    @F.pandas_udf("size long, digest binary")
    def profile(texts: pd.Series) -> pd.DataFrame:
        sets = (hash_shingles(text, settings.words) for text in texts)
        rows = [
            (len(tokens), xxhash.xxh3_128_digest(tokens.tobytes())) for tokens in sets
        ]
        return pd.DataFrame(rows, columns=["size", "digest"])

    profiled = texts.select("doc_id", "version", profile("text").alias("set"))
    deduplicated = profiled.groupBy("doc_id").agg(
        F.max(F.struct("version", "set.size", "set.digest")).alias("set"),
        (F.min("version") != F.max("version")).alias("ambiguous"),
    )
    return deduplicated.select("doc_id", "set.*", "ambiguous")


def _prefilter_candidates(
    texts: DataFrame, representatives: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Return the `representatives` that may have a match, using long prefixes in hash order.

    Hash order needs no frequency counts. With every set's level at `slack + 1`, a matching set
    shares about 40% of its prefix with other documents, while most sets share almost none. Counting
    uses an aggregate, so even a shingle in millions of documents shuffles only one row per task.
    """
    prefix_length = 2 * settings.slack(F.size("tokens")) + 1
    postings = texts.select("doc_id", _shingle_column(settings)).select(
        "doc_id", F.explode(F.slice("tokens", 1, prefix_length)).alias("token")
    )
    id_ranges = postings.groupBy("token").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unique_counts = (
        id_ranges.where(F.col("doc_id") == F.col("last")).groupBy("doc_id").count()
    )

    size = F.col("size")
    min_match_size = settings.least_overlap(F.col("size"))
    overlap = F.least(size, 2 * settings.slack(size) + 1) - F.zeroifnull("count")
    min_overlap = F.least(settings.slack(min_match_size) + 1, min_match_size)
    candidates = representatives.join(unique_counts, "doc_id", "left").where(
        (overlap >= min_overlap) | F.col("ambiguous")
    )
    return candidates.select("doc_id", "version", "copies")


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    join_keys = ["doc_id", "version"]
    matched = texts.join(candidates.hint("shuffle_hash"), join_keys).dropDuplicates(
        join_keys
    )
    return matched.select(
        F.col("doc_id").alias("node"), "copies", _shingle_column(settings)
    )


def _rank_shared_shingles(sets: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each set's shingles that also occur in another set, by ascending frequency."""
    postings = sets.select("node", F.explode("tokens").alias("token"))
    counts = (
        postings.groupBy("token")
        .agg(F.count("*").alias("load"))
        .where(F.col("load") > 1)
    )
    shared = GroupTable(counts, "token", store=workspace.store).attach_to(postings)
    ranked = F.sort_array(F.collect_list(F.struct("load", "token"))).alias("ranked")
    sizes = sets.select("node", "copies", F.size("tokens").alias("size"))
    return shared.repartition("node").groupBy("node").agg(ranked).join(sizes, "node")


def _equivalence_digest(settings: JaccardJoinSettings) -> Column:
    """Build a digest shared by matching, equal-sized sets that differ only in unique shingles.

    Pages generated from one template are a typical case. Such equivalent sets have the same
    matches, so one can represent the whole group.
    """
    overlap = F.size("tokens").cast("long")
    below_threshold = 100 * overlap < settings.percent * (2 * F.col("size") - overlap)
    fields = [F.when(below_threshold, F.col("node")), "size", "tokens"]
    return F.struct(
        F.xxhash64(*fields).alias("high"), F.xxhash64(F.lit(1), *fields).alias("low")
    )


def _link_sets(
    prefixed: DataFrame, settings: JaccardJoinSettings, workspace: Workspace
) -> DataFrame:
    """Return each set's `node`, `links` and `root`, comparing one set per equivalence group."""
    groups = workspace.store(
        aggregate_duplicate_groups(prefixed, "node", F.sum("copies"))
    )
    representatives = prefixed.drop("copies", "digest").join(
        groups.drop("digest"), "node"
    )
    items = representatives.withColumn("prefix", F.size("keys")).drop("keys")
    verify = partial(_verify_candidate_pairs, percent=settings.percent)
    links = link_items(
        items,
        workspace.store(representatives.drop("tokens")),
        verify,
        workspace,
        settings.block_items,
    )

    members = prefixed.select(
        "node", "digest", (F.col("copies") - 1).alias("own_copies")
    )
    return propagate_links_to_duplicates(members, groups, links, workspace).select(
        "node",
        (F.col("n_links") - F.col("own_copies")).alias("links"),
        F.col("component_id").alias("root"),
    )


def _verify_candidate_pairs(
    left: Sequence[tuple], right: Sequence[tuple], percent: int
) -> np.ndarray:
    """Return a match matrix, comparing full sets only for rows and columns with a candidate."""
    sizes, levels, prefixes = zip(
        *(
            (
                np.array([row.size for row in side]),
                np.array([row.level for row in side]),
                [row.tokens[: row.prefix] for row in side],
            )
            for side in (left, right)
        )
    )
    matches = _compute_intersection_sizes(*prefixes) >= np.minimum.outer(*levels)
    matches &= 100 * np.minimum.outer(*sizes) >= percent * np.maximum.outer(*sizes)
    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    if len(rows):
        intersection = _compute_intersection_sizes(
            [left[i].tokens for i in rows], [right[j].tokens for j in columns]
        )
        union = np.add.outer(sizes[0][rows], sizes[1][columns]) - intersection
        matches[np.ix_(rows, columns)] &= 100 * intersection >= percent * union
    return matches


def _compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes between the left and right sets."""
    sets = left + right
    set_indices = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    set_indices, tokens = set_indices[order], tokens[order]
    columns = np.cumsum(np.r_[False, tokens[1:] != tokens[:-1]])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    width = min(max(_MAX_MATRIX_CELLS // len(sets), 1), columns[-1] + 1)
    for start in range(0, columns[-1] + 1, width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
