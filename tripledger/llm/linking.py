"""Find verified links and connected components without materializing candidate pairs.

Items that share a key are candidates. A self-join on the key would emit every pair in a large
group of near-duplicates, once per key. Instead, each item is assigned to one block of bounded size,
chosen so that near-duplicates are mostly co-located. A tile pairs a block with itself or with
another block that shares keys, and an item is shuffled only to tiles where it may have a match.
Each pair belongs to exactly one tile, which compares its two sides as matrices and emits only each
item's link count and the minimum node connected to it.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.components import connected_components
from tripledger.operators.groups import GroupTable, with_group_totals
from tripledger.scratch import Workspace

# Upper bounds on the average number of items and total array elements per block.
BLOCK_ITEMS = 1024
BLOCK_ELEMENTS = 500_000

# Takes the left and right rows of a tile and returns a Boolean matrix of the linked pairs.
Comparison = Callable[[Sequence[tuple], Sequence[tuple]], np.ndarray]


def link_items(
    items: DataFrame,
    item_keys: DataFrame,
    compare: Comparison,
    workspace: Workspace,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return `node`, `links` and `root` (the component's minimum node) for every linked item.

    `items` has a unique integer `node`, the number of `copies` it represents, and any columns that
    `compare` reads. `links` is the sum of `copies` over an item's neighbors.

    `item_keys` is a materialized table of each `node`, its distinct `keys`, its `size` in array
    elements and its `level`. A pair is guaranteed to be compared if its number of shared keys is at
    least the lower of its two levels.
    """
    with Workspace(workspace.spark) as temp_workspace:
        candidates = _find_candidate_blocks(
            _assign_blocks(item_keys, block_items, temp_workspace)
        )
        tile_links = workspace.store(
            _compare_in_tiles(candidates.join(items, "node"), compare)
        )
    roots = connected_components(tile_links, "node", "lowest", workspace.store)
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def aggregate_duplicate_groups(
    members: DataFrame, id_col: str, copies: Column, *shared_cols: str
) -> DataFrame:
    """Return one row per `digest` with the minimum `id_col` as `node`, `copies` and `shared_cols`.

    `copies` is an aggregate expression. `shared_cols` must be constant within each group.
    """
    shared_aggs = (F.first(name).alias(name) for name in shared_cols)
    return members.groupBy("digest").agg(
        F.min(id_col).alias("node"), copies.alias("copies"), *shared_aggs
    )


def propagate_links_to_duplicates(
    members: DataFrame,
    duplicate_groups: DataFrame,
    links: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Add each duplicate group's `n_links` and `component_id` to its `members`.

    Members join to their group on a non-null `digest`; `duplicate_groups` has each digest's `node`
    and `copies`. Exact duplicates count as linked to each other.
    """
    group_links = duplicate_groups.join(links, "node", "left").select(
        "digest",
        "copies",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    return GroupTable(group_links, "digest", "copies", workspace.store).attach_to(
        members
    )


def _assign_blocks(
    item_keys: DataFrame, block_items: int, workspace: Workspace
) -> DataFrame:
    """Assign a `block` to each item that shares a key, keeping only its shared `keys`.

    Items are grouped by the minimum node with which they share a key. Large groups are
    hash-partitioned into several blocks.
    """
    postings = item_keys.select("node", "size", "level", F.explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("node").alias("first"), F.count("*").alias("load")
    )
    shared_postings = GroupTable(
        key_stats.where(F.col("load") > 1), "key", store=workspace.store
    ).attach_to(postings)
    anchored_items = workspace.store(
        shared_postings.repartition("node")
        .groupBy("node", "size", "level")
        .agg(F.min("first").alias("anchor"), F.collect_list("key").alias("keys"))
    )
    effective_size = F.greatest("size", F.lit(BLOCK_ELEMENTS // block_items))
    num_blocks = F.ceil(F.sum(effective_size) / BLOCK_ELEMENTS)
    with_block_counts = with_group_totals(
        anchored_items, "anchor", workspace.store, parts=num_blocks
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "parts"))
    return workspace.store(
        with_block_counts.select("node", "level", "keys", block_id.alias("block"))
    )


def _find_candidate_blocks(block_assignments: DataFrame) -> DataFrame:
    """Pair each item with every block (`other`), including its own, that has enough of its keys."""
    postings = block_assignments.select(
        "node", "level", "block", F.explode("keys").alias("key")
    )
    block_keys = postings.groupBy("key", "block").agg(
        F.min("level").alias("other_level"), F.count("*").alias("holders")
    )
    block_pairs = (
        block_keys.select("key", "block")
        .join(block_keys.withColumnRenamed("block", "other"), "key")
        .where((F.col("block") != F.col("other")) | (F.col("holders") > 1))
    )
    has_enough_keys = F.count("*") >= F.min(F.least("level", "other_level"))
    by_candidate = postings.join(block_pairs, ["key", "block"]).groupBy(
        "node", "block", "other"
    )
    return (
        by_candidate.agg(has_enough_keys.alias("enough")).where("enough").drop("enough")
    )


def _compare_in_tiles(candidates: DataFrame, compare: Comparison) -> DataFrame:
    """Partition the candidates by tile and find the links within each tile.

    Most tiles are tiny, so each task streams through many, holding one in memory at a time.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        tiles = groupby(rows, key=lambda row: (row.low, row.high))
        results = (
            result
            for _, tile in tiles
            for result in _find_tile_links(list(tile), compare)
        )
        for chunk in batched(results, 10_000):
            yield pd.DataFrame(chunk, columns=["node", "links", "lowest"])

    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    partitioned = (
        candidates.withColumns(tile_keys)
        .drop("other")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    return partitioned.mapInPandas(
        process_partition, "node long, links long, lowest long"
    )


def _find_tile_links(
    rows: list[tuple], compare: Comparison
) -> list[tuple[int, int, int]]:
    """Return (node, link count, minimum connected node) for each linked item in a tile."""
    left = [row for row in rows if row.block == row.low]
    right = [row for row in rows if row.block == row.high]
    if not left or not right:
        return []
    link_matrix = compare(left, right)
    is_same_block = rows[0].low == rows[0].high
    if is_same_block:
        link_matrix = np.triu(link_matrix, 1)
    if not link_matrix.any():
        return []
    members = left if is_same_block else left + right
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[: len(left), -len(right) :] = link_matrix
    adjacency |= adjacency.T

    nodes = np.array([row.node for row in members])
    link_counts = adjacency @ np.array([row.copies for row in members])
    roots = _find_component_roots(adjacency, nodes)
    return [result for result in zip(nodes, link_counts, roots) if result[1]]


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node of its component, using breadth-first search."""
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
