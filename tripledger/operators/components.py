"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest chain, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.groups import GroupTable, with_group_totals
from tripledger.scratch import Store, Workspace, materialize
from tripledger.sources.files import observe_metrics


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, store: Store = materialize
) -> DataFrame:
    """Return each connected non-root `node` with its `root`, the minimum node in its component.

    Each iteration drops the previous one's tables. Only the result is materialized with `store`.
    """
    edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("peer"),
    )
    with Workspace(df.sparkSession) as workspace:
        edges = workspace.store(edges.filter(F.col("node") != F.col("peer")).distinct())
        while True:
            with Workspace(workspace.spark) as step_workspace:
                nodes, converged = _summarize_neighbours(edges, step_workspace.store)
                if converged:
                    return store(edges.select("node", F.col("peer").alias("root")))
                next_edges = _small_star(
                    step_workspace.store(_large_star(edges, nodes)),
                    step_workspace.store,
                )
                edges = workspace.replace(edges, next_edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "peer", "peer", "node").alias("node", "peer")
    )


def _summarize_neighbours(edges: DataFrame, store: Store) -> tuple[GroupTable, bool]:
    """Return each node's minimum neighbour and whether the algorithm has converged.

    At convergence every component is a star around its minimum node, meaning that no node with a
    smaller neighbour has any other neighbour.
    """
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("load"), F.min("peer").alias("lowest"))
    )
    nodes, metrics = observe_metrics(
        nodes,
        unsettled=F.count_if((F.col("lowest") < F.col("node")) & (F.col("load") > 1)),
    )
    return GroupTable(nodes, "node", store=store), not metrics.get["unsettled"]


def _large_star(edges: DataFrame, nodes: GroupTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = nodes.attach_to(
        edges.select(F.col("peer").alias("node"), F.col("node").alias("high"))
    )
    return ascending_edges.select(
        F.col("high").alias("node"), F.least("node", "lowest").alias("peer")
    ).distinct()


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_source = F.when(F.col("peer") == F.col("lowest"), F.col("node")).otherwise(
        F.col("peer")
    )
    return (
        with_group_totals(edges, "node", store, lowest=F.min("peer"))
        .select(new_source.alias("node"), F.col("lowest").alias("peer"))
        .distinct()
    )
