"""PageRank and shortest paths on an edge list of `source`, `target` and positive `weight`.

Both use iterative self-joins, doubling the path length covered in each iteration. The table grows
to one row per connected pair, which suits graphs with few nodes relative to the data aggregated
into them, such as the areas of a city.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.groups import with_group_totals
from tripledger.scratch import Workspace, materialize
from tripledger.sources.files import observe_metrics

EDGE = ("source", "target", "weight")
DAMPING_FACTOR = 0.85
TOLERANCE = 1e-12
# Doublings needed for all but a `TOLERANCE` fraction of random walks to have teleported.
DOUBLING_ITERATIONS = math.ceil(math.log2(math.log(TOLERANCE, DAMPING_FACTOR)))


def compute_pagerank(edges: DataFrame) -> DataFrame:
    """Compute weighted PageRank, returning each `node` with its score in `share`.

    A random walk teleports to any node occasionally, and always from a dangling node. Scores are
    proportional to the expected visits of one walk per node before its first teleport. While
    iterating, rows with a null source hold the visits in the first n steps, and the other rows
    hold the n-step transition probabilities.
    """
    weight = F.col("weight")
    is_visit = F.col("source").isNull()
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("target")
    ).distinct()
    with Workspace(edges.sparkSession) as workspace:
        edges_with_totals = with_group_totals(
            edges, "source", workspace.store, leaving=F.sum(weight)
        )
        transitions = edges_with_totals.withColumn(
            "weight", DAMPING_FACTOR * weight / F.col("leaving")
        )
        initial_visits = nodes.withColumn("weight", F.lit(1.0))
        walks = workspace.store(
            transitions.select(*EDGE).unionByName(
                initial_visits, allowMissingColumns=True
            )
        )
        for _ in range(DOUBLING_ITERATIONS):
            extended_walks = _extend_walks(walks, weight * F.col("onward")).union(
                walks.filter(is_visit)
            )
            next_walks = extended_walks.groupBy("source", "target").agg(
                F.sum(weight).alias("weight")
            )
            next_walks, metrics = observe_metrics(
                next_walks, visits=F.sum(F.when(is_visit, weight))
            )
            walks = workspace.replace(walks, next_walks)
        score = (weight / (metrics.get["visits"] or 1)).alias("share")
        return materialize(
            walks.filter(is_visit).select(F.col("target").alias("node"), score)
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each `source` to every other reachable `target`."""
    weight = F.col("weight")
    not_self_loop = F.col("source") != F.col("target")
    with Workspace(edges.sparkSession) as workspace:
        paths = workspace.store(
            edges.filter(not_self_loop).select(
                "source", "target", weight.cast("double")
            )
        )
        while True:
            candidate_paths = _extend_walks(paths, weight + F.col("onward")).filter(
                not_self_loop
            )
            best_paths = (
                paths.withColumn("known", weight)
                .unionByName(candidate_paths, allowMissingColumns=True)
                .groupBy("source", "target")
                .agg(F.min(weight).alias("weight"), F.min("known").alias("known"))
            )
            # Ignore floating-point differences from summing the same edges in a different order.
            is_improved = F.col("known").isNull() | (
                weight < F.col("known") * (1 - TOLERANCE)
            )
            best_paths, metrics = observe_metrics(
                best_paths, gains=F.count_if(is_improved)
            )
            paths = workspace.replace(paths, best_paths.select(*EDGE))
            if not metrics.get["gains"]:
                return materialize(paths.withColumnRenamed("weight", "distance"))


def _extend_walks(walks: DataFrame, combined_weight: Column) -> DataFrame:
    """Self-join walks end to end. `combined_weight` reads the second's weight from `onward`."""
    joined_df = walks.join(walks.toDF("target", "beyond", "onward"), "target")
    return joined_df.select("source", "beyond", combined_weight).toDF(*EDGE)
