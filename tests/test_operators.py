"""Compare distributed operators with brute-force results on heavily skewed data."""

from collections import Counter
from itertools import groupby, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted, parse_utc
from tripledger.operators import ordering
from tripledger.operators.cleaning import normalize_columns
from tripledger.operators.components import connected_components
from tripledger.operators.groups import (
    GroupTable,
    keep_first,
    keep_last,
    with_group_totals,
)
from tripledger.operators.networks import shortest_paths, compute_pagerank
from tripledger.operators.quantiles import exact_quantiles

EVENT_SCHEMA = {"key": "string", "step": "int", "amount": "int"}
EDGE_SCHEMA = {"source": "string", "target": "string", "weight": "double"}


@pytest.fixture
def events():
    rng = Random(3)
    keys = rng.choices("abhxyz", weights=[1, 9, 70, 1, 18, 1], k=900)
    return [
        (key, step, rng.randint(-50, 50))
        for key, step in zip(keys, rng.sample(range(900), 900))
    ]


def group_events_by_key(events):
    return [
        list(group) for _, group in groupby(sorted(events), key=lambda event: event[0])
    ]


def test_deduplication_keeps_all_columns_from_selected_row(spark):
    df = make_df(
        spark, EVENT_SCHEMA, [("a", 2, 5), ("a", 1, None), ("a", 3, 7), (None, 4, 1)]
    )
    assert collect_sorted(keep_first(df, ["key"], F.col("step"))) == [
        (None, 4, 1, 1),
        ("a", 1, None, 3),
    ]
    assert collect_sorted(keep_last(df, ["key"], F.col("step"))) == [
        (None, 4, 1, 1),
        ("a", 3, 7, 3),
    ]


def test_group_totals(spark, events):
    result_df = with_group_totals(
        make_df(spark, EVENT_SCHEMA, events), "key", total=F.sum("amount")
    )
    expected = {
        (*event, sum(e[2] for e in group))
        for group in group_events_by_key(events)
        for event in group
    }
    assert set(collect_sorted(result_df, *EVENT_SCHEMA, "total")) == expected


def test_only_hot_groups_are_broadcast(spark, events):
    groups = GroupTable(
        make_df(spark, EVENT_SCHEMA, events).groupBy("key").count(), "key", "count"
    )
    assert collect_sorted(groups.hot, "key") == [("h",), ("y",)]
    assert GroupTable(spark.range(900).groupBy("id").count(), "id", "count").hot is None


def test_running_aggregates_span_partitions(spark, events):
    amount = F.col("amount")
    result_df = ordering.with_preceding_aggregates(
        make_df(spark, EVENT_SCHEMA, events),
        "key",
        ["step"],
        total=(F.sum, amount),
        peak=(F.max, amount),
    )
    expected = set()
    for group in group_events_by_key(events):
        for index, event in enumerate(group):
            preceding = [earlier[2] for earlier in group[:index]]
            expected.add(
                (
                    event[1],
                    sum(preceding) if preceding else None,
                    max(preceding, default=None),
                )
            )
    assert set(collect_sorted(result_df, "step", "total", "peak")) == expected


def test_next_value_spans_partitions(spark, events):
    result_df = ordering.with_next_value(
        make_df(spark, EVENT_SCHEMA, events), "key", ["step"], F.col("step"), "next"
    )
    step_sequences = (
        [*(event[1] for event in group), None] for group in group_events_by_key(events)
    )
    assert dict(collect_sorted(result_df, "step", "next")) == dict(
        pair for steps in step_sequences for pair in pairwise(steps)
    )


def test_hot_key_is_spread_across_partitions(spark, events):
    result_df = ordering.with_next_value(
        make_df(spark, EVENT_SCHEMA, events), "key", ["step"], F.col("step"), "next"
    )
    partitions = [
        partition
        for key, partition, _ in collect_sorted(
            result_df, "key", F.spark_partition_id(), "next"
        )
        if key == "h"
    ]
    assert max(map(partitions.count, set(partitions))) < len(partitions) * 0.6


def test_row_index_is_contiguous_with_duplicate_rows(spark, events):
    df = make_df(spark, EVENT_SCHEMA, events).select("key")
    actual = dict(
        collect_sorted(
            ordering.with_row_index(df, ["key"], "position"), "position", "key"
        )
    )
    assert actual == dict(enumerate(sorted(event[0] for event in events)))


def test_duplicates_from_one_input_split_are_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 20_000, numPartitions=1).select(
        (F.col("id") > 10).alias("key")
    )
    numbered_df = ordering.with_increasing_id(duplicates_df, ["key"], "id")
    partition_sizes = Counter(
        row_id // ordering.IDS_PER_PARTITION
        for _, row_id in collect_sorted(numbered_df)
    )
    assert max(partition_sizes.values()) < 20_000 / 3


def test_scanned_rows_get_increasing_ids_from_single_sort(spark):
    df = spark.range(0, 1_000, numPartitions=3).select(
        (F.col("id") * 7 % 100).alias("key")
    )
    numbered_df = ordering.with_increasing_id(df, ["key"], "id", scanned=True)
    assert (
        numbered_df._jdf.queryExecution().optimizedPlan().toString().count("Sort [")
        == 1
    )
    keys_by_id = {row.id: row.key for row in numbered_df.collect()}
    assert [keys_by_id[row_id] for row_id in sorted(keys_by_id)] == sorted(
        list(range(100)) * 10
    )


def test_exact_quantiles_match_numpy(spark):
    rng = Random(5)
    groups = {
        "spread": [rng.lognormvariate(0, 9) * rng.choice([1, -1]) for _ in range(1001)],
        "one band": [100 + rng.random() / 1e6 for _ in range(500)],
        "ties": [float(rng.randrange(3)) for _ in range(2000)],
        "single": [4.0],
        None: [1.0, 2.0],
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = make_df(
        spark, {"key": "string", "reading": "double"}, [*pairs, ("no values", None)]
    )
    probabilities = {"low": 0.0, "middle": 0.5, "tail": 0.999}
    actual = exact_quantiles(df, ["key"], F.col("reading"), probabilities).collect()
    assert {row.key: row.value_count for row in actual} == {
        key: len(v) for key, v in groups.items()
    }
    for row in actual:
        for name, probability in probabilities.items():
            quantile = np.quantile(groups[row.key], probability)
            assert row[name] == pytest.approx(quantile, rel=1e-13)
            assert row[f"{name}_above"] == sum(
                value > quantile for value in groups[row.key]
            )


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled = Random(9).sample(range(100, 140), 40)
    components = [list(range(20)), shuffled, [*range(200, 300), 999]]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled),
        *((999, leaf) for leaf in components[2]),
    ]
    result_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, edges * 2), "a", "b"
    )
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert sorted(collect_sorted(result_df)) == sorted(expected)


def test_shortest_paths(spark):
    edges = [
        ("a", "b", 1.0),
        ("b", "c", 1.0),
        ("c", "d", 1.5),
        ("a", "d", 9.0),
        ("b", "a", 5.0),
    ]
    actual = collect_sorted(shortest_paths(make_df(spark, EDGE_SCHEMA, edges)))
    assert {source + target: distance for source, target, distance in actual} == {
        "ab": 1,
        "ac": 2,
        "ad": 3.5,
        "ba": 5,
        "bc": 1,
        "bd": 2.5,
        "cd": 1.5,
    }


def test_pagerank_with_dangling_node(spark):
    edges_df = make_df(
        spark, EDGE_SCHEMA, [("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 1.0)]
    )
    transition = 0.05 + 0.85 * np.array([[0, 0.75, 0.25], [0, 0, 1], [1 / 3] * 3])
    expected = dict(zip("abc", np.linalg.matrix_power(transition, 500)[0]))
    assert dict(collect_sorted(compute_pagerank(edges_df))) == pytest.approx(expected)


def test_graph_algorithms_match_numpy_and_clean_up_intermediate_files(spark):
    rng, num_nodes = np.random.default_rng(4), 77
    adjacency = np.roll(np.eye(num_nodes, dtype=bool), 1, axis=1) | (
        rng.random((num_nodes, num_nodes)) < 0.01
    )
    weights = adjacency * rng.uniform(1, 9, adjacency.shape)
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        [(str(a), str(b), weights[a, b]) for a, b in np.argwhere(adjacency)],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    transition = 0.15 / num_nodes + 0.85 * weights / weights.sum(axis=1, keepdims=True)
    expected_ranks = {
        str(node): rank
        for node, rank in enumerate(np.linalg.matrix_power(transition, 999)[0])
    }
    assert dict(collect_sorted(compute_pagerank(edges_df))) == pytest.approx(
        expected_ranks, rel=1e-9
    )

    distances = np.where(adjacency, weights, np.inf)
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via]])
    actual = {
        (int(a), int(b)): distance
        for a, b, distance in collect_sorted(shortest_paths(edges_df))
    }
    assert actual == pytest.approx(
        {pair: d for pair, d in np.ndenumerate(distances) if pair[0] != pair[1]}
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2


def test_normalize_columns_keeps_first_column_on_name_collision(spark):
    df = make_df(
        spark,
        dict.fromkeys(["tripMiles", "Taxi.ID", "trip_miles"], "string"),
        [(None, "a", "2")],
    )
    assert normalize_columns(df).first().asDict() == {
        "trip_miles": None,
        "taxi_id": "a",
    }
