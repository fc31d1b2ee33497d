"""Test the generic operators against brute-force results, using multiple partitions and salted hot keys."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, configured, rows
from threatlake.operators import components, ordered, skew
from threatlake.operators.distances import find_nearest_seeds
from threatlake.operators.memberships import shared
from threatlake.operators.neighbourhoods import build_pools, propagate_scores
from threatlake.scratch import as_table


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def events() -> list[tuple]:
    """Return `(key, place, value)` rows with one hot key, long runs of equal values and many low-frequency keys."""
    rng = random.Random(1)
    hot_events = [
        ("hot", pos, pos // 90 % 2 if pos < 300 else rng.randrange(3))
        for pos in range(400)
    ]
    return hot_events + [
        (f"k{rng.randrange(40)}", pos, rng.randrange(2)) for pos in range(400, 600)
    ]


def create_events_df(spark, events: list[tuple]):
    return spark.createDataFrame(
        random.Random(2).sample(events, len(events)), "key string, place int, value int"
    )


def group_events_by_key(events: list[tuple]) -> list[list[tuple]]:
    return [
        list(group)
        for _, group in itertools.groupby(sorted(events), key=lambda event: event[0])
    ]


def test_preceding_sum_and_max(spark, events):
    preceding = [
        (event, [e[2] for e in group[:i]])
        for group in group_events_by_key(events)
        for i, event in enumerate(group)
    ]
    args = (
        create_events_df(spark, events),
        ["key"],
        ["place"],
        F.col("value"),
        "result",
    )
    assert rows(ordered.with_preceding_sum(*args)) == [
        (*event, sum(values)) for event, values in preceding
    ]
    expected_max = [(*event, max(values, default=None)) for event, values in preceding]
    assert rows(ordered.with_preceding_max(*args)) == expected_max


def test_consecutive_runs_continue_across_chunks(spark, events):
    expected = [
        (*event, run_number)
        for group in group_events_by_key(events)
        for run_number, (_, run) in enumerate(
            itertools.groupby(group, key=lambda event: event[2]), 1
        )
        for event in run
    ]
    assert (
        rows(
            ordered.number_consecutive_runs(
                create_events_df(spark, events), ["key"], ["place"], "value", "stretch"
            )
        )
        == expected
    )


@pytest.mark.parametrize("column", [0, 2])
def test_equal_keys_share_a_rank_across_chunks(spark, events, column):
    df = create_events_df(spark, events)
    expected = [
        (*event, 1 + sum(other[column] < event[column] for other in events))
        for event in sorted(events)
    ]
    assert rows(ordered.rank(df, df.columns[column], "place", "rank")) == expected


def test_range_bounds_cover_all_rows(spark):
    assert ordered.compute_range_bounds(spark.range(1, 10), "id", 3) == [3, 6, 9]
    assert (
        ordered.compute_range_bounds(spark.range(2**60, 2**60 + 2), "id", 3)[-1]
        == 2**60 + 1
    )
    assert ordered.compute_range_bounds(spark.range(0), "id", 3) == []


@pytest.mark.parametrize("hot_keys", [0, 10])
def test_salted_join_preserves_rows_and_spreads_hot_key_across_partitions(
    spark, events, monkeypatch, hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", hot_keys)
    df = create_events_df(spark, events)
    key_counts = Counter(event[0] for event in events)
    joined_df = skew.salted_join(df, df.groupBy("key").count(), "key", size="count")
    joined_rows = rows(joined_df.withColumn("partition", F.spark_partition_id()))
    assert [row[:-1] for row in joined_rows] == [
        (*event, key_counts[event[0]]) for event in sorted(events)
    ]
    assert (len({row[-1] for row in joined_rows if row[0] == "hot"}) > 4) == bool(
        hot_keys
    )


def test_batch_deduplication_keeps_one_full_row_per_key_and_partition(spark):
    duplicates_df = spark.range(0, 900, 1, 3).selectExpr(
        "id % 2 AS key", "array(id % 2) AS payload"
    )
    assert (
        rows(skew.deduplicate_within_batches(duplicates_df, "key"))
        == [(0, [0])] * 3 + [(1, [1])] * 3
    )


def test_connected_components_of_long_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 50)
    rng = random.Random(3)
    chain = [f"c{i}" for i in rng.sample(range(3000), 3000)]
    edges = [
        *itertools.pairwise(chain),
        *[("h", f"h{i}") for i in range(500)],
        ("s", "s"),
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "a string, b string"
    )
    prefixes_by_component = defaultdict(list)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        for node, component in components.connected_components(edges_df).collect():
            prefixes_by_component[component].append(node[0])
    assert sorted(map("".join, prefixes_by_component.values())) == [
        "c" * 3000,
        "h" * 501,
        "s",
    ]


@pytest.fixture
def memberships() -> list[tuple]:
    """Return `(group, node)` rows for a test graph.

    Includes large overlapping or identical groups, a hub, small groups, a chain, a disconnected pair and isolated nodes.
    """
    rng = random.Random(4)
    nodes = [f"n{i:02}" for i in range(90)]
    groups = [
        nodes[:30],
        nodes[:30],
        nodes[20:45],
        nodes[25:35] + nodes[50:55],
        rng.sample(nodes[:60], 12),
    ]
    groups += [rng.sample(nodes[:70], rng.randint(1, 4)) for _ in range(40)]
    groups += [["n01", node] for node in nodes[35:66]] + [
        nodes[i : i + 2] for i in (65, 66, 67, 80)
    ]
    groups += [[node] for node in nodes]
    return [(group_id, node) for group_id, group in enumerate(groups) for node in group]


def build_adjacency(memberships: list[tuple]) -> dict[str, set[str]]:
    neighbours = {node: set() for _, node in memberships}
    for (group, node), (other_group, other_node) in itertools.permutations(
        memberships, 2
    ):
        if group == other_group:
            neighbours[node].add(other_node)
    return neighbours


@pytest.mark.parametrize(
    ("per_task", "hops", "tail"), [(5, 6, 0), (100, 2, 40), (10_000, 6, 40)]
)
def test_nearest_seeds_with_join_based_and_task_local_search(
    spark, memberships, monkeypatch, per_task, hops, tail
):
    monkeypatch.setattr("threatlake.operators.distances.HOPS_BEFORE_SPLITTING", hops)
    chain = itertools.pairwise(["n05", *(f"t{i}" for i in range(tail)), "n53"])
    memberships += [(-i, node) for i, edge in enumerate(chain, 1) for node in edge]
    seeds = ["n68", "n52", "n53", "n80", "n89", "absent"]
    neighbours = build_adjacency(memberships)
    expected = {seed: (0, seed) for seed in seeds if seed in neighbours}
    for _ in neighbours:
        for node, (distance, seed) in list(expected.items()):
            for neighbour in neighbours[node]:
                expected[neighbour] = min(
                    expected.get(neighbour, (distance + 1, seed)), (distance + 1, seed)
                )
    df = spark.createDataFrame(memberships, "group int, node string")
    result_df = find_nearest_seeds(
        df,
        spark.createDataFrame([(seed,) for seed in seeds * 2], "node string"),
        per_task,
    )
    assert rows(result_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_propagation_counts_each_neighbour_once(spark, memberships):
    neighbours = build_adjacency(memberships)
    scores = priors = {node: float(int(node[1:]) % 7 == 0) for node in neighbours}
    for _ in range(3):
        scores = {
            node: (
                0.3 * priors[node]
                + 0.7 * sum(map(scores.get, adjacent)) / len(adjacent)
                if adjacent
                else priors[node]
            )
            for node, adjacent in neighbours.items()
        }
    df = spark.createDataFrame(memberships, "group int, node string")
    result_df = propagate_scores(
        df,
        spark.createDataFrame(list(priors.items()), "node string, prior double"),
        0.7,
        3,
    )
    assert_same_rows(
        result_df.collect(),
        [(node, scores[node], len(neighbours[node])) for node in neighbours],
    )


def test_large_overlapping_groups_are_not_expanded_into_pairs(spark):
    groups_expr = (
        "array(if(id < 20000, -1, NULL), if(id >= 10000, -2, NULL), id % 15000)"
    )
    df = spark.range(30_000).selectExpr(
        f"explode(array_compact({groups_expr})) AS group", "string(id) AS node"
    )
    members_df, readers_df = build_pools(shared(df))
    assert members_df.count() + readers_df.count() < 10 * 30_000


def test_pool_rows_scale_linearly_when_large_and_medium_groups_overlap(spark):
    def count_pool_rows(num_nodes: int) -> int:
        groups_expr = f"array(if(3 * id < 2 * {num_nodes}, -1, NULL), if(3 * id >= {num_nodes}, -2, NULL), id % {num_nodes // 9})"
        df = spark.range(num_nodes).selectExpr(
            f"explode(array_compact({groups_expr})) AS group", "string(id) AS node"
        )
        return sum(pool_df.count() for pool_df in build_pools(as_table(shared(df))))

    assert count_pool_rows(5400) < 2.1 * count_pool_rows(2700) < 10 * 5400
