"""Connected components by iterative graph contraction, in a logarithmic number of passes regardless of diameter."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.scratch import as_table, checkpoint

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every endpoint of the edges `(a, b)`. A component's ID is one of its nodes.

    Each pass assigns every node a random priority. Each task first contracts its own edges locally, then
    each node is mapped to the lowest-priority root that any task found for it. The edges between those
    roots form the next graph, which is expected to have at most three quarters of the nodes (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020) and has far fewer thanks to the local
    contraction. No step collects all edges of a node, so high-degree nodes do not cause skew.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    for seed in itertools.count():
        prioritized = edges.select(
            "a",
            "b",
            *[F.xxhash64(F.lit(seed), end).alias(f"{end}_priority") for end in "ab"],
        )
        star_edges = checkpoint(
            prioritized.mapInArrow(
                _contract_partition,
                f"node {node_type}, root {node_type}, priority bigint",
            )
        )
        mapping = as_table(
            star_edges.groupBy("node").agg(
                F.min_by("root", "priority").alias("component")
            )
        )
        mappings.append(mapping)
        edges = as_table(
            star_edges.join(mapping.toDF("node", "a"), "node")
            .join(mapping.toDF("root", "b"), "root")
            .where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def local_connected_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component, given an in-memory edge array of shape `(2, n)`."""
    root = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
    return root


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= EDGES_IN_MEMORY:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in the batch to the lowest-priority node of its local component."""
    encoded = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    priority = np.empty(len(encoded.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    by_priority = np.argsort(priority)
    root = local_connected_components(
        np.argsort(by_priority)[codes].reshape(2, -1), len(priority)
    )
    nodes = encoded.dictionary.take(by_priority)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(root),
            "priority": priority[by_priority][root],
        }
    )
