"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

The top of the tree is fitted to a bounded sample and partitions all vectors into cells. A query first searches its
home cell, the one with the highest score upper bound. It then searches only the cells whose bound can beat its k-th
score, using that score as the initial pruning threshold. If the sample leaves a cell too large, its vectors are
hash-partitioned into shards and its queries into blocks.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.llm.batches import positions_within_groups
from threatlake.llm.vantage import COSINE_SLACK, Node, Points, reach
from threatlake.llm.vectors import (
    as_matrix,
    is_usable,
    deduplicate_by_id,
    normalize_rows,
)
from threatlake.scratch import as_table

PRUNING_FACTOR = 1.5
# Approximate per-task limit on indexed vector components. The same limit applies to queries and their results.
SHARD_COMPONENTS = 8_000_000
# Maximum number of components sampled to fit the top of the tree. Affects only cell balance, never the results.
SAMPLE_COMPONENTS = 4_000_000

_SMALL_PART, _ENOUGH_PARTS = 1_000_000, 32
_SAMPLED_PER_CELL = 256
_LEAST_SAMPLED_PER_CELL = 16
_QUERIES_AT_ONCE = 4096
_LEAF_SIZE = 256
_PRODUCTS_AT_ONCE = 1_000_000
# Fallback cell for vectors whose dimension does not appear in the sample.
_UNSAMPLED = -1
# `bar` is the pruning threshold that tree bounds are compared with: a lower bound on score / query norm.
_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "bar": pa.float64(),
    }
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = PRUNING_FACTOR,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return up to `k` neighbours per query by largest inner product, as `(query_id, rank, vec_id, score)`.

    Both inputs are `(vec_id, embedding)`; other columns are ignored. A cell or branch is pruned if its vectors could
    not beat the k-th score at `factor` times the minimum angle allowed by the triangle inequality. A factor of 1 gives
    an exact search, and a larger one trades recall for speed, regardless of vector norms. Every vector is indexed.

    Scores are summed left to right in double precision over the original vectors. Ties go to the smaller id.
    A query never matches its own id or a vector of another dimension. Rows with a null id and vectors that are
    null, empty, zero or non-finite are ignored, and rows are deduplicated by id. An empty input returns no rows.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and the pruning factor must be at least 1")
    vectors, queries = (
        as_table(deduplicate_by_id(df).where(is_usable())) for df in (vectors, queries)
    )
    cells, indexed = _Cells.fitted_to(vectors, shard_components).deal(vectors)

    def search(asking: DataFrame) -> DataFrame:
        return _search_cells(asking, indexed, k, factor, shard_components)

    queries = as_table(queries.withColumn("home", cells.most_promising()))
    home_results = as_table(
        _top_k_per_query(
            search(queries.selectExpr("*", "home AS cell", "double('-inf') AS bar")), k
        )
    )
    thresholds = home_results.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "bar"
    )
    with_thresholds = queries.join(thresholds, "vec_id", "left").fillna(
        -math.inf, ["bar"]
    )
    routed = as_table(with_thresholds.withColumn("cells", cells.within_reach(factor)))
    other_results = search(
        routed.withColumn("cell", F.explode("cells")).where("cell != home")
    )
    return _top_k_per_query(home_results.drop("rank").union(other_results), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours in `approximate`, or 1 if there are none. Used to tune the factor."""
    hits = approximate.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


@dataclass(frozen=True)
class _Cells:
    """One partitioning tree per dimension, whose leaves are the cells, and each cell's min and max vector norm."""

    trees: Mapping[int, Node]
    lengths: Mapping[tuple[int, int], tuple[float, float]] | None = None

    @classmethod
    def fitted_to(cls, vectors: DataFrame, shard_components: int) -> "_Cells":
        total_components, max_dim = vectors.agg(
            F.sum(F.size("embedding")), F.max(F.size("embedding"))
        ).first()
        target_cells = math.ceil(
            (total_components or 1)
            / _partition_size(total_components or 1, shard_components)
        )
        sample_size = min(
            target_cells * _SAMPLED_PER_CELL, SAMPLE_COMPONENTS // (max_dim or 1)
        )
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        leaf_size = max(math.ceil(len(sample) / target_cells), _LEAST_SAMPLED_PER_CELL)
        return cls(
            {
                dim: Node.over(points, np.arange(len(rows)), leaf_size)
                for dim, rows, points in _group_by_dimension(sample)
            }
        )

    def deal(self, vectors: DataFrame) -> tuple["_Cells", DataFrame]:
        """Return these cells with their norm ranges (one collected row per leaf), and the vectors with their `cell`."""

        @F.arrow_udf("cell int, length double")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            cells = np.full(len(embeddings), _UNSAMPLED, np.int32)
            norms = np.zeros(len(embeddings))
            for _, tree, rows, points in self._with_trees(embeddings):
                norms[rows] = points.lengths
                for cell, members in enumerate(tree.deal(points, np.arange(len(rows)))):
                    cells[rows[members]] = cell
            return pa.StructArray.from_arrays([cells, norms], ["cell", "length"])

        assigned = as_table(
            vectors.withColumn("place", assign_cell("embedding")).select(
                "vec_id", "embedding", "place.*"
            )
        )
        by_cell = assigned.where(F.col("cell") != _UNSAMPLED).groupBy(
            F.size("embedding"), "cell"
        )
        norm_ranges = {
            row[:2]: row[2:]
            for row in by_cell.agg(F.min("length"), F.max("length")).collect()
        }
        return replace(self, lengths=norm_ranges), assigned.drop("length")

    def most_promising(self) -> Column:
        """Return the cell with the highest score upper bound for each `embedding`."""

        @F.arrow_udf("int")
        def find_home_cell(embeddings: pa.Array) -> pa.Array:
            home_cells = np.full(len(embeddings), _UNSAMPLED, np.int32)
            best_bounds = np.full(len(embeddings), -np.inf)
            for cell, rows, bounds in self._bounds(embeddings, 1):
                is_higher = bounds > best_bounds[rows]
                home_cells[rows[is_higher]], best_bounds[rows[is_higher]] = (
                    cell,
                    bounds[is_higher],
                )
            return pa.array(home_cells)

        return find_home_cell("embedding")

    def within_reach(self, factor: float) -> Column:
        """Return, for each `embedding`, the cells whose upper bound meets its pruning threshold `bar`."""

        @F.arrow_udf("array<int>")
        def find_candidate_cells(
            embeddings: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            candidates = [[] for _ in range(len(embeddings))]
            thresholds = thresholds.to_numpy()
            for cell, rows, bounds in self._bounds(embeddings, factor):
                for row in rows[bounds >= thresholds[rows]].tolist():
                    candidates[row].append(cell)
            return pa.array(candidates, pa.list_(pa.int32()))

        return find_candidate_cells("embedding", "bar")

    def _with_trees(
        self, embeddings: pa.Array
    ) -> Iterator[tuple[int, Node, np.ndarray, Points]]:
        return (
            (dim, self.trees[dim], *rest)
            for dim, *rest in _group_by_dimension(embeddings)
            if dim in self.trees
        )

    def _bounds(
        self, embeddings: pa.Array, factor: float
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each non-empty cell, the rows that match its dimension, and its score upper bound for each row."""
        for dim, tree, rows, points in self._with_trees(embeddings):
            for cell, min_angles in enumerate(
                tree.leaves(points.directions, np.zeros(len(rows)))
            ):
                if (dim, cell) in self.lengths:
                    yield cell, rows, reach(
                        min_angles, *self.lengths[dim, cell], factor
                    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, Points]]:
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, Points.of(as_matrix(embeddings.take(rows)))


def _top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.withColumn("rank", rank).where(F.col("rank") <= k)


def _partition_size(total: int, max_size: int) -> float:
    """Return the target partition size.

    Each partition replicates the other side, so once there is enough parallelism, partitions grow up to `max_size`.
    """
    return min(max(total / _ENOUGH_PARTS, _SMALL_PART), max_size)


def _search_cells(
    asking: DataFrame, indexed: DataFrame, k: int, factor: float, shard_components: int
) -> DataFrame:
    """Return `_FOUND` rows for queries `(vec_id, embedding, cell, bar)`, searching every block-shard pair per cell.

    The sample size bounds the number of cells, so the per-cell block and shard counts are small enough to broadcast.
    """

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(block, shard, k, factor)
            if len(block) and len(shard)
            else _FOUND.empty_table()
        )

    def count_partitions(df: DataFrame, weight: Column, name: str) -> DataFrame:
        count = F.ceil(F.sum(weight) / shard_components).cast("int")
        return df.groupBy("cell").agg(count.alias(f"{name}s"))

    dim = F.size("embedding")
    plan = F.broadcast(
        as_table(
            count_partitions(asking, dim + k, "block").join(
                count_partitions(indexed, dim, "shard"), "cell"
            )
        )
    )

    def partition_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to one partition of `side` and replicate it for every partition of `other_side`."""
        partition_cols = {
            side: F.pmod(F.xxhash64("vec_id"), f"{side}s").cast("int"),
            "dimension": dim,
        }
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}s") - 1))
        return (
            df.join(plan, "cell")
            .withColumns(partition_cols)
            .withColumn(other_side, replica_ids)
            .drop("blocks", "shards")
        )

    group_keys = ["cell", "dimension", "shard", "block"]
    blocks = partition_and_replicate(
        asking.select("vec_id", "embedding", "cell", "bar"), "block", "shard"
    ).groupBy(*group_keys)
    shards = partition_and_replicate(indexed, "shard", "block").groupBy(*group_keys)
    return blocks.cogroup(shards).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double, bar double"
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, factor: float) -> pa.Table:
    index = _ShardIndex(shard, k)
    starts = range(0, len(block), _QUERIES_AT_ONCE)
    return pa.concat_tables(
        _BatchSearch(block.slice(start, _QUERIES_AT_ONCE), index, k, factor).run()
        for start in starts
    )


class _ShardIndex:
    """Search index for one shard: its `ids`, its `vectors` (also as `points`), and the `tree` built over them.

    Duplicate vectors tie, so only the first k copies are kept, plus one in case a copy is the query itself.
    """

    def __init__(self, shard: pa.Table, k: int):
        shard = shard.sort_by("vec_id")
        vectors = as_matrix(shard["embedding"])
        group_ids, counts = np.unique(
            vectors.view(f"V{vectors[0].nbytes}"),
            return_inverse=True,
            return_counts=True,
        )[1:]
        rows = np.sort(
            np.argsort(group_ids.ravel(), kind="stable")[
                positions_within_groups(counts) <= k
            ]
        )
        self.ids = shard["vec_id"].to_numpy()[rows]
        self.vectors = vectors[rows]
        self.points = Points.of(self.vectors)
        self.tree = Node.over(self.points, np.arange(len(rows)), _LEAF_SIZE)


class _BatchSearch:
    """Batched search of one shard's tree: a greedy descent to each query's own leaf, then a branch-and-bound pass."""

    def __init__(self, block: pa.Table, index: _ShardIndex, k: int, factor: float):
        self.k, self.factor = k, factor
        self.ids = index.ids
        self.vectors = index.vectors
        self.points = index.points
        self.tree = index.tree
        self.query_ids = block["vec_id"].to_numpy()
        self.queries = as_matrix(block["embedding"])
        self.probes = normalize_rows(self.queries)
        self.bars = np.full(
            len(block),
            block["bar"].to_numpy() if "bar" in block.column_names else -np.inf,
        )

        self.best = np.zeros(
            (len(block), k), [("score", float), ("row", int), ("bar", float)]
        )
        self.best[:] = self.nothing = (-np.inf, len(self.ids), -np.inf)
        self.first_leaf = np.full(len(block), -1)

    def run(self) -> pa.Table:
        all_queries = np.arange(len(self.queries))
        for greedy in (True, False):
            self._descend(self.tree, all_queries, np.zeros(len(all_queries)), greedy)
        query_idx, rank_idx = np.nonzero(self.best["row"] < len(self.ids))
        results = self.best[query_idx, rank_idx]
        columns = [
            self.query_ids[query_idx],
            self.ids[results["row"]],
            results["score"].copy(),
            results["bar"].copy(),
        ]
        return pa.table(columns, schema=_FOUND)

    def _descend(
        self, node: Node, asking: np.ndarray, min_angles: np.ndarray, greedy: bool
    ) -> None:
        """Search the subtree at `node` for the query indices in `asking`.

        `min_angles` holds a lower bound on each query's angle to any point in the subtree.
        """
        should_visit = (
            reach(min_angles, node.shortest, node.longest, self.factor)
            >= self.bars[asking]
        )
        if greedy:
            should_visit &= (min_angles == 0) & (self.first_leaf[asking] < 0)
        asking = asking[should_visit]
        min_angles = min_angles[should_visit]
        if not len(asking):
            return
        if node.rows is None:
            for child, child_min_angles in node.branches(
                self.probes[asking], min_angles
            ):
                self._descend(child, asking, child_min_angles, greedy)
        elif greedy:
            self.first_leaf[asking] = node.rows[0]
            self._scan(node.rows, asking)
        else:
            self._scan(node.rows, asking[self.first_leaf[asking] != node.rows[0]])

    def _scan(self, rows: np.ndarray, asking: np.ndarray) -> None:
        """Merge a leaf's rows into each query's top k.

        The matrix product's rounding varies, so it is used only to shortlist candidates, never to rank them.
        """
        tolerance = COSINE_SLACK * self.points.lengths[rows]
        lower_bounds = self.probes[asking] @ self.vectors[rows].T - tolerance
        not_self = self.query_ids[asking, None] != self.ids[rows]
        all_bounds = np.hstack(
            [self.best["bar"][asking], np.where(not_self, lower_bounds, -np.inf)]
        )
        self.bars[asking] = np.maximum(
            self.bars[asking], np.partition(all_bounds, -self.k, axis=1)[:, -self.k]
        )
        query_idx, row_idx = np.nonzero(
            not_self & (lower_bounds + 2 * tolerance >= self.bars[asking, None])
        )
        if not len(query_idx):
            return

        updated_queries, inverse, counts = np.unique(
            asking[query_idx], return_inverse=True, return_counts=True
        )
        merged = np.empty(
            (len(updated_queries), self.k + counts.max()), self.best.dtype
        )
        merged[:, : self.k], merged[:, self.k :] = (
            self.best[updated_queries],
            self.nothing,
        )
        entries = [
            self._scores(asking[query_idx], rows[row_idx]),
            rows[row_idx],
            lower_bounds[query_idx, row_idx],
        ]
        merged[inverse, self.k + positions_within_groups(counts)] = np.rec.fromarrays(
            entries, dtype=self.best.dtype
        )
        order = np.lexsort((merged["row"], -merged["score"]), axis=1)
        self.best[updated_queries] = np.take_along_axis(
            merged, order[:, : self.k], axis=1
        )

    def _scores(self, asking: np.ndarray, rows: np.ndarray) -> np.ndarray:
        num_chunks = math.ceil(len(rows) * self.vectors.shape[1] / _PRODUCTS_AT_ONCE)
        chunks = zip(
            np.array_split(asking, num_chunks), np.array_split(rows, num_chunks)
        )
        return np.concatenate(
            [
                np.cumsum(self.queries[a] * self.vectors[b], axis=1)[:, -1].copy()
                for a, b in chunks
            ]
        )
