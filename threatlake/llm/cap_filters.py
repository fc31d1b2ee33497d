"""Find near-duplicate embeddings with spherical-cap locality-sensitive filters.

A filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold. Similar vectors tend to
pass the same filters. The directions are all concatenations of one codeword from each of a few small random codebooks,
so the filters that a vector passes can be enumerated without testing the others (Becker, Ducas, Gama and Laarhoven,
"New directions in nearest neighbor searching with applications to lattice sieving", 2016).
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.llm.batches import cache_per_worker
from threatlake.llm.tables import with_component_ids
from threatlake.llm.vectors import (
    as_matrix,
    is_usable,
    deduplicate_by_id,
    normalize_rows,
)
from threatlake.operators.components import local_connected_components
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table

MIN_COSINE = 0.98
MISS_RATE = 1e-4
# Larger buckets are split into blocks of about this many vectors, and a task compares two blocks at a time.
BLOCK_SIZE = 1024

# The filters per code scale with the vector count, so unrelated vectors rarely collide at any table size.
_TARGET_FILTERS_PER_VECTOR = 64
_PASSES_PER_CODE = 2
_MAX_CODEBOOK_SIZE = 2048
_MIN_SUBSPACE_DIM = 16
_CALIBRATION_PAIRS = 2000
_VECTOR_BATCH_SIZE = 256


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    miss_rate: float = MISS_RATE,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each vector in `(vec_id, embedding)`.

    Two vectors are linked if they share a filter and their cosine similarity, in double precision, is at least
    `min_cosine`. A pair exactly at that threshold is missed with probability about `miss_rate`, and closer pairs far
    less often. If `within` is set, only vectors with the same non-null value in that column are compared; other
    columns are ignored. `n_links` counts direct links, `component_id` is the smallest id in the connected component,
    and `kept` is true for the vector with that id.

    Identical vectors are always linked and are searched only once. Null, empty, zero and non-finite vectors are never
    linked, nor are vectors of different dimensions. Rows with a null id are dropped, rows are deduplicated by id, and
    empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("the cosine and the miss rate must lie between 0 and 1")
    scoped = vectors.select(
        "vec_id", "embedding", (F.col(within) if within else F.lit(0)).alias("scope")
    )
    digest = F.concat_ws(
        ":", *(F.xxhash64(F.lit(salt), "scope", "embedding") for salt in (0, 1))
    )
    is_comparable = is_usable() & F.isnotnull("scope")
    hashed = as_table(
        deduplicate_by_id(scoped, "scope").withColumn(
            "digest", F.when(is_comparable, digest)
        )
    )

    members = hashed.where("digest IS NOT NULL").select("vec_id", "digest")
    exact_groups = as_table(
        members.groupBy("digest").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    nodes = as_table(
        hashed.selectExpr("vec_id AS node", "embedding", "scope").join(
            exact_groups.drop("digest"), "node"
        )
    )
    buckets = _shared_buckets(_assign_buckets(nodes, min_cosine, miss_rate, seed))
    matches = as_table(_verify_candidates(nodes, buckets, min_cosine, block_size))

    edges = matches.where("node != root").selectExpr("node AS a", "root AS b")
    components = with_component_ids(
        exact_groups.withColumn("first_id", F.col("node")), edges
    )
    node_results = components.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    compared = salted_join(members, node_results, "digest", "copies").selectExpr(
        "vec_id", "copies - 1 + zeroifnull(links) AS n_links", "component_id"
    )
    skipped = hashed.where("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return compared.union(skipped).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _assign_buckets(
    nodes: DataFrame, min_cosine: float, miss_rate: float, seed: int
) -> DataFrame:
    """Return `(node, bucket)` for each filter that each vector passes. A bucket is a filter within one scope."""

    def make_bank_cache(min_filters: int):
        return lru_cache(4)(
            lambda dimension: FilterBank(
                dimension, min_filters, min_cosine, miss_rate, seed
            )
        )

    get_banks = cache_per_worker(
        nodes.sparkSession,
        make_bank_cache,
        _TARGET_FILTERS_PER_VECTOR * max(nodes.count(), 1),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
            for dimension in np.unique(dimensions).tolist():
                same_dimension = batch.filter(dimensions == dimension)
                for start in range(0, len(same_dimension), _VECTOR_BATCH_SIZE):
                    chunk = same_dimension.slice(start, _VECTOR_BATCH_SIZE)
                    rows, filter_ids = get_banks()(dimension).decode(
                        normalize_rows(as_matrix(chunk["embedding"]))
                    )
                    yield chunk.select(["node", "space"]).take(rows).append_column(
                        "filter", pa.array(filter_ids)
                    )

    with_space = nodes.select(
        "node", "embedding", F.xxhash64("scope", F.size("embedding")).alias("space")
    )
    assignments = with_space.mapInArrow(
        decode_batches, "node bigint, space bigint, filter bigint"
    )
    return as_table(
        assignments.select("node", F.xxhash64("space", "filter").alias("bucket"))
    )


def _shared_buckets(assignments: DataFrame) -> DataFrame:
    """Return `(node, buckets)`, listing each vector's `(bucket, size)` for buckets with more than one member.

    The joins use only ids, so no embeddings are shuffled. Similar vectors collide in many buckets, so buckets whose
    members lead to the same minimum id are pooled whenever that takes fewer comparisons. A cluster of near duplicates
    is then compared once rather than once per filter.
    """
    shared = (
        assignments.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("node").alias("first"))
        .where("size > 1")
    )
    leader = F.min("first").over(Window.partitionBy("node"))
    members = as_table(
        salted_join(assignments, shared, "bucket", "size").withColumn("leader", leader)
    )
    pools = members.groupBy("bucket", "size").agg(F.min("leader").alias("pool"))
    pooled = as_table(
        salted_join(members.select("node", "bucket"), pools, "bucket", "size")
    )
    costs = pooled.groupBy("pool").agg(
        F.count("*").alias("rows"),
        F.count_distinct("node").alias("nodes"),
        F.sum("size").alias("comparisons"),
    )
    best_bucket = F.expr(
        "if(nodes <= comparisons / nodes, (xxhash64(pool) AS bucket, nodes AS size), (bucket, size))"
    )
    return (
        salted_join(pooled, costs, "pool", "rows")
        .groupBy("node")
        .agg(F.collect_set(best_bucket).alias("buckets"))
    )


def _verify_candidates(
    nodes: DataFrame, buckets: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Return `(node, links, root)` per pair of blocks: each vector's link count and its local component root.

    Vector pairs are never emitted from a task, and each is counted only in the lowest bucket that both vectors share.
    """

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        low = block_pair["low"][0].as_py()
        high = block_pair["high"][0].as_py()
        block_ids = block_pair["block"].to_numpy()
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        unit_vectors = normalize_rows(as_matrix(block_pair["embedding"]))
        lower_buckets = _lower_bucket_membership(block_pair)
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
            lower_buckets[left] @ lower_buckets[right].T == 0
        )
        a, b = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
        edges = np.stack([left[a], right[b]])
        links = np.bincount(
            edges.ravel(),
            block_pair["copies"].to_numpy()[edges[::-1].ravel()],
            len(block_pair),
        ).astype(np.int64)
        roots = block_pair["node"].take(
            local_connected_components(edges, len(block_pair))
        )
        return pa.table(
            {"node": block_pair["node"], "links": links, "root": roots}
        ).filter(links > 0)

    num_blocks = F.ceil(F.col("size") / block_size)
    block_pairs = (
        nodes.join(buckets, "node")
        .select("*", F.col("buckets.bucket").alias("all_buckets"), F.inline("buckets"))
        .withColumns(
            {
                "block": F.pmod(F.xxhash64("node"), num_blocks),
                "dimension": F.size("embedding"),
            }
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("buckets", "size", "partner")
    )
    by_block_pair = block_pairs.groupBy("bucket", "low", "high", "scope", "dimension")
    return by_block_pair.applyInArrow(
        compare_blocks, "node bigint, links bigint, root bigint"
    )


def _lower_bucket_membership(block_pair: pa.Table) -> np.ndarray:
    """Return the 0/1 incidence matrix of vectors (rows) and buckets with a lower id than the current one (columns)."""
    bucket_lists = block_pair["all_buckets"].combine_chunks()
    rows = pc.list_parent_indices(bucket_lists).to_numpy()
    bucket_ids = bucket_lists.flatten().to_numpy()
    is_lower = bucket_ids < block_pair["bucket"][0].as_py()
    lower_ids, columns = np.unique(bucket_ids[is_lower], return_inverse=True)
    incidence = np.zeros((len(block_pair), len(lower_ids)), np.float32)
    incidence[rows[is_lower], columns] = 1
    return incidence


class ProductCode:
    """A code of `words ** parts` unit directions, each with one of `words` codewords per randomly rotated subspace."""

    def __init__(
        self, parts: int, words: int, subspace_dim: int, rng: np.random.Generator
    ):
        self.signs = rng.choice([-1.0, 1.0], (2, parts * subspace_dim))
        codebooks = rng.standard_normal((parts, subspace_dim, words))
        self.books = (
            codebooks
            / np.linalg.norm(codebooks, axis=1, keepdims=True)
            / math.sqrt(parts)
        ).astype(np.float32)

    def scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to a vector's cosine with a direction, by (subspace, vector, codeword).

        The rotation (sign flips and Hartley transforms) spreads each vector's norm evenly across the subspaces.
        """
        parts, subspace_dim, _ = self.books.shape
        rotated = np.pad(
            unit_vectors, [(0, 0), (0, parts * subspace_dim - unit_vectors.shape[1])]
        )
        for signs in self.signs:
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return (
            rotated.astype(np.float32)
            .reshape(-1, parts, subspace_dim)
            .transpose(1, 0, 2)
            @ self.books
        )

    def decode(
        self, unit_vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, direction) pairs with cosine >= `threshold`, pruning prefixes that cannot reach it."""
        scores = self.scores(unit_vectors)
        max_scores = scores.max(axis=2)
        rows = np.flatnonzero(max_scores.sum(axis=0) >= threshold)
        directions = np.zeros_like(rows)
        slack = max_scores.sum(axis=0)[rows] - np.float32(threshold)
        for part_scores, part_max in zip(scores, max_scores):
            prefix, codeword = np.divmod(
                np.flatnonzero(part_scores[rows] >= (part_max[rows] - slack)[:, None]),
                part_scores.shape[1],
            )
            rows = rows[prefix]
            directions = directions[prefix] * part_scores.shape[1] + codeword
            slack = slack[prefix] - (part_max[rows] - part_scores[rows, codeword])
        return rows, directions


class FilterBank:
    """Enough independent product codes, of at least `min_filters` directions each, to reach the target miss rate.

    A pair's collision probability under one code depends only on its angle, so it is estimated from random pairs.
    """

    def __init__(
        self,
        dimension: int,
        min_filters: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        parts = max(2, math.ceil(math.log(min_filters, _MAX_CODEBOOK_SIZE)))
        words = math.ceil(min_filters ** (1 / parts))
        subspace_dim = max(_MIN_SUBSPACE_DIM, math.ceil(dimension / parts))
        self.directions = words**parts
        self.bar = _cap_height(_PASSES_PER_CODE / self.directions, parts * subspace_dim)

        trial_code = ProductCode(parts, words, subspace_dim, rng)
        pairs = _random_pairs(parts * subspace_dim, min_cosine, rng)
        left_hits, right_hits = (
            set(zip(*map(np.ndarray.tolist, trial_code.decode(side, self.bar))))
            for side in pairs
        )
        collision_rate = (len({row for row, _ in left_hits & right_hits}) + 1) / (
            _CALIBRATION_PAIRS + 2
        )
        num_codes = math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
        self.codes = [
            ProductCode(parts, words, subspace_dim, rng) for _ in range(num_codes)
        ]

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (row, filter id) pair for each filter that each row passes. Filter ids are unique across codes."""
        rows, directions = zip(
            *(code.decode(unit_vectors, self.bar) for code in self.codes)
        )
        filter_ids = [
            code_index * self.directions + direction_ids
            for code_index, direction_ids in enumerate(directions)
        ]
        return np.concatenate(rows), np.concatenate(filter_ids)


def _cap_height(area_fraction: float, dimension: int) -> float:
    """Return the cosine threshold of a spherical cap that covers `area_fraction` of the sphere."""
    heights = np.linspace(1, -1, 40_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def _random_pairs(
    dimension: int, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    first, other = (
        normalize_rows(rng.standard_normal((_CALIBRATION_PAIRS, dimension)))
        for _ in range(2)
    )
    orthogonal = normalize_rows(
        other - (other * first).sum(axis=1, keepdims=True) * first
    )
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal
