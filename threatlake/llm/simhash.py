"""Near-duplicate detection with SimHash, using a vantage-point tree for exact Hamming range search.

Each tree node partitions fingerprints by their Hamming distance from a vantage point. By the triangle inequality,
two close fingerprints can fall on different sides only if both are near the boundary. Each fingerprint is therefore
a *primary* on one side, and inner fingerprints near the boundary are also copied to the outer side as *replicas*,
which are only compared with primaries. The top of the tree is fitted on a sample and its leaves are the shards;
each shard builds the rest of the tree from its own primaries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm.tables import join_as_struct, temp_column_name, with_component_ids
from threatlake.operators.skew import first_per_key, salted_join
from threatlake.scratch import as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 500_000
# The product of these two bounds the sample used to fit the top of the tree. At MAX_SHARDS, shards grow in size instead.
MAX_SHARDS = 16_384
SAMPLE_PER_SHARD = 64

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 65_536
_VISITORS_AT_ONCE = 2_000_000
_LEAF_SIZE = 128
_LEAF_QUERIES = 4096
_VANTAGE_CANDIDATES = 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bitwise majority of the XXH64 hashes of all shingles, duplicates included.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than `shingle_words` words forms
    a single shingle. Null texts and texts with no words hash to 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (
            _simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(values, np.int64))

    return simhash(text)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` per row, where `component_id` is the smallest connected `doc_id`.

    Documents are connected through chains of close fingerprints, which are deduplicated before the search. Null,
    empty and blank texts all have fingerprint 0 and so share a component. Duplicate rows are preserved.
    `component_id` is null only if every `doc_id` in the component is null. Empty input gives no rows, and other
    columns are ignored.
    """
    fingerprints = as_table(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    nodes = as_table(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = with_component_ids(
        nodes,
        as_table(find_close_pairs(nodes.select("node"), max_distance, shard_size)),
    )
    return salted_join(fingerprints, components, "node", "copies").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows that share a `doc_id` count as one document and are deduplicated to a single row. Rows with a null id
    cannot be identified and pass through unchanged.
    """
    keep_flags = (
        near_duplicates(docs, shingle_words, max_distance)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
    )
    joined, struct_col = join_as_struct(
        docs, keep_flags.where("NOT stays OR rows > 1"), doc_id=F.col("doc_id")
    )
    row_col = temp_column_name()
    duplicate_id_rows = (
        joined.where(F.col(struct_col).stays)
        .drop(struct_col)
        .select("doc_id", F.struct("*").alias(row_col))
    )
    deduplicated = first_per_key(
        duplicate_id_rows, ["doc_id"], [F.to_json(row_col)]
    ).select(f"{row_col}.*")
    return joined.where(F.isnull(struct_col)).drop(struct_col).union(deduplicated)


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each pair `(a, b)` within `max_distance` bits exactly once, given one column of distinct fingerprints."""
    fingerprints = fingerprints.toDF("value")
    count = fingerprints.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        max(math.ceil(count / shard_size), min(parallelism, count // _LEAF_QUERIES), 1),
        MAX_SHARDS,
    )
    sample = fingerprints.sample(
        min(1.0, 2 * num_shards * SAMPLE_PER_SHARD / max(count, 1)), seed=0
    )
    sample_table = (
        sample.orderBy(F.xxhash64("value"))
        .limit((num_shards - 1) * SAMPLE_PER_SHARD)
        .toArrow()
    )
    shard_tree = _build_shard_tree(_as_uint64(sample_table["value"]), range(num_shards))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _as_uint64(batch["value"])
            shard_ids, is_replica, groups = zip(
                *_route_to_shards(shard_tree, values, values[:0], max_distance)
            )
            sizes = [len(group) for group in groups]
            columns = [
                np.repeat(shard_ids, sizes),
                np.repeat(is_replica, sizes),
                np.concatenate(groups).view(np.int64),
            ]
            yield pa.record_batch(columns, ["shard", "visiting", "value"])

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find close pairs in one shard. All primaries must come first; replicas are processed in bounded chunks."""
        empty = np.empty(0, np.uint64)
        primaries, replicas = [empty], [empty]
        for batch in batches:
            values = _as_uint64(batch["value"])
            is_replica = batch["visiting"].to_numpy(zero_copy_only=False)
            primaries.append(values[~is_replica])
            replicas.append(values[is_replica])
            if sum(map(len, replicas)) >= _VISITORS_AT_ONCE:
                yield from _find_pairs_in_shard(
                    np.concatenate(primaries),
                    np.concatenate(replicas),
                    max_distance,
                    mutual=False,
                )
                replicas = [empty]
        yield from _find_pairs_in_shard(
            np.concatenate(primaries),
            np.concatenate(replicas),
            max_distance,
            mutual=True,
        )

    routed = fingerprints.mapInArrow(
        assign_shards, "shard bigint, visiting boolean, value bigint"
    )
    by_shard = routed.repartitionById(
        num_shards, F.col("shard").cast("int")
    ).sortWithinPartitions("visiting")
    return by_shard.mapInArrow(search_shard, "a bigint, b bigint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, dtype=np.uint32)
        for start in range(0, len(hashes), _SHINGLES_AT_ONCE)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _Ball:
    """A Hamming ball: all fingerprints within `radius` bits of the vantage point."""

    vantage: np.uint64
    radius: int

    @classmethod
    def holding(cls, fraction: float, values: np.ndarray) -> "_Ball":
        """Fit a ball containing about `fraction` of `values`, never none or all. Requires two or more distinct values.

        The vantage point is the candidate with the highest distance variance, to minimize points near the boundary.
        """
        sample = values[:: max(1, len(values) // 256)]
        candidates = sample[:: max(1, len(sample) // _VANTAGE_CANDIDATES)]
        distances = np.bitwise_count(candidates[:, None] ^ sample)
        best = distances.var(axis=1).argmax()
        cumulative_counts = np.cumsum(np.bincount(distances[best]))[:-1]
        return cls(
            candidates[best],
            int(np.abs(cumulative_counts - fraction * len(sample)).argmin()),
        )

    def divide(
        self,
        primaries: np.ndarray,
        replicas: np.ndarray,
        reach: int,
        mutual: bool = True,
    ) -> list[tuple]:
        """Partition into inner and outer `(primaries, replicas)`. If `mutual`, replicate inner boundary primaries."""
        primary_dist = np.bitwise_count(primaries ^ self.vantage)
        replica_dist = np.bitwise_count(replicas ^ self.vantage)
        inside = primary_dist <= self.radius
        outer_replicas = [
            replicas[replica_dist > self.radius - reach],
            primaries[inside & (primary_dist > self.radius - reach) & mutual],
        ]
        return [
            (primaries[inside], replicas[replica_dist <= self.radius + reach]),
            (primaries[~inside], np.concatenate(outer_replicas)),
        ]


def _build_shard_tree(sample: np.ndarray, shard_ids: range) -> tuple | int:
    """Build the routing tree. A leaf is a shard id; any other node is `(ball, inner subtree, outer subtree)`."""
    if len(shard_ids) == 1 or len(sample) < 2:
        return shard_ids[0]
    ball = _Ball.holding(len(shard_ids) // 2 / len(shard_ids), sample)
    (inside, _), (outside, _) = ball.divide(sample, sample[:0], 0)
    num_inner = min(
        max(round(len(shard_ids) * len(inside) / len(sample)), 1), len(shard_ids) - 1
    )
    return (
        ball,
        _build_shard_tree(inside, shard_ids[:num_inner]),
        _build_shard_tree(outside, shard_ids[num_inner:]),
    )


def _route_to_shards(
    tree: tuple | int, primaries: np.ndarray, replicas: np.ndarray, reach: int
) -> Iterator[tuple]:
    """Yield `(shard_id, is_replica, fingerprints)` for each shard these fingerprints are assigned or replicated to."""
    if isinstance(tree, int):
        yield from [(tree, False, primaries), (tree, True, replicas)]
        return
    ball, *subtrees = tree
    for subtree, side in zip(subtrees, ball.divide(primaries, replicas, reach)):
        if any(map(len, side)):
            yield from _route_to_shards(subtree, *side, reach)


def _find_pairs_in_shard(
    primaries: np.ndarray, replicas: np.ndarray, reach: int, mutual: bool
) -> Iterator[pa.RecordBatch]:
    """Yield replica-primary pairs within `reach` bits, plus primary-primary pairs if `mutual`."""
    stack = [(primaries, replicas)]
    while stack:
        primaries, replicas = stack.pop()
        if len(primaries) > _LEAF_SIZE:
            sides = _Ball.holding(0.5, primaries).divide(
                primaries, replicas, reach, mutual
            )
            stack += [side for side in sides if mutual or len(side[1])]
            continue
        queries = np.concatenate([replicas, primaries]) if mutual else replicas
        for start in range(0, len(queries), _LEAF_QUERIES):
            distances = np.bitwise_count(
                queries[start : start + _LEAF_QUERIES, None] ^ primaries
            )
            query_indices, match_indices = np.nonzero(distances <= reach)
            is_unique_pair = start + query_indices - len(replicas) < match_indices
            if is_unique_pair.any():
                a = queries[start + query_indices[is_unique_pair]]
                b = primaries[match_indices[is_unique_pair]]
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
