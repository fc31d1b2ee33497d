"""Aggregate the counts of large numbers of 64-bit hashes across shards, shuffling about six bytes per hash.

One row per hash would cost several times as much. Instead, each shard sorts its hashes and emits one delta-encoded
row per hash range. The high bytes of the deltas are mostly zero, so Spark's shuffle compression removes them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threatlake.llm.batches import from_flat_bytes, to_flat_bytes
from threatlake.session import get_shuffle_partitions

HASHES_PER_RANGE = 3_000_000

_ARRAY_DTYPES = {
    "low": np.uint32,
    "middle": np.uint16,
    "high": np.uint16,
    "counts": np.uint32,
}
PACKED_SCHEMA = ", ".join(
    ["range int, shard bigint", *(f"{name} binary" for name in _ARRAY_DTYPES)]
)


@dataclass(frozen=True)
class HashRanges:
    """Equal-width ranges of the hash space. Each shard emits a hash only once, so hot keys do not cause skew."""

    count: int

    @classmethod
    def sized_for(cls, max_hashes: int) -> "HashRanges":
        return cls(max(math.ceil(max_hashes / HASHES_PER_RANGE), 1))

    def pack(
        self, shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Encode the hashes and their counts as `PACKED_SCHEMA` rows, one per non-empty range."""
        order = np.argsort(hashes)
        hashes = hashes[order]
        range_ids = ((hashes >> 32) * self.count >> 32).astype(np.int32)
        range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        deltas = np.diff(hashes, prepend=hashes[:1])
        deltas[range_starts] = hashes[range_starts]
        columns = {
            "range": range_ids[range_starts],
            "shard": np.full(len(range_starts), shard),
        }
        offsets = np.append(range_starts, len(order))
        for (name, dtype), values in zip(
            _ARRAY_DTYPES.items(), (deltas, deltas >> 32, deltas >> 48, counts[order])
        ):
            columns[name] = from_flat_bytes(
                values.astype(dtype), offsets * dtype().nbytes, pa.large_binary()
            ).cast(pa.binary())
        return pa.record_batch(columns)


def frequent_hashes(packed_df: DataFrame, min_count: int) -> DataFrame:
    """Return `(hash, count, shard)` for each hash with a total count of at least `min_count`.

    `shard` is any one of the shards that contain the hash.
    """

    def aggregate_range(table: pa.Table) -> pa.Table:
        low, middle, high, counts = (
            to_flat_bytes(table[name].combine_chunks())[0].view(dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        )
        offsets = to_flat_bytes(table["high"].combine_chunks())[1] // high.itemsize
        hashes = np.cumsum(
            high.astype(np.uint64) << 48 | middle.astype(np.uint64) << 32 | low
        )
        hashes -= np.repeat(
            np.append(np.uint64(0), hashes[offsets[1:-1] - 1]), np.diff(offsets)
        )

        order = np.argsort(hashes)
        hashes = hashes[order].view(np.int64)
        group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
        frequent_indices = group_starts[totals >= min_count]
        shards = table["shard"].take(
            np.searchsorted(offsets, order[frequent_indices], "right") - 1
        )
        return pa.table(
            {
                "hash": hashes[frequent_indices],
                "count": totals[totals >= min_count],
                "shard": shards,
            }
        )

    repartitioned_df = packed_df.repartitionById(
        get_shuffle_partitions(packed_df.sparkSession), "range"
    )
    return repartitioned_df.groupBy("range").applyInArrow(
        aggregate_range, "hash bigint, count bigint, shard bigint"
    )
