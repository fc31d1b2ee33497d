"""Matching a small batch against a large history table, without shuffling the history or scanning most of it."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from threatlake.scratch import checkpoint

MAX_BROADCAST_KEYS = 5_000_000
MAX_LOOKED_UP_KEYS = 8_000
# Parquet options for tables sorted by key. Small pages keep point lookups from reading many unrelated rows.
SMALL_PAGES = {
    "parquet.page.row.count.limit": "512",
    "parquet.block.size": str(16 * 1024 * 1024),
}

_BYTES_PER_LOOKUP = 8 * 1024
# Parquet checks longer IN lists against its statistics only as a range, and longer filters exceed codegen limits.
_KEYS_PER_LIST, _KEYS_PER_SCAN = 10, 500


@dataclass(frozen=True)
class BatchKeys:
    """The key columns of a batch, read once and reused across history lookups."""

    keys: DataFrame

    @property
    def is_by_id(self) -> bool:
        return [dtype for _, dtype in self.keys.dtypes] == ["bigint"]

    def fingerprint(self, key: Sequence[str]) -> Column:
        """Return a 64-bit fingerprint of the key: the value itself for a single bigint ID, otherwise a hash."""
        return F.col(key[0]) if self.is_by_id else F.xxhash64(*key)

    @cached_property
    def wanted(self) -> DataFrame:
        """The leading column and `fingerprint` of each distinct key."""
        key = self.keys.columns
        fingerprints = self.keys.select(
            F.col(key[0]).alias("_leading"), self.fingerprint(key).alias("_wanted")
        )
        return checkpoint(fingerprints.dropna().distinct())

    @cached_property
    def extent(self) -> Row:
        """The number of keys in `wanted`, and the minimum and maximum of their leading column."""
        return self.wanted.agg(
            F.count("*"), F.min("_leading"), F.max("_leading")
        ).first()


def prefilter_history(
    history: DataFrame, batch: DataFrame | BatchKeys, key: Sequence[str]
) -> DataFrame:
    """Prune the history before a join with the batch. All matching rows are kept, possibly with false positives.

    The batch's leading key values are pushed down to Parquet to skip row groups and pages: as point lookups if
    that can skip most of the history, otherwise as a range filter. The scanned rows are then filtered by a
    broadcast semi-join on key fingerprints, unless the batch is a bulk load with too many keys to broadcast,
    where a shuffle is the right plan. A history that Spark would broadcast anyway is returned unchanged.
    """
    if is_broadcastable(history):
        return history
    batch_keys = (
        batch if isinstance(batch, BatchKeys) else BatchKeys(batch.select(*key))
    )
    leading_col = key[0]
    fingerprint = batch_keys.fingerprint(key)
    lookup_keys, (num_keys, min_value, max_value) = batch_keys.wanted, batch_keys.extent
    if num_keys <= min(
        MAX_LOOKED_UP_KEYS, _estimated_bytes(history) // _BYTES_PER_LOOKUP
    ):
        history = lookup_by_values(
            history,
            leading_col,
            (value for (value,) in lookup_keys.select("_leading").collect()),
        )
    else:
        history = history.where(F.col(leading_col).between(min_value, max_value))
    if num_keys > MAX_BROADCAST_KEYS:
        return history
    return history.join(
        F.broadcast(lookup_keys.select("_wanted")),
        fingerprint == F.col("_wanted"),
        "left_semi",
    )


def filter_matching(
    history: DataFrame, column: str, values: DataFrame | BatchKeys
) -> DataFrame:
    """Return exactly the history rows whose `column` is in the single-column table `values`.

    The final semi-join is skipped if the prefilter matched on IDs, since that has no false positives.
    """
    batch_keys = (
        values if isinstance(values, BatchKeys) else BatchKeys(values.toDF(column))
    )
    candidates = prefilter_history(history, batch_keys, [column])
    if (
        candidates is not history
        and batch_keys.is_by_id
        and batch_keys.extent[0] <= MAX_BROADCAST_KEYS
    ):
        return candidates.select(column, *candidates.drop(column).columns)
    return candidates.join(batch_keys.keys.toDF(column), column, "left_semi")


def lookup_by_values(
    table: DataFrame, column: str, values: Iterable[int | str]
) -> DataFrame:
    """Return the rows matching `values`, using predicates that Parquet checks against row group and page statistics."""
    chunks = batched(sorted(set(values)), _KEYS_PER_SCAN)
    scans = [
        table.where(F.col(column).isin(*chunk) & _chunked_isin(F.col(column), chunk))
        for chunk in chunks
    ]
    return reduce(DataFrame.union, scans) if scans else table.where("false")


def is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= max(threshold, 0)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which comes from its existing file listing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _chunked_isin(column: Column, values: Sequence) -> Column:
    if len(values) <= _KEYS_PER_LIST:
        return column.isin(*values)
    mid = len(values) // 2
    return _chunked_isin(column, values[:mid]) | _chunked_isin(column, values[mid:])
