"""Skew-resistant deduplication and joins that avoid sending all rows of a hot key to one task."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.scratch import checkpoint

ROWS_PER_SALT = 20_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 4096


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, with all its columns.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each input partition
    sends at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to potentially skewed rows.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Without
    the hint, the join would reuse the aggregate's existing partitioning.
    """
    return aggregated.hint("rebalance")


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no such map-side step and sends every duplicate of a hot key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def salted_join(df: DataFrame, summary: DataFrame, key: str, size: str) -> DataFrame:
    """Inner-join `df` to its own per-key aggregate, as a skew-resistant alternative to a window over the key.

    `summary` has one row per key, and its `size` column holds the key's row count. The rows of a hot key
    are salted by their hash, and its summary row is replicated for each salt.
    """
    summary = checkpoint(summary)
    return make_skew_joiner(df, key, summary.select(key, size))(summary)


def make_skew_joiner(
    df: DataFrame, key: str, key_counts: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins `df` to any table with one row per key, salting hot keys if there are any.

    Hot keys are detected once, so the function is cheap to reuse in a loop. Pass `key_counts` as `(key, row count)`
    if the counts are already available.
    """
    num_salts = _salt_count(
        df.groupBy(key).count() if key_counts is None else key_counts
    )
    if num_salts is None:
        return lambda other: df.join(other, key)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return lambda other: salted.join(
        other.withColumn("_salt", all_salts), [key, "_salt"]
    ).drop("_salt")


def _salt_count(key_counts: DataFrame) -> Column | None:
    """Return an expression for the number of salts for a row's key, or None if no key is hot.

    Keys outside the `MAX_HOT_KEYS` largest hold a tiny share of the rows, so they get a single salt.
    """
    key, count_col = key_counts.columns
    keys_by_salt_count = defaultdict(list)
    for value, count in (
        key_counts.where(F.col(count_col) > ROWS_PER_SALT)
        .orderBy(F.desc(count_col))
        .take(MAX_HOT_KEYS)
    ):
        keys_by_salt_count[
            min(2 ** (count // ROWS_PER_SALT).bit_length(), MAX_SALTS)
        ].append(value)
    cases = [
        F.when(F.col(key).isin(values), num_salts)
        for num_salts, values in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None
