"""Deduplication of wide rows that avoids a full shuffle when duplicates are rare."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators import history
from threatlake.operators.sieve import split_by_bloom_filter
from threatlake.operators.skew import first_per_key
from threatlake.scratch import as_table, checkpoint


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, plus all rows with a null key. The input is materialized once as a scratch table.

    Duplicate keys are found from the key column alone. If they can be broadcast, rows are filtered without a shuffle.
    Otherwise a Bloom filter selects the candidate rows to shuffle, and each task sends at most one per key.
    """
    table = as_table(df.withColumn("_row", F.monotonically_increasing_id()))
    key_stats = table.groupBy(key).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    duplicate_keys = checkpoint(key_stats.where("_rows > 1").drop("_rows"))
    if duplicate_keys.count() <= history.MAX_BROADCAST_KEYS:
        deduplicated = table.join(F.broadcast(duplicate_keys), key, "left").where(
            "_first IS NULL OR _first = _row"
        )
    else:
        candidates, unique_rows = split_by_bloom_filter(
            table, key, duplicate_keys.select(key)
        )
        deduplicated = unique_rows.union(first_per_key(candidates, [key], ["_row"]))
    return deduplicated.select(df.columns)
