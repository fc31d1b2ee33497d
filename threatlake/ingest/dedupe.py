"""Deduplicate records by content hash. The first record of an item is kept as is, and later edits are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.identity import content_hash
from threatlake.functions.tagging import distinct_tags
from threatlake.functions.text import null_to_empty
from threatlake.operators.history import prefilter_history
from threatlake.operators.skew import first_per_key, salted_join
from threatlake.scratch import checkpoint
from threatlake.store import Store

RECORD_ORDER = ("record_id",)


def with_content_hash(records: DataFrame) -> DataFrame:
    """Add `content_hash`, dropping records with a null title because they cannot be identified or stored."""
    # A non-nullable hash avoids the null check in joins, which would make Spark compute the hash twice.
    return records.where("title IS NOT NULL").withColumn(
        "content_hash", null_to_empty(content_hash())
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return `(record_id, run_id, source_name, reason)` for the records that `with_content_hash` drops."""
    untitled = records.where("title IS NULL")
    return untitled.selectExpr(
        "record_id", "run_id", "source_name", "'no title' AS reason"
    ).distinct()


def unseen(
    store: Store, records: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Return the first record of each item that is not yet in the store."""
    return store.unseen(with_content_hash(records), order_by)


def tag_links(records: DataFrame) -> DataFrame:
    """Return `(content_hash, tag)` for each distinct tag of each record. The input must have `content_hash`."""
    return records.select("content_hash", F.explode(distinct_tags("tags")).alias("tag"))


def first_seen(records: DataFrame) -> DataFrame:
    """Return the first record of each item, with the item's distinct record count as `deliveries`.

    The count uses only ids, so the text of duplicates is never shuffled.
    """
    records = with_content_hash(records)
    delivery_counts = records.groupBy("content_hash").agg(
        F.count_distinct("record_id").alias("deliveries")
    )
    return first_per_key(records, ["content_hash"], RECORD_ORDER).join(
        delivery_counts, "content_hash"
    )


def classify_records(store: Store, records: DataFrame) -> DataFrame:
    """Return each record's content hash, its item's stored observation id and first record id, and whether it is new.

    A withdrawn item keeps its original id. On the store side, only the keys of these items are shuffled.
    """
    record_hashes = checkpoint(
        with_content_hash(records).select("record_id", "content_hash").distinct()
    )
    stored_keys = prefilter_history(
        store.keys().select("content_hash", "id"), record_hashes, ["content_hash"]
    )
    stored_ids = stored_keys.groupBy("content_hash").agg(F.min("id").alias("stored_id"))
    items = (
        record_hashes.groupBy("content_hash")
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count("*").alias("deliveries"),
        )
        .join(stored_ids, "content_hash", "left")
    )
    return salted_join(
        record_hashes, items, "content_hash", size="deliveries"
    ).selectExpr(
        "record_id",
        "content_hash",
        "stored_id",
        "first_record_id",
        "stored_id IS NULL AND record_id = first_record_id AS was_new",
    )
