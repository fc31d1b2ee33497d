"""Merge records into the store, accepting or rejecting each individually, and read back the inserted rows."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.tagging import format_tags
from threatlake.ingest.dedupe import RECORD_ORDER, with_content_hash, rejected
from threatlake.session import run_concurrently
from threatlake.sources import rss
from threatlake.sources.custom import TableSource, build_collector_run
from threatlake.sources.feed_files import FILE_ORDER, FeedFiles
from threatlake.sources.tables import table_path
from threatlake.store import Store
from threatlake.store.derived import append_missing
from threatlake.store.layout import DATES, DAY
from threatlake.store.lease import sole_writer
from threatlake.store.writer import appending
from threatlake.vocabulary import KEYWORDS, NEWS_FEED


class MergeResult(NamedTuple):
    """The lowest inserted id (None if nothing was inserted) and the first and last day partition, if any."""

    first_id: int | None
    days: Sequence[str]


def add_records(
    store: Store,
    records: DataFrame,
    run_starts: DataFrame | None = None,
    order_by: Sequence[str] = RECORD_ORDER,
) -> MergeResult:
    """Insert the first record of each item that is not yet in the store.

    Records without a title are skipped and logged in the store's `rejected_records` table. A writer that is denied
    the lease or fenced off does not write to that table either.
    """

    def append_items(locked_store: Store) -> MergeResult:
        with appending(
            locked_store, with_content_hash(records), order_by, run_starts
        ) as added:
            day = F.expr(DATES[DAY]).cast("string")
            return MergeResult(
                *added.agg(
                    F.min("id"), F.array_compact(F.array(F.min(day), F.max(day)))
                ).first()
            )

    with sole_writer(store) as locked_store:
        path = table_path(store.path, "rejected_records")
        key_columns = ["record_id", "source_name"]
        append_rejected = partial(
            append_missing, rejected(records), path, key_columns, locked_store.lease
        )
        return run_concurrently(
            store.spark, partial(append_items, locked_store), append_rejected
        )[0]


def merge_records(
    store: Store,
    records: DataFrame,
    run_starts: DataFrame | None = None,
    order_by: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Run `add_records` and return the new observations, read back from their day partitions."""
    return read_observations_from_id(
        store, *add_records(store, records, run_starts, order_by)
    )


def merge_table(store: Store, source: TableSource, table: DataFrame) -> DataFrame:
    """Register a user-provided table as a source and merge its rows as regular records."""
    return merge_records(store, source.records(table), source.start(store.spark))


def merge_feed_files(
    store: Store,
    folder: str,
    name: str = NEWS_FEED,
    url: str = rss.COLLECTOR.url,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Merge a folder of RSS files as a single feed. Malformed files are logged in the `broken_feed_files` table."""
    feeds = FeedFiles.read(store.spark, folder)
    records = feeds.records(name, keywords)
    run_start = build_collector_run(store.spark, name, "rss", url)
    with sole_writer(store) as locked_store:
        append_missing(
            feeds.broken(),
            table_path(store.path, "broken_feed_files"),
            ["file"],
            locked_store.lease,
        )
        return merge_records(locked_store, records, run_start, FILE_ORDER)


def read_observations_from_id(
    store: Store, first_id: int | None, days: Sequence[str] = ()
) -> DataFrame:
    """Read observations with `id >= first_id` (none if it is None), with source name and sorted tags as a string.

    The filter is pushed down to the Parquet statistics of observations and links, so earlier loads are skipped. If
    `days` gives the first and last day, partitions outside that range are pruned without listing their files.
    """
    tags = (
        store.named_links()
        .groupBy(F.col("observation_id").alias("id"))
        .agg(format_tags(F.sort_array(F.collect_list("tag"))).alias("tags"))
    )
    added = (
        store.sourced_observations(days)
        .join(tags, "id", "left")
        .where(F.col("id") >= F.lit(first_id))
    )
    columns = (
        "external_id",
        "title",
        "url",
        "summary",
        "published_at",
        "collected_at",
        "raw_json",
    )
    return added.selectExpr("content_hash", "source AS source_name", *columns, "tags")


def observations_with_source_and_tags(store: Store) -> DataFrame:
    """Return all observations with `source_name` (null if the source is missing) and distinct, sorted `tags` text."""
    formatted_tags = format_tags(F.sort_array(F.collect_set("tag"))).alias("tags")
    tags = (
        store.named_links()
        .groupBy(F.col("observation_id").alias("id"))
        .agg(formatted_tags)
    )
    observations = store.observations
    sources = store.sources.selectExpr("id AS source_id", "name AS source_name")
    joined = observations.join(sources, "source_id", "left").join(tags, "id", "left")
    return joined.select(
        "id",
        "source_id",
        "source_name",
        *observations.drop("id", "source_id").columns,
        "tags"
    )
