"""Jobs that deduplicate records and ingest them into a working copy of the store.

Pass the data directory as `work_dir` to ingest into the store in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.analytics.keywords import backfill_keyword_tags
from threatlake.functions.tagging import distinct_tags, format_tags
from threatlake.ingest import dedupe, merge, quality, revisions, runs
from threatlake.operators.skew import first_per_key
from threatlake.scratch import as_table, resolve_work_dir
from threatlake.session import run_concurrently
from threatlake.sources.custom import TableSource
from threatlake.sources.tables import read_table
from threatlake.sources.watchlist import read_watchlist
from threatlake.store import Store, writer
from threatlake.store.audit import audit_constraints
from threatlake.store.lease import sole_writer
from threatlake.store.repair import repair_store
from threatlake.vocabulary import BUILT_IN_SOURCES
from threatlake.warehouse import reconciliation, star
from threatlake.warehouse.facts import FactTables

DOCUMENTS_SOURCE = TableSource(
    name="documents",
    type="table",
    url="table:documents",
    fields={"title": "text", "tags": "array(lang)"},
    order_by="doc_id",
)


def collect_all_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the `payloads` of the five built-in sources. Returns fetched, new and duplicate counts, or the error."""
    store = Store.working_copy(spark, data_dir, work_dir)
    return runs.ingest(store, _built_in_delivery(spark, data_dir)).drop("failed")


def plugin_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest `incoming_records` from started plugins. Any record with a null title fails its source's whole run."""
    return runs.ingest(
        Store.working_copy(spark, data_dir, work_dir), _plugin_delivery(spark, data_dir)
    )


def isolated_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest all landed data from built-in and plugin collectors into one store."""
    store = Store.working_copy(spark, data_dir, work_dir)
    built_in_stats_df, plugin_stats_df = (
        runs.ingest(store, batch) for batch in _all_deliveries(spark, data_dir)
    )
    return built_in_stats_df.union(plugin_stats_df)


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse in `work_dir`: register views, ingest, load facts, backfill tags, refresh and reconcile.

    The existing store in `data_dir` is not used. Returns counts per source and day from both the fact tables and
    the registered views. Mismatched rows are logged and written to the `fact_differences` table.
    """
    store = Store(spark, resolve_work_dir(spark, work_dir, "installation"))
    facts = FactTables(spark, store.path)
    star.register_views(store)
    for batch in _all_deliveries(spark, data_dir):
        runs.ingest(store, batch)
    facts.refresh(store)
    link_counts_before = reconciliation.link_counts(facts)
    backfill_keyword_tags(store)
    facts.refresh(store)
    daily_totals = reconciliation.compute_daily_totals(facts)
    reconciliation.report_differences(facts, totals=daily_totals)
    return as_table(
        reconciliation.compare_daily_counts(facts, link_counts_before, daily_totals)
    )


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `isolated_ingest`. Returns what each run and source would add to the store, or its error."""
    store = Store(spark, data_dir)
    built_in_stats_df, plugin_stats_df = (
        runs.dry_run(store, batch) for batch in _all_deliveries(spark, data_dir)
    )
    return built_in_stats_df.union(plugin_stats_df)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run for a status page: new records, failed sources and started sources."""
    return runs.aggregate_run_totals(run_stats(spark, data_dir))


def observation_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each new item in `incoming_records` regardless of its run, and return the inserted rows from the store."""
    store = Store.working_copy(spark, data_dir, work_dir)
    return merge.merge_records(store, read_table(spark, data_dir, "incoming_records"))


def custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that the `documents` table would add to the store as a custom source."""
    records_df = DOCUMENTS_SOURCE.records(read_table(spark, data_dir, "documents"))
    return dedupe.unseen(Store(spark, data_dir), records_df).select(
        "content_hash",
        F.col("record_id").alias("doc_id"),
        "source_name",
        "title",
        "url",
        "external_id",
        format_tags(distinct_tags("tags")).alias("tags"),
    )


def source_register(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register every source in `collector_runs`. Returns the source registry with an `is_new` flag."""
    store = Store.working_copy(spark, data_dir, work_dir)
    with sole_writer(store) as locked_store:
        existing_sources_df = store.sources
        writer.register_sources(
            locked_store, read_table(spark, data_dir, "collector_runs")
        )
    return _with_is_new(store.sources, existing_sources_df)


def tag_dictionary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign an id to every tag on items not yet stored. Returns the tag dictionary with an `is_new` flag."""
    store = Store.working_copy(spark, data_dir, work_dir)
    with sole_writer(store) as locked_store:
        existing_tags_df = store.tags
        writer.add_tags(
            locked_store, dedupe.tag_links(_unseen_records(store, data_dir))
        )
    return _with_is_new(store.tags, existing_tags_df)


def tag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `(content_hash, tag)` pairs that ingesting the new records would create."""
    return dedupe.tag_links(_unseen_records(Store(spark, data_dir), data_dir))


def unseen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each item not yet in the store, for review before ingestion."""
    unseen_df = _unseen_records(Store(spark, data_dir), data_dir)
    return unseen_df.select(
        "content_hash",
        "record_id",
        "run_id",
        "source_name",
        "external_id",
        "title",
        "url",
    )


def first_seen_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate within `incoming_records`, returning each item's earliest record and its delivery count."""
    deduped_df = dedupe.first_seen(read_table(spark, data_dir, "incoming_records"))
    return deduped_df.select(
        "content_hash",
        "record_id",
        "source_name",
        "title",
        "summary",
        "collected_at",
        "deliveries",
    )


def dedupe_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming record's content hash, any stored or earlier record it duplicates, and `was_new`."""
    return dedupe.classify_records(
        Store(spark, data_dir), read_table(spark, data_dir, "incoming_records")
    )


def record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each item in `incoming_records`, with the fields changed in each version."""
    return revisions.build_revision_history(
        read_table(spark, data_dir, "incoming_records")
    )


def record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per plugin source to find collectors sending duplicate or incomplete records."""
    return quality.record_quality(
        read_table(spark, data_dir, "incoming_records"), Store(spark, data_dir).sources
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, unique and foreign key violations in the store, one row per rule, to catch manual edits."""
    return audit_constraints(Store(spark, data_dir))


def store_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a copy of the store without duplicates and orphans to a new `work_dir`. Returns the rejected rows."""
    return repair_store(
        Store(spark, data_dir), resolve_work_dir(spark, work_dir, "repaired-store")
    )


def _built_in_delivery(spark: SparkSession, data_dir: str) -> runs.IngestBatch:
    payloads_df, collector_runs_df = (
        read_table(spark, data_dir, name) for name in ("payloads", "collector_runs")
    )
    return runs.build_batch_from_payloads(
        payloads_df, read_watchlist(spark, data_dir), collector_runs_df
    )


def _plugin_delivery(spark: SparkSession, data_dir: str) -> runs.IngestBatch:
    plugin_runs_df = read_table(spark, data_dir, "collector_runs").where(
        ~F.col("source_name").isin(*BUILT_IN_SOURCES)
    )
    return runs.build_batch_from_records(
        read_table(spark, data_dir, "incoming_records"), plugin_runs_df
    )


def _all_deliveries(spark: SparkSession, data_dir: str) -> list[runs.IngestBatch]:
    return run_concurrently(
        spark,
        lambda: _built_in_delivery(spark, data_dir),
        lambda: _plugin_delivery(spark, data_dir),
    )


def _unseen_records(store: Store, data_dir: str) -> DataFrame:
    return dedupe.unseen(store, read_table(store.spark, data_dir, "incoming_records"))


def _with_is_new(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    deduped_df = first_per_key(after_df, ["name"], ["id"])
    joined_df = deduped_df.join(
        before_df.selectExpr("id", "id AS stored_id"), "id", "left"
    )
    return joined_df.drop("id").withColumn("is_new", F.col("stored_id").isNull())
