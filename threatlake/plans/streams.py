"""Jobs that replay the tables in a data directory through the streaming jobs as micro-batches.

To consume a live landing directory instead, start a `threatlake.streaming` job on `read_landing_stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from threatlake.scratch import resolve_work_dir
from threatlake.sources.collector import filter_successful_responses
from threatlake.sources.tables import read_table
from threatlake.sources.watchlist import read_watchlist
from threatlake.store import Store
from threatlake.streaming.alerts import CertificateAlertJob, VerdictAlertJob
from threatlake.streaming.ingest import PayloadIngestJob, RecordIngestJob, Upkeep
from threatlake.streaming.landing import replay
from threatlake.streaming.monitor import RunMonitorJob
from threatlake.streaming.records import (
    KeywordWindowJob,
    ItemDeduplicationJob,
    SourceVolumeJob,
)
from threatlake.vocabulary import REPUTATION
from threatlake.warehouse.facts import FactTables


def incremental_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream `payloads` into a working copy of the store in batches of complete runs. Return the inserted rows."""
    job = PayloadIngestJob(
        Store.working_copy(spark, data_dir, work_dir), read_watchlist(spark, data_dir)
    )
    return replay(job, (read_table(spark, data_dir, "payloads"), "run_id"))


def incremental_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream `incoming_records` into a working copy of the store in arrival order. Return the inserted rows."""
    job = RecordIngestJob(Store.working_copy(spark, data_dir, work_dir))
    return replay(job, (read_table(spark, data_dir, "incoming_records"), "record_id"))


def incremental_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream `incoming_records` into the store and its materialized fact tables. Return the daily fact totals."""
    store = Store.working_copy(spark, data_dir, work_dir)
    facts = FactTables(spark, store.path)
    facts.refresh(store)
    replay(
        RecordIngestJob(store, Upkeep(facts)),
        (read_table(spark, data_dir, "incoming_records"), "record_id"),
    )
    return facts.daily_totals()


def stream_dedupe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the record stream, emitting each content hash only on its first occurrence."""
    job = ItemDeduplicationJob(spark, resolve_work_dir(spark, work_dir, "new-items"))
    records = _replay_source(
        spark,
        data_dir,
        "incoming_records",
        "record_id",
        "source_name",
        "external_id",
        "title",
        "url",
    )
    return replay(job, records)


def stream_source_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute running counts of total and tagged records per source in six-hour tumbling windows (UTC)."""
    job = SourceVolumeJob(spark, resolve_work_dir(spark, work_dir, "source-volume"))
    records = _replay_source(
        spark,
        data_dir,
        "incoming_records",
        "record_id",
        "source_name",
        "collected_at",
        "tags",
    )
    return replay(job, records)


def stream_keyword_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute running counts of keyword matches in 24-hour windows that slide every six hours."""
    job = KeywordWindowJob(spark, resolve_work_dir(spark, work_dir, "keyword-windows"))
    return replay(
        job,
        _replay_source(
            spark,
            data_dir,
            "incoming_records",
            "record_id",
            "collected_at",
            "title",
            "summary",
        ),
    )


def stream_verdict_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert per verdict change with the domain, the previous and new verdicts, and the triggering lookup."""
    job = VerdictAlertJob(spark, resolve_work_dir(spark, work_dir, "verdict-alerts"))
    return replay(
        job,
        (
            filter_successful_responses(
                read_table(spark, data_dir, "payloads"), REPUTATION
            ),
            "payload_id",
        ),
    )


def stream_certificate_watch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit hosts first seen on certificates for watchlist domains, excluding those already in the store."""
    job_dir = resolve_work_dir(spark, work_dir, "certificate-watch")
    job = CertificateAlertJob(
        Store(spark, data_dir), read_watchlist(spark, data_dir), job_dir
    )
    return replay(
        job, _replay_source(spark, data_dir, "cert_entries", "cert_id", "name_value")
    )


def stream_run_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each collector run as `on_time`, `slow` (a response after ten minutes) or `silent` (no response)."""
    job = RunMonitorJob(spark, resolve_work_dir(spark, work_dir, "run-monitor"))
    run_starts = _replay_source(
        spark, data_dir, "collector_runs", "run_id", "source_name", "started_at"
    )
    payloads = _replay_source(
        spark, data_dir, "payloads", "payload_id", "run_id", "source_name", "fetched_at"
    )
    return replay(job, run_starts, payloads)


def _replay_source(
    spark: SparkSession, data_dir: str, table: str, order_col: str, *columns: str
) -> tuple[DataFrame, str]:
    """Return a `(DataFrame, order_col)` input for `replay`, selecting only the columns the job needs."""
    return read_table(spark, data_dir, table).select(order_col, *columns), order_col
