"""Ingest complete collection runs, all or nothing per source.

A lazy plan cannot catch one source's exception and continue with the next, so failures are represented as data:
each (run, source) pair is validated first, and only the successful pairs contribute records.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.ingest.dedupe import RECORD_ORDER, with_content_hash, unseen
from threatlake.scratch import as_table, checkpoint
from threatlake.sources import payloads as responses
from threatlake.sources.collector import Collector
from threatlake.sources.tables import read_or_empty, table_path
from threatlake.store import Store
from threatlake.store.derived import append_missing
from threatlake.store.lease import sole_writer
from threatlake.store.writer import appending

RUN_KEY = ["run_id", "source_name"]
RUN_STATS_SCHEMA = "run_id bigint, source string, fetched bigint, new bigint, duplicates bigint, failed boolean, error string"


@dataclass(frozen=True)
class IngestBatch:
    """Collector output for one or more runs.

    `runs` has the columns of `collector_runs` plus `fetched` and `error`. `records` holds the records of the
    runs without an error, and `order` lists the columns that define their arrival order.
    """

    runs: DataFrame
    records: DataFrame
    order: Sequence[str]


def build_batch_from_payloads(
    payloads: DataFrame,
    watchlist: DataFrame,
    run_starts: DataFrame | None = None,
    collectors: Sequence[Collector] = responses.BUILT_IN_COLLECTORS,
) -> IngestBatch:
    """Build a batch from landed responses, parsing each only once.

    Any failed response fails its source's run, and the earliest failure's outcome becomes the error. `run_starts` holds
    the `collector_runs` rows to report on; by default, they are inferred from the responses.
    """
    parsed = responses.parse(payloads, collectors, watchlist)
    parsed = as_table(
        parsed.withColumn("fetched", F.array_size(F.array_compact("items")))
    )
    run_results = (
        parsed.select(*RUN_KEY, "payload_id", "fetched_at", "outcome", "fetched")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("fetched").alias("fetched"),
            F.expr(
                f"min_by(outcome, payload_id) FILTER (WHERE {responses.FAILURE_CONDITION})"
            ).alias("error"),
            F.min("fetched_at").alias("started_at"),
        )
    )
    if run_starts is None:
        runs = run_results.withColumns(
            {
                "source_type": _lookup_by_collector(
                    {collector.name: collector.type for collector in collectors}
                ),
                "source_url": _lookup_by_collector(
                    {collector.name: collector.url for collector in collectors}
                ),
            }
        )
    else:
        matching_starts = run_starts.where(
            F.col("source_name").isin([collector.name for collector in collectors])
        )
        runs = matching_starts.join(run_results.drop("started_at"), RUN_KEY, "left")
    runs = _finalize_runs(runs)
    return IngestBatch(
        runs,
        responses.records(_filter_to_successful_runs(parsed, runs)),
        ("run_id", "payload_id", "item_pos"),
    )


def build_batch_from_records(records: DataFrame, run_starts: DataFrame) -> IngestBatch:
    """Validate plug-in records and build a batch from them.

    A record without a title fails its source's run. Records with no matching row in `run_starts` are ignored.
    """
    run_results = (
        records.selectExpr(*RUN_KEY, "record_id", "title IS NULL AS untitled")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("fetched"),
            F.expr("min(record_id) FILTER (WHERE untitled)").alias("untitled"),
        )
        .selectExpr(
            *RUN_KEY, "fetched", "concat('record ', untitled, ' has no title') AS error"
        )
    )
    runs = _finalize_runs(run_starts.join(run_results, RUN_KEY, "left"))
    return IngestBatch(runs, _filter_to_successful_runs(records, runs), RECORD_ORDER)


def ingest(store: Store, batch: IngestBatch) -> DataFrame:
    """Register the sources, store the new items and return the counts per run and source.

    The counts are also appended to the store's `run_stats` table. Re-ingesting a run keeps its original counts there.
    """
    records = with_content_hash(batch.records)
    with (
        sole_writer(store) as locked_store,
        appending(
            locked_store, records, batch.order, batch.runs, all_declared=True
        ) as added,
    ):
        stats = checkpoint(_compute_run_stats(batch.runs, added))
        append_missing(
            stats,
            table_path(store.path, "run_stats"),
            ["run_id", "source"],
            locked_store.lease,
        )
    return stats


def dry_run(store: Store, batch: IngestBatch) -> DataFrame:
    """Return the counts that `ingest` would return, without modifying the store."""
    return _compute_run_stats(batch.runs, unseen(store, batch.records, batch.order))


def read_run_stats(store: Store) -> DataFrame:
    """Read the store's `run_stats` table."""
    return read_or_empty(
        store.spark, RUN_STATS_SCHEMA, table_path(store.path, "run_stats")
    )


def aggregate_run_totals(run_stats: DataFrame) -> DataFrame:
    """Count the new records, failed sources and started sources of each run."""
    return run_stats.groupBy("run_id").agg(
        F.sum("new").alias("new_records"),
        F.count("error").alias("failed_sources"),
        F.count("*").alias("total_sources"),
    )


def _lookup_by_collector(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])[
        F.col("source_name")
    ]


def _finalize_runs(runs: DataFrame) -> DataFrame:
    return as_table(
        runs.withColumn("fetched", F.expr("if(error IS NULL, coalesce(fetched, 0), 0)"))
    )


def _filter_to_successful_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    return df.join(runs.where("fetched > 0"), RUN_KEY, "left_semi")


def _compute_run_stats(runs: DataFrame, added: DataFrame) -> DataFrame:
    return runs.join(added.groupBy(*RUN_KEY).count(), RUN_KEY, "left").selectExpr(
        "run_id",
        "source_name AS source",
        "fetched",
        "coalesce(count, 0) AS new",
        "fetched - coalesce(count, 0) AS duplicates",
        "error IS NOT NULL AS failed",
        "error",
    )
