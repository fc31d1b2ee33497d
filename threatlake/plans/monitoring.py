"""Jobs that monitor collection health and threat keyword trends."""

from pyspark.sql import DataFrame, SparkSession

from threatlake.analytics import activity, keywords, sketches
from threatlake.scratch import resolve_work_dir
from threatlake.sources import payloads
from threatlake.sources.tables import read_table
from threatlake.store import Store


def reconstruct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer past runs by sessionizing stored observations: a gap of over 30 minutes starts a new run."""
    return activity.reconstruct_runs(Store(spark, data_dir))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's outages (consecutive failed runs) and the run in which it recovered from each."""
    return activity.find_outages(
        payloads.check_response_health(read_table(spark, data_dir, "payloads"))
    )


def stale_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's last active day and longest gap, flagged `stale` after over a week without new data."""
    return activity.find_stale_sources(Store(spark, data_dir))


def rolling_source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily time series per source, with rolling 7-day volume and tagged rate."""
    return activity.rolling_activity(Store(spark, data_dir))


def cross_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs stored under more than one source, with the source that collected each first."""
    return activity.cross_source_overlap(Store(spark, data_dir))


def approx_distinct_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily sketches per source under `work_dir`, then merge them into monthly and total distinct item counts."""
    sketch_dir = resolve_work_dir(spark, work_dir, "daily-sketches")
    sketches.append_daily_sketches(
        read_table(spark, data_dir, "incoming_records"), sketch_dir
    )
    return sketches.distinct_items(spark, sketch_dir)


def approx_collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's `p50`, `p90` and `p99` lag between publication and collection, in seconds."""
    return sketches.collection_lag_percentiles(Store(spark, data_dir))


def frequent_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among incoming records: items that account for at least 0.1% of all rows."""
    return sketches.frequent_items(read_table(spark, data_dir, "incoming_records"))


def keyword_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keyword tags per month, including ties, with each tag's count for the previous month."""
    return keywords.top_keywords_by_month(Store(spark, data_dir))


def keyword_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (keyword, day) pairs with at least three mentions and over three times the prior 28-day mean."""
    return keywords.detect_spikes(Store(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tags that co-occur on observations, with their count and `lift`."""
    return keywords.cooccurrence(Store(spark, data_dir))


def keyword_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill tags on stored observations after the keyword list changes. Returns added links; none are removed."""
    return keywords.backfill_keyword_tags(Store.working_copy(spark, data_dir, work_dir))


def listed_name_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags each observation would get if all analyst-curated `entity_names` were used as keywords."""
    return keywords.listed_name_tags(
        Store(spark, data_dir), read_table(spark, data_dir, "entity_names")
    )
