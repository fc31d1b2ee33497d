"""Jobs that publish the star schema and run the standard reports on the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threatlake import files
from threatlake.operators.ordered import compute_range_bounds
from threatlake.scratch import resolve_work_dir
from threatlake.store import Store
from threatlake.vocabulary import VULNERABILITIES
from threatlake.warehouse import exploration, star, trends
from threatlake.warehouse.facts import FactTables
from threatlake.warehouse.trends import Trends


def build_star_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register the six star schema relations as SQL views and return their row counts.

    The views reflect later appends, even for an empty store, whose missing tables are created as empty
    directories. If `work_dir` is given, the views read from the working copy there.
    """
    star.register_views(Store.working_copy(spark, data_dir, work_dir or data_dir))
    return star.count_view_rows(spark)


def dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source dimension: all registered sources with warehouse column names."""
    return star.relation(Store(spark, data_dir), "dim_source")


def dim_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag dimension, with `tag_category` for filtering trends by severity, verdict or keyword."""
    return star.relation(Store(spark, data_dir), "dim_tag")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: calendar attributes for each UTC publication or collection date."""
    return star.relation(Store(spark, data_dir), "dim_date")


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation fact table with source key, publication and collection date keys, and `tag_count`."""
    return star.relation(Store(spark, data_dir), "fact_observations")


def fact_observation_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation-tag fact table with each observation's source key and both date keys."""
    return star.relation(Store(spark, data_dir), "fact_observation_tags")


def observations_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of observations with the source name and sorted, comma-separated tags."""
    return star.relation(Store(spark, data_dir), "v_observations_tagged")


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Refresh the materialized fact tables in roughly equal batches and return row counts per collection date.

    If `work_dir` also contains a working copy of the store, the facts are loaded from that copy.
    """
    store = Store.working_copy(spark, data_dir, work_dir)
    facts = FactTables(spark, store.path)
    for max_id in compute_range_bounds(store.observations, "id", num_batches):
        facts.refresh(store, max_id)
    return facts.daily_totals().drop("tag_count_sum")


def trend_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    collected: tuple[date, date] | None = None,
) -> DataFrame:
    """Write the five trends as separate tables and return their union in long format.

    Covers the whole store unless `collected` specifies an inclusive range of UTC collection dates.
    """
    return trends.trend_report(
        Trends.of(Store(spark, data_dir), collected),
        resolve_work_dir(spark, work_dir, "trends"),
    )


def warehouse_trends(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    collected: tuple[date, date] | None = None,
) -> DataFrame:
    """Refresh the materialized fact tables in `work_dir` and run `trend_report` on them, as a daily job would.

    Only rows added since the last run are joined. Each run writes its tables to a new directory under `trends`.
    """
    store = Store.working_copy(spark, data_dir, work_dir)
    facts = FactTables(spark, store.path)
    facts.refresh(store)
    report_dir = resolve_work_dir(
        spark, files.unique_path(f"{store.path}/trends", "report"), "trends"
    )
    return trends.trend_report(Trends.of_tables(store, facts, collected), report_dir)


def volume_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per source and day, ordered by day and source name. Days with no data are omitted."""
    return Trends.of(Store(spark, data_dir)).volume_by_source_day()


def severity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag links per severity and observation publication month."""
    return Trends.of(Store(spark, data_dir)).severity_by_month()


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag links per keyword, most frequent first."""
    return Trends.of(Store(spark, data_dir)).top_keywords()


def source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and tagged observations per source and day to identify unclassified sources."""
    return Trends.of(Store(spark, data_dir)).source_activity()


def verdict_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored lookups per verdict and collection month. Only each domain's first verdict is stored."""
    return Trends.of(Store(spark, data_dir)).verdict_by_month()


def exploratory_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the preview and detail tables for exploratory analysis of the store and return summary metrics."""
    return exploration.exploratory_report(
        Store(spark, data_dir), resolve_work_dir(spark, work_dir, "exploration")
    )


def observations_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to their sources for ad hoc analysis, excluding large text columns."""
    return exploration.get_observations_with_source(Store(spark, data_dir))


def observations_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five stored observations as a preview."""
    return exploration.preview(Store(spark, data_dir))


def observation_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation-tag link with its tag name, for use by analysts."""
    return Store(spark, data_dir).named_links()


def source_tags(
    spark: SparkSession, data_dir: str, source: str = VULNERABILITIES
) -> DataFrame:
    """Return the `(observation_id, tag)` pairs for the given source."""
    return exploration.get_source_tags(Store(spark, data_dir), source)


def other_tag_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic tag links (excluding `cve` and severities) with the observation's title and source."""
    return exploration.other_tag_detail(Store(spark, data_dir))


def other_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `other_tag_detail` rows per tag, most frequent first."""
    return exploration.other_tag_frequency(Store(spark, data_dir))


def reputation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored reputation lookup and tag. Untagged lookups have a null tag."""
    return exploration.reputation_detail(Store(spark, data_dir))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the number of observations and distinct contributing sources."""
    return exploration.summarize_corpus(Store(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per expected source, reporting 0 for sources with no data."""
    return exploration.source_coverage(Store(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vulnerabilities per severity from `low` to `critical`, including levels with a zero count."""
    return exploration.get_severity_distribution(Store(spark, data_dir))


def published_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest vulnerability publication times. An old `latest` indicates a stale feed."""
    return exploration.published_range(Store(spark, data_dir))


def cve_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vulnerabilities by publication time, with missing or unparseable timestamps last."""
    return exploration.build_timeline(Store(spark, data_dir))


def run_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot observation counts by collection timestamp, with one column per built-in source and one for all others."""
    return exploration.run_matrix(Store(spark, data_dir))
