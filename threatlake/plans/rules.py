"""Diagnostic jobs that each apply one ingestion rule to the full dataset, for validating or changing that rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions import identity, tagging
from threatlake.functions.expressions import with_pushdown_barrier
from threatlake.functions.text import report_text
from threatlake.functions.times import instant, utc_day
from threatlake.plans.ingestion import DOCUMENTS_SOURCE
from threatlake.sources import certificates, cve, listing, payloads, reputation, rss
from threatlake.sources.collector import filter_successful_responses
from threatlake.sources.html_links import extract_entry_links
from threatlake.sources.tables import read_table, spread
from threatlake.store import Store
from threatlake.vocabulary import LISTINGS, VULNERABILITIES


def lookup_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by source, HTTP status and ingestion action (read, skip or fail) without reading bodies."""
    return payloads.summarize_statuses(read_table(spark, data_dir, "payloads"))


def record_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the `documents` table to the record schema to preview a custom source's column mapping."""
    records = DOCUMENTS_SOURCE.records(read_table(spark, data_dir, "documents")).drop(
        "run_id", "collected_at"
    )
    return records.withColumn(
        "tags", tagging.format_tags(tagging.distinct_tags("tags"))
    )


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each observation's content hash. A mismatch with the stored hash would cause duplicate ingestion."""
    observations = (
        Store(spark, data_dir)
        .sourced_observations()
        .withColumnRenamed("source", "source_name")
    )
    return observations.select(
        F.col("id").alias("observation_id"),
        identity.identity_key().alias("basis"),
        identity.content_hash().alias("content_hash"),
        (identity.content_hash() == observations["content_hash"]).alias("as_stored"),
    )


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract threat keywords from each observation's text, regardless of its stored tags."""
    keywords = tagging.keyword_tags(report_text())
    tagged_df = with_pushdown_barrier(
        spread(Store(spark, data_dir).observations), "keywords", keywords
    )
    return tagged_df.select(
        F.col("id").alias("observation_id"),
        tagging.format_tags("keywords").alias("tags"),
    )


def cve_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CVE entries kept and those dropped for a missing ID in each valid vulnerability response."""
    responses = spread(
        filter_successful_responses(
            read_table(spark, data_dir, "payloads"), VULNERABILITIES
        )
    )
    return (
        with_pushdown_barrier(
            responses, "cves", cve.extract_cve_objects(F.col("body"), "id string")
        )
        .where("cves IS NOT NULL")
        .selectExpr(
            "payload_id",
            "size(filter(cves, cve -> cve.id != '')) AS kept",
            "size(cves) - kept AS dropped",
        )
        .distinct()
    )


def severity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed vulnerability's severity and the CVSS metric it was taken from."""
    cve_col = F.col("cve")
    return (
        cve.extract_cve_versions(read_table(spark, data_dir, "payloads"))
        .select(
            "payload_id",
            "item_pos",
            cve_col["id"].alias("cve_id"),
            cve.get_preferred_metric(cve_col).alias("metric"),
            cve.severity(cve_col).alias("severity"),
        )
        .distinct()
    )


def verdict_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict of every valid reputation lookup, including domains not on the watchlist."""
    return reputation.lookups(read_table(spark, data_dir, "payloads"))


def entry_link_filter(
    spark: SparkSession, data_dir: str, href_pattern: str = listing.FILE_LINK_PATTERN
) -> DataFrame:
    """Return all listing page links that have text and flag the entry links, to help adapt to site redesigns."""
    pages = spread(
        filter_successful_responses(read_table(spark, data_dir, "payloads"), LISTINGS)
    )
    links = pages.select(
        "payload_id", F.inline(extract_entry_links(F.col("body"), "."))
    ).select("payload_id", "href", "title")
    return links.distinct().withColumn(
        "is_entry", F.col("href").rlike(rf"\A(?:{href_pattern})")
    )


def hostname_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct certificate log name, its normalized form and whether that is a valid hostname."""
    return certificates.summarize_log_names(read_table(spark, data_dir, "cert_entries"))


def feed_time_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct RSS date string with its parsed `published_at`, which is null if parsing fails."""
    items = payloads.records(
        payloads.parse(read_table(spark, data_dir, "payloads"), [rss.COLLECTOR])
    )
    raw_pub_date = F.get_json_object("raw_json", "$.pubDate").alias("pub_date")
    dates = items.select(
        "payload_id", "item_pos", raw_pub_date, "published_at"
    ).distinct()
    return dates.groupBy("pub_date", "published_at").agg(F.count("*").alias("items"))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored `published_at` with its parsed timestamp and UTC date, both null if invalid."""
    counts_df = (
        Store(spark, data_dir)
        .observations.groupBy("published_at")
        .agg(F.count("*").alias("observations"))
    )
    return counts_df.withColumn("instant", instant("published_at")).withColumn(
        "date_key", utc_day("instant")
    )
