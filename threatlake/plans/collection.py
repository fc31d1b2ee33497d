"""Jobs that read landed responses, pages and the watchlist, without accessing the store.

A failed response produces no records and does not fail the job. The `*_records` jobs log each failed
response and its reason to the `failed_responses` table under their `work_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from threatlake.analytics import domains
from threatlake.functions.tagging import format_tags
from threatlake.scratch import resolve_work_dir
from threatlake.sources import (
    certificates,
    cve,
    listing,
    payloads,
    reputation,
    rss,
    watchlist,
)
from threatlake.sources.collector import Collector
from threatlake.sources.tables import read_table, table_path
from threatlake.sources.watchlist import read_watchlist
from threatlake.store.derived import append_missing

_POSITION_COLUMNS = ("run_id", "payload_id", "item_pos")
_DATED_FIELDS = (
    "title",
    "url",
    "summary",
    "published_at",
    "external_id",
    "tags",
    "raw_json",
)
_UNDATED_FIELDS = ("title", "url", "summary", "external_id", "tags")


def rss_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse news items into records, tagged by keywords in the title and summary, with dates as UTC strings."""
    return _collect_records(spark, data_dir, work_dir, rss.COLLECTOR).select(
        *_POSITION_COLUMNS, *_DATED_FIELDS
    )


def cve_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse vulnerability entries into records, tagged `cve` and by severity, keeping the raw JSON for reprocessing."""
    return _collect_records(spark, data_dir, work_dir, cve.COLLECTOR).select(
        *_POSITION_COLUMNS, *_DATED_FIELDS
    )


def listing_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse listing entries into records, using the link text as the title and the surrounding text as the summary."""
    return (
        _collect_records(spark, data_dir, work_dir, listing.COLLECTOR)
        .select(*_POSITION_COLUMNS, *_UNDATED_FIELDS)
        .drop("tags")
    )


def reputation_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse reputation reports for watched domains into records, tagged with the most severe engine verdict."""
    return _collect_records(spark, data_dir, work_dir, reputation.COLLECTOR).select(
        *_POSITION_COLUMNS, *_UNDATED_FIELDS
    )


def subdomain_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse certificate searches into one record per distinct host under the searched domain, in sorted order."""
    return _collect_records(spark, data_dir, work_dir, certificates.COLLECTOR).select(
        *_POSITION_COLUMNS, *_UNDATED_FIELDS
    )


def all_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the records from all five built-in sources in one table, before deduplication."""
    return _collect_records(
        spark, data_dir, work_dir, *payloads.BUILT_IN_COLLECTORS
    ).select("source_name", *_POSITION_COLUMNS, *_DATED_FIELDS)


def limit_per_payload(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the records a run would collect if capped at `limit` items per feed or listing page, in document order."""
    collectors = [
        collector.limited_to(limit) for collector in (rss.COLLECTOR, listing.COLLECTOR)
    ]
    records = payloads.records(
        payloads.parse(read_table(spark, data_dir, "payloads"), collectors)
    )
    return records.select(
        "payload_id", "item_pos", "source_name", "title", "url"
    ).distinct()


def payload_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as `ok`, `skipped`, `fetch_error`, `http_error`, `malformed` or `no_entries`."""
    return payloads.check_response_health(read_table(spark, data_dir, "payloads")).drop(
        "fetched_at"
    )


def feed_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete items that precede the XML parse error in each malformed feed."""
    return payloads.recover_malformed_feeds(read_table(spark, data_dir, "payloads"))


def site_link_entries(
    spark: SparkSession, data_dir: str, href_pattern: str = listing.SITE_LINK_PATTERN
) -> DataFrame:
    """Extract listing entries from the `pages` of any site, matching all internal links by default."""
    return listing.extract_page_entries(
        read_table(spark, data_dir, "pages"), href_pattern
    )


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist entries as `(pos, domain)`, parsed exactly as in the other jobs."""
    return read_watchlist(spark, data_dir)


def watchlist_head(
    spark: SparkSession, data_dir: str, quota: int = watchlist.LOOKUPS_PER_RUN
) -> DataFrame:
    """Return the first `quota` watchlist entries, which are the only ones a rate-limited fetcher looks up."""
    return watchlist.limit_to_quota(read_watchlist(spark, data_dir), quota)


def watchlist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup coverage: the response count and latest status per watched domain and lookup source."""
    return watchlist.summarize_domain_responses(
        read_watchlist(spark, data_dir), read_table(spark, data_dir, "payloads")
    )


def domain_scope_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full certificate log for hosts under watched domains, with their certificate counts."""
    matches = domains.match_watchlist_hosts(
        read_table(spark, data_dir, "cert_entries"), read_watchlist(spark, data_dir)
    )
    return matches.select("domain", "host", "certificates", "first_logged_at")


def _collect_records(
    spark: SparkSession, data_dir: str, work_dir: str | None, *collectors: Collector
) -> DataFrame:
    watched_domains = (
        read_watchlist(spark, data_dir)
        if any(collector.watched_only for collector in collectors)
        else None
    )
    parsed = payloads.parse_deduplicated(
        read_table(spark, data_dir, "payloads"), collectors, watched_domains
    )
    failures_path = table_path(
        resolve_work_dir(spark, work_dir, "failures"), "failed_responses"
    )
    append_missing(payloads.failures(parsed), failures_path, ["payload_id"])
    return payloads.records(parsed).withColumn("tags", format_tags("tags"))
