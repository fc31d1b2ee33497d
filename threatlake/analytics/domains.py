"""Watchlist domain analytics: host discovery, host growth, lookalike domains and watchlist candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.analytics.verdicts import read_stored_lookups, verdict_name
from threatlake.functions.hostnames import domains_in_prose, suffixes
from threatlake.functions.text import report_text
from threatlake.functions.times import utc_day
from threatlake.session import get_shuffle_partitions
from threatlake.sources.certificates import (
    get_cert_domain_pairs,
    extract_hosts,
    explode_log_hosts,
)
from threatlake.sources.collector import filter_successful_responses
from threatlake.sources.tables import spread
from threatlake.sources.watchlist import get_distinct_domains, join_watched_domains
from threatlake.store import Store
from threatlake.vocabulary import CERTIFICATE_SEARCH


def known_hosts(store: Store, *extra_cols: str) -> DataFrame:
    """Return `(host, collected_at)` for stored subdomain observations, plus any `extra_cols` (see `Store.table`)."""
    subdomains = store.observations_of(CERTIFICATE_SEARCH, *extra_cols).where(
        "external_id != ''"
    )
    return subdomains.selectExpr("external_id AS host", "collected_at", *extra_cols)


def match_watchlist_hosts(log_entries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Match certificate log hosts to watched domains, with each host's certificate count and first logged time."""
    hosts = (
        explode_log_hosts(log_entries)
        .groupBy("host")
        .agg(
            F.count_distinct("cert_id").alias("certificates"),
            F.min("entry_timestamp").alias("first_logged_at"),
        )
    )
    return join_watched_domains(hosts, watchlist)


def build_domain_profiles(store: Store, watchlist: DataFrame) -> DataFrame:
    """Return each watched domain with its most severe stored verdict, host count and latest host collection time."""
    verdicts = (
        read_stored_lookups(store)
        .groupBy("domain")
        .agg(verdict_name(F.max("level")).alias("verdict"))
    )
    watched_domains = watchlist.select("domain").distinct()
    host_stats = (
        known_hosts(store)
        .groupBy("host")
        .agg(F.max("collected_at").alias("collected_at"))
        .withColumn("domain", F.explode(suffixes(F.col("host"))))
        .groupBy("domain")
        .agg(F.count("*").alias("hosts"), F.max("collected_at").alias("newest_host_at"))
    )
    return (
        watched_domains.join(verdicts, "domain", "left")
        .join(host_stats, "domain", "left")
        .fillna(0, ["hosts"])
    )


def get_discovered_hosts(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return `(domain, host, first_found_at)` for each host found by certificate searches for a watched domain."""
    responses = filter_successful_responses(
        payloads, CERTIFICATE_SEARCH
    ).withColumnRenamed("request_key", "domain")
    return (
        spread(responses)
        .select(
            "domain",
            "fetched_at",
            F.explode(extract_hosts(F.col("body"), F.col("domain"))).alias("host"),
        )
        .groupBy("domain", "host")
        .agg(F.min("fetched_at").alias("first_found_at"))
        .join(get_distinct_domains(watchlist), "domain", "left_semi")
    )


def daily_host_growth(
    store: Store, payloads: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Count hosts not yet in the store per watched domain and discovery date, with a running total."""
    daily_counts = (
        get_discovered_hosts(payloads, watchlist)
        .join(known_hosts(store), "host", "left_anti")
        .groupBy("domain", utc_day("first_found_at").alias("day"))
        .agg(F.count("*").alias("new_hosts"))
    )
    return daily_counts.withColumn(
        "total_new_hosts",
        F.sum("new_hosts").over(Window.partitionBy("domain").orderBy("day")),
    )


def find_watchlist_candidates(store: Store, watchlist: DataFrame) -> DataFrame:
    """Return unwatched domains mentioned in observation text, with observation and source counts."""
    mentions = spread(store.observations).select(
        "source_id",
        "collected_at",
        F.explode(domains_in_prose(report_text())).alias("domain"),
    )
    return (
        mentions.groupBy("domain")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("source_id").alias("sources"),
            F.min("collected_at").alias("first_collected_at"),
        )
        .join(
            watchlist.select(F.lower("domain").alias("domain")).distinct(),
            "domain",
            "left_anti",
        )
    )


def find_lookalike_domains(log_entries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find unwatched certificate domains whose first label is at edit distance 1 from that of a watched domain.

    Two names one edit apart become equal after deleting at most one character from each, so an
    equi-join on deletion variants finds every pair. Each variant comes from at most one certificate
    domain per position and hostname character, which bounds the join fan-out. The join key is the
    variant's hash, and each candidate pair is verified with the Levenshtein distance.
    """
    watched = (
        watchlist.where(F.regexp_count("domain", F.lit(r"\.")) == 1)
        .selectExpr("domain AS watched")
        .distinct()
    )
    cert_domains = (
        get_cert_domain_pairs(log_entries)
        .groupBy(F.col("domain").alias("lookalike"))
        .agg(F.count("*").alias("certificates"))
        .join(watched, F.col("lookalike") == F.col("watched"), "left_anti")
    )
    # Force a sort-merge join instead of a broadcast: Spark's size estimate ignores the fan-out from exploding variants.
    candidate_pairs = (
        _with_deletion_variants(watched, "watched")
        .hint("merge")
        .join(_with_deletion_variants(cert_domains, "lookalike"), "form")
    )
    matches = candidate_pairs.where(F.levenshtein("watched", "lookalike", 1) == 1)
    return matches.select("watched", "lookalike", "certificates").distinct()


def _with_deletion_variants(df: DataFrame, domain_col: str) -> DataFrame:
    """Emit one row for the domain and one per single-character deletion from its first label, hashed as `form`.

    The explode multiplies the row count, so repartition first to stop Spark coalescing the input into a few partitions.
    """
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), domain_col)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.instr(domain_col, ".") - 1)))
        .selectExpr(
            *df.columns,
            f"xxhash64(if(at = 0, {domain_col}, overlay({domain_col}, '', at, 1))) AS form",
        )
    )
