"""Domain analytics jobs: reputation verdicts, host discovery, typosquat detection and shared infrastructure."""

from pyspark.sql import DataFrame, SparkSession

from threatlake.analytics import domains, indicators, infrastructure, sketches, verdicts
from threatlake.scratch import resolve_work_dir
from threatlake.sources.reputation import lookups
from threatlake.sources.tables import read_table
from threatlake.sources.watchlist import read_watchlist
from threatlake.store import Store


def domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist domain's most severe stored verdict, host count and latest host collection time."""
    return domains.build_domain_profiles(
        Store(spark, data_dir), read_watchlist(spark, data_dir)
    )


def verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's verdict history as SCD Type 2 rows with `valid_from` and `valid_to`."""
    return verdicts.history(lookups(read_table(spark, data_dir, "payloads")))


def reputation_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each domain's latest verdict into a table under `work_dir`, alongside its first stored verdict."""
    current_verdicts = verdicts.CurrentVerdicts(
        spark, resolve_work_dir(spark, work_dir, "current-verdicts")
    )
    current_verdicts.initialize(Store(spark, data_dir))
    current_verdicts.merge(lookups(read_table(spark, data_dir, "payloads")))
    return current_verdicts.table.read()


def distinct_subdomains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist domain's distinct hosts across all certificate searches, with first-seen times."""
    return domains.get_discovered_hosts(
        read_table(spark, data_dir, "payloads"), read_watchlist(spark, data_dir)
    )


def new_subdomains_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative counts of discovered hosts not yet in the store, per watchlist domain."""
    payloads_df = read_table(spark, data_dir, "payloads")
    return domains.daily_host_growth(
        Store(spark, data_dir), payloads_df, read_watchlist(spark, data_dir)
    )


def watchlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domains mentioned in observations but missing from the watchlist, with observation and source counts."""
    return domains.find_watchlist_candidates(
        Store(spark, data_dir), read_watchlist(spark, data_dir)
    )


def indicator_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the hosts and IP addresses in malicious or suspicious observations as CSV under `work_dir`."""
    return indicators.export_indicators(
        indicators.indicators(Store(spark, data_dir)),
        resolve_work_dir(spark, work_dir, "indicators"),
    )


def lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible typosquats: domains in the certificate log at edit distance 1 from a watchlist domain."""
    return domains.find_lookalike_domains(
        read_table(spark, data_dir, "cert_entries"), read_watchlist(spark, data_dir)
    )


def approx_hosts_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct host count per domain in the certificate log using HyperLogLog."""
    return sketches.hosts_per_domain(read_table(spark, data_dir, "cert_entries"))


def certificate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains likely to share an operator, using connected components of the shared-certificate graph."""
    return infrastructure.cluster_domains(read_table(spark, data_dir, "cert_entries"))


def malicious_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's shortest-path distance to a malicious domain in the shared-certificate graph."""
    seeds_df = infrastructure.malicious_domains(Store(spark, data_dir))
    return infrastructure.distance_to_seeds(
        read_table(spark, data_dir, "cert_entries"), seeds_df
    )


def domain_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a `risk` score from 0 to 1 per domain, propagated from malicious domains via shared certificates."""
    seeds_df = infrastructure.malicious_domains(Store(spark, data_dir))
    return infrastructure.propagate_risk_scores(
        read_table(spark, data_dir, "cert_entries"), seeds_df
    )
