"""Vulnerability jobs covering latest CVE versions, severities and CVE mentions in reports."""

from pyspark.sql import DataFrame, SparkSession

from threatlake import files
from threatlake.analytics import vulnerabilities
from threatlake.analytics.catalog import (
    BulkCatalogResult,
    CurrentVulnerabilities,
    export_documents,
)
from threatlake.scratch import resolve_work_dir
from threatlake.sources.tables import read_table
from threatlake.store import Store


def cve_file_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the landed vulnerability responses as bulk files and build a catalog from only those files."""
    catalog_dir = resolve_work_dir(spark, work_dir, "cve-catalog")
    documents_path = files.unique_path(catalog_dir, "documents")
    export_documents(read_table(spark, data_dir, "payloads"), documents_path)
    catalog = BulkCatalogResult(spark, catalog_dir)
    catalog.rebuild(documents_path)
    return catalog.table.read()


def cve_latest_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each CVE into a table under `work_dir`, retaining the originally stored severity."""
    current_cves = CurrentVulnerabilities(
        spark, resolve_work_dir(spark, work_dir, "current-cves")
    )
    current_cves.initialize(Store(spark, data_dir))
    current_cves.merge(read_table(spark, data_dir, "payloads"))
    return current_cves.table.read()


def reprocess_raw_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the score, status and reference count from each stored vulnerability's raw JSON."""
    return vulnerabilities.reparse_raw_json(Store(spark, data_dir))


def severity_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each severity's share of vulnerabilities per publication month, alongside the previous month's share."""
    return vulnerabilities.monthly_severity_shares(Store(spark, data_dir))


def cve_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report count, source count and stored severity for each CVE mentioned outside the vulnerability feed."""
    return vulnerabilities.mentions(Store(spark, data_dir))


def report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into connected components, linked directly or transitively by shared CVE IDs."""
    return vulnerabilities.cluster_reports(Store(spark, data_dir))
