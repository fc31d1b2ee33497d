"""Vulnerability tables maintained alongside the insert-only store: latest CVE versions and a bulk-loaded catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.analytics.vulnerabilities import read_stored_vulnerabilities
from threatlake.functions.expressions import with_pushdown_barrier
from threatlake.functions.times import instant
from threatlake.operators.skew import first_per_key
from threatlake.scratch import checkpoint
from threatlake.session import run_concurrently
from threatlake.sources import cve
from threatlake.sources.tables import spread
from threatlake.store import Store
from threatlake.store.derived import UpsertTable
from threatlake.vocabulary import VULNERABILITIES


class CurrentVulnerabilities:
    """Tracks the latest version of each vulnerability, since the store retains only the first.

    `action` describes a row relative to the store: `kept` (unchanged), `updated` (newer version) or `inserted` (new).
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "cve_id string, last_modified timestamp, severity string, stored_severity string, action string"
        self.table = UpsertTable(spark, path, schema, ["cve_id"])

    def initialize(self, store: Store) -> None:
        """Seed the table from the stored versions if it does not exist yet."""
        if not self.table.exists():
            stored_versions = _select_latest_versions(
                read_stored_vulnerabilities(store), ["id"]
            )
            self.table.replace(
                stored_versions.selectExpr(
                    "*", "severity AS stored_severity", "'kept' AS action"
                )
            )

    def merge(self, payloads: DataFrame) -> None:
        """Upsert new CVE ids and strictly newer versions, so late-arriving older versions are ignored."""
        current = self.table.read().selectExpr(
            "cve_id", "last_modified AS known", "stored_severity", "action"
        )
        changes = (
            _select_latest_versions(
                cve.extract_cve_versions(payloads), ["payload_id", "item_pos"]
            )
            .join(current, "cve_id", "left")
            .where(
                "action IS NULL OR last_modified > known OR (known IS NULL AND last_modified IS NOT NULL)"
            )
        )
        self.table.upsert(
            changes.withColumn(
                "action", F.expr("if(action != 'inserted', 'updated', 'inserted')")
            )
        )


class BulkCatalogResult:
    """A catalog of CVE ids built from bulk files, with a quarantine table for malformed documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = "cve_id string, occurrences bigint, published_at timestamp, last_modified timestamp"
        self.table = UpsertTable(spark, f"{path}/catalog", schema, ["cve_id"])
        self.quarantine = UpsertTable(
            spark,
            f"{path}/quarantine",
            "file string, document string",
            ["file", "document"],
        )

    def rebuild(self, input_dir: str, one_per_file: bool = False) -> None:
        """Overwrite both tables from `input_dir`, reading one JSON document per line, or per file if `one_per_file`."""
        raw_text = self.spark.read.text(input_dir, wholetext=one_per_file)
        documents = raw_text.selectExpr("_metadata.file_path AS file", "value")
        cve_objects = cve.extract_cve_objects(
            F.col("value"), "id string, published string, lastModified string"
        )
        parsed = checkpoint(
            with_pushdown_barrier(spread(documents), "cves", cve_objects).selectExpr(
                "cves",
                "if(cves IS NULL, struct(file, value AS document), NULL) AS broken",
            )
        )
        catalog = (
            parsed.select(F.inline("cves"))
            .where("id != ''")
            .groupBy(F.col("id").alias("cve_id"))
            .agg(
                F.count("*").alias("occurrences"),
                F.min(instant("published")).alias("published_at"),
                F.max(instant("lastModified")).alias("last_modified"),
            )
        )
        malformed = parsed.where("broken IS NOT NULL").select("broken.*")
        run_concurrently(
            self.spark,
            lambda: self.table.replace(catalog),
            lambda: self.quarantine.replace(malformed),
        )


def export_documents(payloads: DataFrame, output_dir: str) -> None:
    """Write each vulnerability response body as one line of a bulk file.

    Line breaks are replaced with tabs. JSON allows and forbids both in the same places, so valid
    documents stay valid and malformed ones stay malformed.
    """
    bodies = payloads.where(
        (F.col("source_name") == VULNERABILITIES) & F.col("body").isNotNull()
    )
    bodies.dropDuplicates(["payload_id"]).select(
        F.regexp_replace("body", r"[\r\n]", "\t")
    ).write.text(output_dir)


def _select_latest_versions(versions: DataFrame, tiebreak_cols: list[str]) -> DataFrame:
    flattened = versions.where("cve.id != ''").select(
        *tiebreak_cols,
        F.col("cve.id").alias("cve_id"),
        instant("cve.lastModified").alias("last_modified"),
        cve.severity(F.col("cve")).alias("severity"),
    )
    return first_per_key(
        flattened, ["cve_id"], [F.desc_nulls_last("last_modified"), *tiebreak_cols]
    ).drop(*tiebreak_cols)
