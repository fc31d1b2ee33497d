"""Track reputation verdicts over time. The store itself keeps only the first verdict for each domain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.tagging import level_name
from threatlake.operators.ordered import number_consecutive_runs, with_lead
from threatlake.operators.skew import first_per_key
from threatlake.store import Store
from threatlake.store.derived import UpsertTable
from threatlake.vocabulary import LOOKUP_VERDICTS, REPUTATION

_VERDICTS_ASCENDING = LOOKUP_VERDICTS[::-1]


def read_stored_lookups(store: Store) -> DataFrame:
    """Return the stored reputation lookups with their `domain` and the `level` of their most severe verdict tag."""
    lookups = store.observations_of(REPUTATION).withColumnRenamed(
        "external_id", "domain"
    )
    return lookups.join(store.highest_level(_VERDICTS_ASCENDING), "id", "left")


def verdict_name(level: Column) -> Column:
    return level_name(level, _VERDICTS_ASCENDING)


def earliest_stored_lookups(store: Store) -> DataFrame:
    """Return the earliest stored lookup for each domain as `(domain, content_hash, collected_at, verdict)`."""
    lookups = (
        read_stored_lookups(store)
        .where("domain != ''")
        .withColumn("verdict", verdict_name(F.col("level")))
    )
    return first_per_key(lookups, ["domain"], ["id"]).select(
        "domain", "content_hash", "collected_at", "verdict"
    )


def history(lookups: DataFrame) -> DataFrame:
    """Build each domain's SCD Type 2 verdict history from `reputation.lookups`; the current period has no `valid_to`."""
    periods = (
        number_consecutive_runs(
            lookups, ["domain"], ["fetched_at", "payload_id"], "verdict", "period"
        )
        .groupBy("domain", F.col("period").cast("int").alias("period"), "verdict")
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("lookups"))
    )
    intervals = with_lead(periods, ["domain"], "period", "valid_from", "valid_to")
    return intervals.select(
        "domain", "period", "verdict", "valid_from", "valid_to", "lookups"
    )


class CurrentVerdicts:
    """Table of the latest verdict for each domain.

    `action` compares a row to the store: `kept` (as stored), `updated` (by a newer lookup) or `inserted` (new domain).
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "domain string, verdict string, as_of timestamp, stored_verdict string, action string"
        self.table = UpsertTable(spark, path, schema, ["domain"])

    def initialize(self, store: Store) -> None:
        """Create the table from the stored lookups if it does not exist."""
        if not self.table.exists():
            self.table.replace(
                earliest_stored_lookups(store).selectExpr(
                    "domain",
                    "verdict",
                    "collected_at AS as_of",
                    "verdict AS stored_verdict",
                    "'kept' AS action",
                )
            )

    def merge(self, lookups: DataFrame) -> None:
        """Upsert each domain's latest lookup if the domain is new or the lookup is strictly newer than its current row."""
        latest = first_per_key(
            lookups, ["domain"], [F.desc("fetched_at"), F.desc("payload_id")]
        )
        current = self.table.read().drop("verdict")
        changes = latest.join(current, "domain", "left").where(
            "action IS NULL OR fetched_at > as_of"
        )
        self.table.upsert(
            changes.selectExpr(
                "domain",
                "verdict",
                "fetched_at AS as_of",
                "stored_verdict",
                "if(action != 'inserted', 'updated', 'inserted') AS action",
            )
        )
