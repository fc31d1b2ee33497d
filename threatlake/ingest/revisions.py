"""Build the revision history of collected items. The store itself keeps only the first version of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.tagging import distinct_tags
from threatlake.functions.text import non_empty
from threatlake.ingest.dedupe import with_content_hash
from threatlake.operators.ordered import number_consecutive_runs
from threatlake.operators.skew import first_per_key

CONTENT_COLUMNS = ("title", "url", "summary", "published_at", "tags")


def build_revision_history(records: DataFrame) -> DataFrame:
    """Return one row per item version, with the fields that `changed` since the previous version.

    A version is a run of consecutive records with equal `CONTENT_COLUMNS`. Tags are compared as sets, and null differs
    from empty. Runs are detected on per-field hashes in range partitions, so an item with very many records neither
    ends up in a single task nor requires sorting its text.
    """
    records = with_content_hash(records)
    normalized = records.withColumn(
        "tags", F.array_sort(distinct_tags(F.ifnull("tags", F.array())))
    )
    field_hashes = F.struct(
        *(F.xxhash64(field, F.isnull(field)).alias(field) for field in CONTENT_COLUMNS)
    )
    record_hashes = normalized.select(
        "content_hash", "record_id", field_hashes.alias("content")
    ).distinct()
    version_key = ["content_hash", "version"]
    # Only the first record of a version can differ from the previous record.
    change_flags = (
        F.bool_or(F.col(f"content.{field}") != F.col(f"previous.{field}"))
        for field in CONTENT_COLUMNS
    )
    versions = (
        number_consecutive_runs(
            record_hashes,
            ["content_hash"],
            ["record_id"],
            "content",
            "version",
            neighbours=True,
        )
        .groupBy(*version_key)
        .agg(
            F.min("record_id").alias("record_id"),
            F.count("*").alias("deliveries"),
            non_empty(
                F.concat_ws(", ", *map(F.when, change_flags, CONTENT_COLUMNS))
            ).alias("changed"),
            F.bool_or("is_last").alias("is_current"),
        )
    )
    details = records.select(
        "record_id", "source_name", "title", "summary", "collected_at"
    )
    return versions.join(
        first_per_key(details, ["record_id"], ["collected_at"]), "record_id"
    ).select(*version_key, *details.columns, "deliveries", "changed", "is_current")
