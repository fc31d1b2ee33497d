"""Profile the data quality of collector output before it is stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.times import instant

# SQL conditions that are true when a record fails the check. They can refer to the parsed `published` timestamp.
QUALITY_CHECKS = {
    "null_titles": "title IS NULL",
    "without_id": "coalesce(external_id, '') = ''",
    "bad_dates": "published_at IS NOT NULL AND published IS NULL",
    "future_dates": "published > collected_at",
    "untagged": "array_max(tags) IS NULL",
}


def record_quality(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's registration status, record and duplicate counts, and failure count per quality check.

    Records are projected to their check flags before deduplication, so no text is shuffled.
    """
    flags = records.withColumn("published", instant("published_at")).selectExpr(
        "source_name",
        "record_id",
        *[f"{condition} AS {check}" for check, condition in QUALITY_CHECKS.items()],
    )
    profile = (
        flags.groupBy(*flags.columns)
        .count()
        .groupBy("source_name")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("count") - 1).alias("copies"),
            *[F.count_if(check).alias(check) for check in QUALITY_CHECKS],
        )
    )
    registered_sources = sources.selectExpr(
        "name AS source_name", "true AS known"
    ).distinct()
    return profile.join(registered_sources, "source_name", "left").selectExpr(
        "source_name",
        "known IS NOT NULL AS registered",
        "records",
        "copies",
        *QUALITY_CHECKS,
    )
