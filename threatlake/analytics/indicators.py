"""Export the hosts and IP addresses in flagged observations as indicators for blocklists and other tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake import files
from threatlake.functions.hostnames import extract_dotted_names, is_ipv4, is_prose_host
from threatlake.functions.tagging import level_name
from threatlake.functions.text import report_text
from threatlake.sources.tables import spread
from threatlake.store import Store

# Tags that flag an observation, in ascending order of severity.
FLAGGED_VERDICTS = ("suspicious", "malicious")

_CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def indicators(store: Store) -> DataFrame:
    """Return each host and IPv4 address mentioned in a flagged observation, with its verdict and mention statistics.

    `unflagged` counts the unflagged observations that mention it; a high count suggests shared infrastructure.
    """
    indicator = F.col("indicator")
    flagged_filter = "FILTER (WHERE level IS NOT NULL)"
    return (
        spread(store.observations)
        .select(
            "id",
            "source_id",
            "collected_at",
            F.explode(extract_dotted_names(report_text())).alias("indicator"),
        )
        .where(is_ipv4(indicator) | is_prose_host(indicator))
        .join(store.highest_level(FLAGGED_VERDICTS), "id", "left")
        .groupBy(
            "indicator",
            F.when(is_ipv4(indicator), "ipv4").otherwise("host").alias("kind"),
        )
        .agg(
            level_name(F.max("level"), FLAGGED_VERDICTS).alias("verdict"),
            F.count("level").alias("flagged"),
            F.expr("count(DISTINCT nvl2(level, source_id, NULL)) AS sources"),
            F.expr(f"min(collected_at) {flagged_filter} AS first_seen"),
            F.expr(f"max(collected_at) {flagged_filter} AS last_seen"),
            F.expr(
                f"max_by(id, (collected_at, id)) {flagged_filter} AS latest_observation_id"
            ),
            F.expr("count_if(level IS NULL) AS unflagged"),
        )
        .where("flagged > 0")
    )


def export_indicators(df: DataFrame, output_dir: str) -> DataFrame:
    """Publish `df` as the current indicator list in `output_dir` and return the exported data, read back.

    Each export is a new directory of CSV files. The pointer file `CURRENT` is updated only after the write
    completes, so consumers that follow it never read a partial export or a mix of two.
    """
    spark = df.sparkSession
    path = files.unique_path(output_dir, "list")
    df.write.options(**_CSV_OPTIONS).csv(path)
    files.write_atomically(
        spark, f"{output_dir}/CURRENT", path.rpartition("/")[2].encode()
    )
    return spark.read.schema(df.schema).options(**_CSV_OPTIONS).csv(path)
