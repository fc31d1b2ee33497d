"""Approximate aggregations using bounded-size sketches, where an exact result would shuffle every value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.hostnames import extract_domain
from threatlake.functions.identity import identity_key
from threatlake.functions.times import instant, utc_day, year_month
from threatlake.sources.certificates import explode_log_hosts
from threatlake.store import Store

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_PRECISION = 14
_PERCENTILE_ACCURACY = 2000
_MERGE_TASKS = 256


def hosts_per_domain(cert_entries: DataFrame) -> DataFrame:
    """Estimate the number of distinct hosts per domain in a certificate log."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("host", _HLL_PRECISION))
    return (
        explode_log_hosts(cert_entries)
        .groupBy(extract_domain("host").alias("domain"))
        .agg(estimate.alias("hosts"))
    )


def append_daily_sketches(records: DataFrame, path: str) -> None:
    """Append one HyperLogLog sketch of identity keys per source and day.

    Merging sketches is idempotent, so late-arriving or replayed records can simply be appended.
    """
    grouped = records.where("title IS NOT NULL").groupBy(
        "source_name", utc_day("collected_at").alias("day")
    )
    grouped.agg(
        F.hll_sketch_agg(identity_key(), _HLL_PRECISION).alias("sketch")
    ).write.mode("append").parquet(path)


def distinct_items(spark: SparkSession, path: str) -> DataFrame:
    """Estimate each source's distinct items per month and overall (period `all`), using only the daily sketches."""
    return (
        spark.read.schema("source_name string, day date, sketch binary")
        .parquet(path)
        .withColumn("period", F.explode(F.array(year_month("day"), F.lit("all"))))
        .groupBy("source_name", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_items"))
    )


def collection_lag_percentiles(store: Store) -> DataFrame:
    """Return approximate percentiles of the publication-to-collection lag in seconds, per source."""
    lag_seconds = F.unix_seconds("collected_at") - F.unix_seconds(
        instant("published_at")
    )
    return (
        store.sourced_observations()
        .select(F.col("source").alias("source_name"), lag_seconds.alias("lag"))
        .groupBy("source_name")
        .agg(
            F.count("lag").alias("observations"),
            F.percentile_approx("lag", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "p"
            ),
        )
        .where("observations > 0")
        .selectExpr(
            "source_name", "observations", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def frequent_items(records: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find items that make up at least `1 / inverse_support` of the records, in one pass with bounded memory.

    The frequent-items sketch tracks `10 * inverse_support` items and overestimates by at most 0.35 of the
    threshold, so there are no false negatives and no item below half the threshold is reported. The
    per-partition sketches are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = 10 * inverse_support
    item_key = F.to_json(F.array("source_name", identity_key()))
    return (
        records.where("title IS NOT NULL")
        .select(
            item_key.alias("item"),
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS)).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant because an ungrouped combine fails on an empty partition.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("total"),
        )
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))"
        )
        .where(f"count * {inverse_support} >= total")
        .selectExpr("from_json(item, 'array<string>') AS parts", "count AS deliveries")
        .selectExpr("parts[0] AS source_name", "parts[1] AS basis", "deliveries")
    )
