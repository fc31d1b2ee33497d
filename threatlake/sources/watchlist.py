"""Read and query the ordered list of watched domains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake import files
from threatlake.functions.hostnames import suffixes
from threatlake.functions.text import strip
from threatlake.operators.skew import prepare_for_skew_join
from threatlake.schemas import TABLES
from threatlake.sources.tables import read_or_empty, table_path
from threatlake.vocabulary import CERTIFICATE_SEARCH, REPUTATION

LOOKUPS_PER_RUN = 4


def read_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """`(pos, domain)` from the folder's `watchlist` table or, without one, from its `watchlist.txt`."""
    parquet_path = table_path(base_dir, "watchlist")
    if files.exists(spark, parquet_path):
        return parse_watchlist_lines(
            read_or_empty(spark, TABLES["watchlist"], parquet_path)
        )
    return read_watchlist_file(spark, f"{base_dir}/watchlist.txt")


def read_watchlist_file(spark: SparkSession, path: str) -> DataFrame:
    """Read `(pos, domain)` from a UTF-8 text file. A missing file yields an empty DataFrame.

    `pos` is the file split's byte offset plus the line number within that split, so it preserves file
    order even though splits are read in parallel. For a single-split file it equals the line number.
    """
    if not files.exists(spark, path):
        return parse_watchlist_lines(read_or_empty(spark, TABLES["watchlist"]))
    lines_df = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    line_number = F.row_number().over(
        Window.partitionBy("offset").orderBy("read_order")
    )
    return parse_watchlist_lines(
        lines_df.withColumn("pos", F.col("offset") + line_number)
    )


def parse_watchlist_lines(lines_df: DataFrame) -> DataFrame:
    """Return `(pos, domain)` for each non-blank, non-comment line, preserving case and duplicates."""
    domain = F.col("domain")
    return lines_df.select("pos", strip("line").alias("domain")).where(
        (domain != "") & ~domain.startswith("#")
    )


def get_distinct_domains(watchlist_df: DataFrame) -> DataFrame:
    """Return the distinct watched domains, prepared for a join with data that is skewed on `domain`."""
    return prepare_for_skew_join(watchlist_df.select("domain").distinct())


def limit_to_quota(watchlist_df: DataFrame, quota: int = LOOKUPS_PER_RUN) -> DataFrame:
    """Return the first `quota` domains in watchlist order, with a 1-based `position`."""
    top_df = (
        watchlist_df.orderBy("pos")
        .limit(quota)
        .selectExpr("sort_array(collect_list(struct(pos, domain))) AS lines")
    )
    return top_df.select(F.posexplode("lines.domain")).selectExpr(
        "pos + 1 AS position", "col AS domain"
    )


def summarize_domain_responses(
    watchlist_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Return the response count and the latest fetch time and status per watched domain and lookup source."""
    lookup_sources = [REPUTATION, CERTIFICATE_SEARCH]
    responses_df = (
        payloads_df.where(F.col("source_name").isin(lookup_sources))
        .select(
            F.col("request_key").alias("domain"),
            "source_name",
            "payload_id",
            "fetched_at",
            "status",
        )
        .distinct()
        .groupBy("domain", "source_name")
        .agg(
            F.count("*").alias("responses"),
            F.max(F.struct("fetched_at", "payload_id", "status")).alias("last"),
        )
    )
    expected_df = (
        watchlist_df.groupBy("domain")
        .agg(F.min("pos").alias("first_pos"))
        .withColumn("source_name", F.explode(F.lit(lookup_sources)))
    )
    return expected_df.join(responses_df, ["domain", "source_name"], "left").selectExpr(
        "domain",
        "source_name",
        "first_pos",
        "coalesce(responses, 0) AS responses",
        "last.fetched_at AS last_fetched_at",
        "last.status AS last_status",
    )


def join_watched_domains(hosts_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Return one row per input row and watched `domain` that its `host` equals or is a subdomain of.

    An `endswith` join would compare every host with every domain; exploding the few host suffixes allows an equi-join.
    """
    suffixes_df = hosts_df.withColumn("domain", F.explode(suffixes(F.col("host"))))
    return suffixes_df.join(get_distinct_domains(watchlist_df), "domain", "left_semi")
