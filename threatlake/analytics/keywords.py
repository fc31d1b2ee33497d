"""Threat keyword trends, tag co-occurrence and keyword tag backfills."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.tagging import keyword_tags
from threatlake.functions.text import report_text, strip
from threatlake.functions.times import month_index, utc_day, year_month
from threatlake.scratch import as_table, checkpoint
from threatlake.sources.tables import spread
from threatlake.store import Store
from threatlake.store.lease import sole_writer
from threatlake.store.writer import add_links
from threatlake.vocabulary import KEYWORDS
from threatlake.warehouse.star import relation

MAX_KEYWORDS = 20_000


def top_keywords_by_month(store: Store, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` keywords, including ties, with their mention counts for the previous month."""
    monthly_counts = _count_mentions(
        store, F.trunc("collected_date_key", "month").alias("month")
    )
    tag_window = Window.partitionBy("tag_name").orderBy(month_index("month"))
    return (
        monthly_counts.withColumn(
            "previous_mentions",
            F.zeroifnull(F.sum("mentions").over(tag_window.rangeBetween(-1, -1))),
        )
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("month").orderBy(F.desc("mentions"))),
        )
        .where(F.col("place") <= top_n)
        .select(
            year_month("month").alias("year_month"),
            "tag_name",
            "mentions",
            "place",
            "previous_mentions",
        )
    )


def detect_spikes(
    store: Store, lookback_days: int = 28, factor: int = 3, min_mentions: int = 3
) -> DataFrame:
    """Return the days on which a keyword exceeds `factor` times its daily mean over the previous `lookback_days`.

    The earliest days in the store are excluded because their lookback window is incomplete.
    """
    daily_counts = _count_mentions(store, F.col("collected_date_key").alias("day"))
    lookback_window = (
        Window.partitionBy("tag_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    first_day = store.observations.agg(utc_day("min(collected_at)")).scalar()
    return (
        daily_counts.withColumn(
            "prior_mentions", F.zeroifnull(F.sum("mentions").over(lookback_window))
        )
        .where(
            f"mentions >= {min_mentions} AND {lookback_days} * mentions > {factor} * prior_mentions"
        )
        .where(F.datediff("day", first_day) >= lookback_days)
    )


def cooccurrence(store: Store) -> DataFrame:
    """Return the co-occurrence count and `lift` of each pair of tags that appear on the same observation.

    Observations are pre-aggregated by tag set and pairs are generated once per distinct set, so popular
    tags and identically tagged rows do not inflate the number of intermediate pairs.
    """
    tag_sets = checkpoint(
        store.named_links()
        .groupBy(F.col("observation_id").alias("id"))
        .agg(F.sort_array(F.collect_set("tag")).alias("tags"))
        .join(store.observations, "id", "left_semi")
        .groupBy("tags")
        .agg(F.count("*").alias("weight"))
    )
    total_tagged = tag_sets.agg(F.sum("weight").cast("double")).scalar()
    exploded_tags = tag_sets.select(
        "weight", "tags", F.posexplode("tags").alias("index", "tag_a")
    )
    tag_counts = exploded_tags.groupBy("tag_a").agg(
        F.sum("weight").cast("double").alias("with_a")
    )
    return (
        exploded_tags.withColumn(
            "tag_b", F.expr("explode(slice(tags, index + 2, size(tags)))")
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("weight").alias("together"))
        .join(tag_counts, "tag_a")
        .join(tag_counts.toDF("tag_b", "with_b"), "tag_b")
        .select(
            "tag_a",
            "tag_b",
            "together",
            (total_tagged * F.col("together") / F.expr("with_a * with_b")).alias(
                "lift"
            ),
        )
    )


def backfill_keyword_tags(
    store: Store, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Add missing keyword tags to stored observations and return the new `(observation_id, tag)` links."""
    tag_col = F.explode(keyword_tags(report_text(), keywords)).alias("tag")
    with sole_writer(store) as locked_store:
        matches = spread(store.observations).select(
            F.col("id").alias("observation_id"), tag_col
        )
        missing_links = checkpoint(
            matches.join(
                store.named_links(keywords), ["observation_id", "tag"], "left_anti"
            )
        )
        add_links(locked_store, missing_links)
    return missing_links


def listed_name_tags(store: Store, watchlist: DataFrame) -> DataFrame:
    """Return `(observation_id, tag)` for each watchlist `name`, trimmed and lowercased, that is a substring of a report.

    The names are embedded in the query plan, so large lists are matched in batches of roughly `MAX_KEYWORDS`
    or fewer, with one scan per batch.
    """
    names = as_table(
        watchlist.select(F.lower(strip("name")).alias("name"))
        .where("name != ''")
        .distinct()
    )
    reports = spread(store.observations)
    num_batches = names.count() // MAX_KEYWORDS + 1
    batch_matches = []
    for batch_index in range(num_batches):
        keywords = [
            row.name
            for row in names.where(
                F.pmod(F.xxhash64("name"), num_batches) == batch_index
            ).collect()
        ]
        tag_col = F.explode(keyword_tags(report_text(), keywords).cast("array<string>"))
        batch_matches.append(
            as_table(
                reports.select(
                    F.col("id").alias("observation_id"), tag_col.alias("tag")
                )
            )
        )
    return reduce(DataFrame.union, batch_matches)


def _count_mentions(store: Store, period: Column) -> DataFrame:
    """Count mentions per keyword and period, which bounds downstream window partitions by the number of either."""
    keywords = relation(store, "dim_tag").where("tag_category = 'keyword'")
    links = relation(store, "fact_observation_tags").join(keywords, "tag_key")
    return links.groupBy("tag_name", period).agg(F.count("*").alias("mentions"))
