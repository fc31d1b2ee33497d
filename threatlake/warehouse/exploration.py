"""Exploratory analysis of the store: size, source coverage, severities, publish times, tags and runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.times import instant
from threatlake.operators.ordered import rank
from threatlake.store import Store
from threatlake.store.derived import write_tables
from threatlake.vocabulary import (
    BUILT_IN_SOURCES,
    CVE_TAG,
    LISTINGS,
    NEWS_FEED,
    REPUTATION,
    SEVERITIES,
    VULNERABILITIES,
)

EXPECTED_SOURCES = (NEWS_FEED, VULNERABILITIES, REPUTATION, LISTINGS)


def get_observations_with_source(store: Store) -> DataFrame:
    columns = (
        "id",
        "source",
        "source_type",
        "title",
        "url",
        "published_at",
        "collected_at",
    )
    return store.sourced_observations().select(*columns)


def preview(store: Store, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` observations, ordered by id."""
    return get_observations_with_source(store).orderBy("id").limit(num_rows)


def summarize_corpus(store: Store) -> DataFrame:
    source_counts = (
        store.observations.groupBy(F.col("source_id").alias("id"))
        .count()
        .join(store.sources, "id")
    )
    return source_counts.selectExpr(
        "coalesce(sum(count), 0) AS observations", "count(*) AS sources"
    )


def source_coverage(
    store: Store, expected: Sequence[str] = EXPECTED_SOURCES
) -> DataFrame:
    """Count observations per expected source, reporting 0 for sources that have none."""
    return _count_by_value(
        store.sourced_observations(), "source", expected
    ).withColumnRenamed("count", "observations")


def get_source_tags(
    store: Store, source: str = VULNERABILITIES, tag_names: Sequence[str] | None = None
) -> DataFrame:
    """Return `(observation_id, tag)` for the observations of one source."""
    observation_ids = store.observations_of(source).selectExpr("id AS observation_id")
    return store.named_links(tag_names).join(observation_ids, "observation_id")


def get_severity_distribution(store: Store) -> DataFrame:
    severities = get_source_tags(store, VULNERABILITIES, SEVERITIES).distinct()
    return _count_by_value(severities, "tag", SEVERITIES).toDF(
        "position", "severity", "cve_count"
    )


def published_range(store: Store, source: str = VULNERABILITIES) -> DataFrame:
    publish_times = store.observations_of(source).select(
        instant("published_at").alias("published")
    )
    return publish_times.selectExpr(
        "min(published) AS earliest", "max(published) AS latest"
    )


def build_timeline(store: Store, source: str = VULNERABILITIES) -> DataFrame:
    """Rank a source's observations by ascending publish time, nulls last. Ties share a `position`."""
    observations = store.observations_of(source).select(
        F.col("id").alias("observation_id"),
        "title",
        instant("published_at").alias("published_at"),
    )
    nulls_last_key = F.coalesce(F.unix_micros("published_at"), F.lit(2**63 - 1))
    ranked_df = rank(
        observations.withColumn("moment", nulls_last_key),
        "moment",
        "observation_id",
        "position",
    )
    return ranked_df.drop("moment").orderBy("position", "observation_id")


def other_tag_detail(store: Store) -> DataFrame:
    """Return all tag links other than severities and `cve`, with each observation's title and source."""
    links = store.named_links().where(~F.col("tag").isin(CVE_TAG, *SEVERITIES))
    observations = store.sourced_observations().selectExpr(
        "id AS observation_id", "source", "title"
    )
    return observations.join(links, "observation_id")


def other_tag_frequency(store: Store) -> DataFrame:
    return _count_tag_mentions(other_tag_detail(store)).orderBy(
        F.desc("mentions"), "tag"
    )


def reputation_detail(store: Store) -> DataFrame:
    """Return one row per reputation lookup and tag. Untagged lookups are kept with a null tag."""
    lookups = store.observations_of(REPUTATION).selectExpr(
        "id AS observation_id", "title", "url"
    )
    return lookups.join(store.named_links(), "observation_id", "left")


def run_matrix(store: Store, sources: Sequence[str] = BUILT_IN_SOURCES) -> DataFrame:
    """Count observations per collection time, pivoted into one column per listed source and one for all others."""
    source_col = F.col("source")
    source_counts = [F.count_if(source_col == name).alias(name) for name in sources]
    other_count = F.count_if(~source_col.isin(*sources)).alias("other_sources")
    return (
        store.sourced_observations()
        .groupBy("collected_at")
        .agg(*source_counts, other_count)
    )


def exploratory_report(store: Store, output_dir: str) -> DataFrame:
    """Write the preview and four detail tables to `output_dir` and return metrics as `(section, label, figure)`.

    Where possible, metrics are computed from the detail tables instead of rescanning the store.
    """
    detail_tables = write_tables(
        {
            "preview": preview(store),
            "cve_timeline": build_timeline(store),
            "other_tag_detail": other_tag_detail(store),
            "reputation_detail": reputation_detail(store),
            "run_matrix": run_matrix(store),
        },
        output_dir,
    )
    coverage_df = detail_tables["run_matrix"].selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in EXPECTED_SOURCES]
    )
    published_range_df = detail_tables["cve_timeline"].selectExpr(
        "unix_seconds(min(published_at)) AS earliest",
        "unix_seconds(max(published_at)) AS latest",
    )
    sections = {
        "corpus": _unpivot_metrics(summarize_corpus(store)),
        "coverage": _unpivot_metrics(coverage_df),
        "severity": get_severity_distribution(store).drop("position"),
        "published": _unpivot_metrics(published_range_df),
        "other_tags": _count_tag_mentions(detail_tables["other_tag_detail"]),
        "runs": _unpivot_metrics(
            detail_tables["run_matrix"].selectExpr("count(*) AS collection_times")
        ),
    }
    section_dfs = [
        df.select(F.lit(name), "*").toDF("section", "label", "figure")
        for name, df in sections.items()
    ]
    return reduce(DataFrame.union, section_dfs)


def _count_tag_mentions(links: DataFrame) -> DataFrame:
    return links.groupBy("tag").agg(F.count("*").alias("mentions"))


def _count_by_value(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return `(position, column, count)` for each of `values` in order, with a count of 0 for missing values."""
    count_map = F.create_map(
        *[
            expr
            for value in values
            for expr in (F.lit(value), F.count_if(F.col(column) == value))
        ]
    )
    counts_df = (
        df.where(F.col(column).isin(*values))
        .agg(count_map.alias("counts"))
        .select(F.posexplode("counts"))
    )
    return counts_df.selectExpr(
        "pos + 1 AS position", f"key AS {column}", "value AS count"
    )


def _unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.unpivot([], metrics_df.columns, "label", "figure")
