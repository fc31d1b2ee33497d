"""The five standard trend queries over the star schema."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.times import year_month
from threatlake.scratch import checkpoint
from threatlake.session import run_concurrently
from threatlake.store import Store
from threatlake.store.derived import write_tables
from threatlake.vocabulary import REPUTATION
from threatlake.warehouse.facts import FactTables
from threatlake.warehouse.star import collected_between, relation


@dataclass(frozen=True)
class Trends:
    """Trend queries over two fact tables, either at their original grain or pre-aggregated.

    `daily` has the additive measures `observations` and `tagged`; `tagging` has the additive measure `links`.
    """

    dim_source: DataFrame
    dim_tag: DataFrame
    daily: DataFrame
    tagging: DataFrame

    @classmethod
    def of(cls, store: Store, collected: tuple[date, date] | None = None) -> "Trends":
        """Build trends directly from the store, optionally limited to the `collected` range of UTC dates (inclusive).

        Each query reads only the columns and the days that it needs.
        """
        filtered_inputs = collected_between(store, *collected) if collected else {}
        return cls._over(store, partial(relation, store, **filtered_inputs))

    @classmethod
    def of_tables(
        cls,
        store: Store,
        fact_tables: FactTables,
        collected: tuple[date, date] | None = None,
    ) -> "Trends":
        """Build trends from the materialized fact tables, as of their last refresh.

        Unlike `of`, this avoids joining tag links to observations.
        """
        return cls._over(store, partial(fact_tables.table, collected=collected))

    @classmethod
    def _over(cls, store: Store, load_fact: Callable[[str], DataFrame]) -> "Trends":
        return cls(
            relation(store, "dim_source"),
            relation(store, "dim_tag"),
            load_fact("fact_observations").selectExpr(
                "*", "1 AS observations", "int(tag_count > 0) AS tagged"
            ),
            load_fact("fact_observation_tags").selectExpr("*", "1 AS links"),
        )

    def rolled_up(self) -> "Trends":
        """Return a copy with both facts pre-aggregated and checkpointed, so each is computed once for all queries."""
        daily_df = self.daily.groupBy("source_key", "collected_date_key").agg(
            F.sum("observations").alias("observations"), F.sum("tagged").alias("tagged")
        )
        month_cols = [
            F.trunc(key, "month").alias(key)
            for key in ("published_date_key", "collected_date_key")
        ]
        tagging_df = self.tagging.groupBy("source_key", "tag_key", *month_cols).agg(
            F.sum("links").alias("links")
        )
        daily_df, tagging_df = run_concurrently(
            daily_df.sparkSession,
            partial(checkpoint, daily_df),
            partial(checkpoint, tagging_df),
        )
        return replace(self, daily=daily_df, tagging=tagging_df)

    def volume_by_source_day(self) -> DataFrame:
        return self._per_source_and_day(F.sum("observations").alias("observations"))

    def source_activity(self) -> DataFrame:
        return self._per_source_and_day(
            F.sum("observations").alias("total_observations"),
            F.sum("tagged").alias("tagged_observations"),
        )

    def severity_by_month(self) -> DataFrame:
        """Count CVEs by publication month and severity, excluding observations without a parseable publish date."""
        return _count_by_month(self._links_of("severity"), "published_date_key").toDF(
            "year_month", "severity", "cve_count"
        )

    def verdict_by_month(self, source_name: str = REPUTATION) -> DataFrame:
        """Count lookups by verdict and collection month, since a lookup has no publish date."""
        source_df = self.dim_source.where(F.col("source_name") == source_name)
        lookups_df = self._links_of("verdict").join(
            source_df, "source_key", "left_semi"
        )
        return _count_by_month(lookups_df, "collected_date_key").toDF(
            "year_month", "verdict", "domains"
        )

    def top_keywords(self) -> DataFrame:
        mentions_df = (
            self._links_of("keyword")
            .groupBy("tag_name")
            .agg(F.sum("links").alias("mentions"))
        )
        return mentions_df.orderBy(F.desc("mentions"), "tag_name")

    def _per_source_and_day(self, *measures: Column) -> DataFrame:
        grouped = self.daily.join(self.dim_source, "source_key").groupBy(
            "source_name", "collected_date_key"
        )
        return grouped.agg(*measures).orderBy("collected_date_key", "source_name")

    def _links_of(self, category: str) -> DataFrame:
        """Return the tag links in `category`, joined to the tag dimension.

        The semi join is pushed down below the fact's own join, so links in other categories are never shuffled.
        """
        tags_df = self.dim_tag.where(F.col("tag_category") == category)
        return self.tagging.join(tags_df, "tag_key", "left_semi").join(
            tags_df, "tag_key"
        )


def _count_by_month(links_df: DataFrame, date_col: str) -> DataFrame:
    """Count tag links by month and tag name, excluding those with a null date.

    Null dates are dropped after aggregation, because filtering on `date_col` first would parse every date twice.
    """
    return (
        links_df.groupBy(F.trunc(date_col, "month").alias("month"), "tag_name")
        .agg(F.expr(f"sum(links) FILTER (WHERE {date_col} IS NOT NULL)").alias("total"))
        .where("total > 0")
        .select(year_month("month").alias("year_month"), "tag_name", "total")
        .orderBy("year_month", "tag_name")
    )


# SQL expressions that map each trend to the long-format columns `(period, label, total, tagged)`.
_LONG_FORMAT_COLUMNS = {
    "volume_by_source_day": (
        "collected_date_key",
        "source_name",
        "observations",
        "NULL",
    ),
    "severity_by_month": ("year_month", "severity", "cve_count", "NULL"),
    "top_keywords": ("'all'", "tag_name", "mentions", "NULL"),
    "source_activity": (
        "collected_date_key",
        "source_name",
        "total_observations",
        "tagged_observations",
    ),
    "verdict_by_month": ("year_month", "verdict", "domains", "NULL"),
}


def trend_report(trends: Trends, output_dir: str) -> DataFrame:
    """Write each of the five trends as its own table under `output_dir` and return their union in long format."""
    trends = trends.rolled_up()
    written_tables = write_tables(
        {name: getattr(trends, name)() for name in _LONG_FORMAT_COLUMNS}, output_dir
    )
    return reduce(
        DataFrame.union,
        [
            written_tables[name].selectExpr(
                f"'{name}' AS report",
                f"string({period}) AS period",
                f"{label} AS label",
                f"{total} AS total",
                f"bigint({tagged}) AS tagged",
            )
            for name, (period, label, total, tagged) in _LONG_FORMAT_COLUMNS.items()
        ],
    )
