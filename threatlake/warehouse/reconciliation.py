"""Reconciliation of the materialized fact tables against the registered views, which are always up to date."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.identity import row_hash
from threatlake.scratch import as_table
from threatlake.sources.tables import read_or_empty
from threatlake.store import Store
from threatlake.store.derived import UpsertTable
from threatlake.warehouse.facts import FactTables, count_mismatched_rows
from threatlake.warehouse.star import relation

log = logging.getLogger(__name__)

_FACT_TABLES = ("fact_observations", "fact_observation_tags")
_DAILY_GROUP_KEYS = ["source_key", "collected_date_key"]
_DIFFERENCES_SCHEMA = "fact string, observation_key bigint, rows bigint"


def compute_daily_totals(facts: FactTables, store: Store | None = None) -> DataFrame:
    """Compute counts and a `checksum` per source and collection date, scanning each fact's table and view once.

    Uses views over `store` if it is given, and the registered views otherwise.
    """
    totals_dfs = []
    for name in _FACT_TABLES:
        view_df = _resolve_view(facts, name, store)
        tag_count = F.col("tag_count") if "tag_count" in view_df.columns else F.lit(0)
        agg_exprs = (
            F.count("*").alias("rows"),
            F.count_if(tag_count > 0).alias("tagged"),
            F.sum(tag_count).alias("tag_count_sum"),
            F.sum(row_hash(view_df.columns).cast("decimal(20, 0)")).alias("checksum"),
        )
        for df, is_view in ((facts.table(name), False), (view_df, True)):
            totals_dfs.append(
                df.groupBy(*_DAILY_GROUP_KEYS)
                .agg(*agg_exprs)
                .withColumns({"fact": F.lit(name), "is_view": F.lit(is_view)})
            )
    return as_table(reduce(DataFrame.union, totals_dfs))


def report_differences(
    facts: FactTables, store: Store | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Write table/view mismatch counts to `fact_differences` and return them as `(fact, observation_key, rows)`.

    The row-level comparison runs only for dates whose daily totals differ. Pass the result of `compute_daily_totals`
    as `totals` to avoid recomputing it.
    """
    totals = compute_daily_totals(facts, store) if totals is None else totals
    date_col = F.col("collected_date_key").cast("string")
    sign = F.expr("if(is_view, -1, 1)")
    deltas_df = totals.groupBy("fact", *_DAILY_GROUP_KEYS).agg(
        *(F.sum(sign * F.col(c)).alias(c) for c in ("rows", "checksum"))
    )
    mismatched_dates_df = (
        deltas_df.where("rows != 0 OR checksum != 0")
        .groupBy("fact")
        .agg(F.collect_set(date_col))
    )
    diff_dfs = [read_or_empty(facts.spark, _DIFFERENCES_SCHEMA)]
    for name, dates in mismatched_dates_df.collect():
        date_filter = date_col.isin(dates) | date_col.isNull()
        diff_df = count_mismatched_rows(
            facts.table(name).where(date_filter),
            _resolve_view(facts, name, store).where(date_filter),
        )
        diff_dfs.append(diff_df.select(F.lit(name).alias("fact"), "*"))
    report_table = UpsertTable(
        facts.spark,
        f"{facts.path}/fact_differences",
        _DIFFERENCES_SCHEMA,
        ["fact", "observation_key"],
    )
    report_table.replace(reduce(DataFrame.union, diff_dfs))
    if not (report_df := report_table.read()).isEmpty():
        log.warning("the fact tables differ from the views; see %s", report_table.path)
    return report_df


def link_counts(facts: FactTables) -> DataFrame:
    """Snapshot the tag link counts per source and collection date. Later refreshes do not affect the result."""
    return as_table(
        _aggregate_daily_counts(
            facts.table("fact_observation_tags"), "count(*) AS links"
        )
    )


def compare_daily_counts(
    facts: FactTables, baseline_counts: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compare table and view counts per source and collection date, and count links added since `baseline_counts`.

    The baseline is an earlier `link_counts` snapshot. Pass `totals` to reuse the result of `compute_daily_totals`.
    """
    spark, totals = facts.spark, (
        compute_daily_totals(facts) if totals is None else totals
    )
    observations, links = (totals.where(F.col("fact") == name) for name in _FACT_TABLES)
    count_dfs = [
        observations.where("NOT is_view").selectExpr(
            *_DAILY_GROUP_KEYS, "rows AS observations", "tagged", "tag_count_sum"
        ),
        links.where("NOT is_view").selectExpr(*_DAILY_GROUP_KEYS, "rows AS links"),
        baseline_counts.withColumnRenamed("links", "earlier"),
        observations.where("is_view").selectExpr(
            *_DAILY_GROUP_KEYS, "rows AS view_observations"
        ),
        links.where("is_view").selectExpr(*_DAILY_GROUP_KEYS, "rows AS view_links"),
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, _DAILY_GROUP_KEYS, "full"), count_dfs
    ).fillna(0)
    return joined_df.join(spark.table("dim_source"), "source_key").selectExpr(
        *(
            "source_name",
            "collected_date_key",
            "observations",
            "tagged",
            "links",
            "tag_count_sum",
        ),
        *("links - earlier AS backfilled_links", "view_observations", "view_links"),
    )


def _resolve_view(facts: FactTables, name: str, store: Store | None) -> DataFrame:
    return facts.spark.table(name) if store is None else relation(store, name)


def _aggregate_daily_counts(df: DataFrame, *count_exprs: str) -> DataFrame:
    return df.groupBy(*_DAILY_GROUP_KEYS).agg(*map(F.expr, count_exprs))
