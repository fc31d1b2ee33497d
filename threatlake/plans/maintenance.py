"""Store maintenance jobs: retraction, compaction, key repair and export.

Changes are applied to a working copy. Pass the data directory as `work_dir` to modify the store in place.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.schemas import STORE_TABLES
from threatlake.scratch import resolve_work_dir
from threatlake.store import Store, compaction, dump
from threatlake.store.keys import repair_keys
from threatlake.store.layout import DAY, WITHDRAWN
from threatlake.store.retraction import FALSE_POSITIVE_TAG, retract
from threatlake.warehouse import reconciliation
from threatlake.warehouse.facts import FactTables


def observation_retraction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tag: str = FALSE_POSITIVE_TAG,
) -> DataFrame:
    """Retract false positives from the store and its fact tables. Returns retracted and remaining counts per day.

    Any remaining mismatches between the fact tables and the views are logged and written to `fact_differences`.
    """
    store = Store.working_copy(spark, data_dir, work_dir)
    facts = FactTables(spark, store.path)
    facts.refresh(store)
    retract(store, tag)
    facts.refresh(store)
    reconciliation.report_differences(facts, store)
    retracted_by_day = store.table(WITHDRAWN).groupBy(
        F.col(DAY).alias("collected_date_key")
    )
    counts_df = retracted_by_day.agg(
        F.count("*").alias("withdrawn"), F.sum("links").alias("withdrawn_links")
    )
    return counts_df.join(
        facts.daily_totals().drop("undated"), "collected_date_key", "full"
    ).fillna(0)


def store_reorganization(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the store into a few sorted files per day. Returns daily row counts and file counts before and after."""
    store = Store.working_copy(spark, data_dir, work_dir)
    file_counts_before = compaction.count_files_per_day(store)
    compaction.compact(store)
    return compaction.build_daily_report(store, file_counts_before)


def key_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the deduplication keys and rebuild them if needed. Returns daily item, missing and stale key counts."""
    return repair_keys(Store.working_copy(spark, data_dir, work_dir))


def store_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the store's four tables as CSV to `work_dir`. Returns the row count read back for each non-empty table."""
    output_dir = resolve_work_dir(spark, work_dir, "dump")
    dump.export_dump(Store(spark, data_dir), output_dir)
    table_name_dfs = [
        dump.read_dump(spark, output_dir, name).select(F.lit(name).alias("table_name"))
        for name in STORE_TABLES
    ]
    return (
        reduce(DataFrame.union, table_name_dfs)
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )
