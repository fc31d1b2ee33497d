"""Repair constraint violations in a manually edited store by writing a clean copy and quarantining invalid rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators.skew import prepare_for_skew_join
from threatlake.schemas import STORE_TABLES
from threatlake.scratch import as_table
from threatlake.store.audit import audit_constraints
from threatlake.store.derived import write_tables
from threatlake.store.layout import WITHDRAWN
from threatlake.store.tables import Store


def repair_store(store: Store, output_dir: str) -> DataFrame:
    """Write a consistent copy of the store to a new directory, with removed rows saved in full under `quarantine`.

    Rows are deduplicated by name or content hash, keeping the lowest id, and source and tag references are remapped
    to that id. Observations without a source and links without an observation or tag are removed. Withdrawn
    observations remain withdrawn in the copy.

    Returns `(table_name, row_key, reason, kept_id)` for the quarantined rows, where `reason` is `duplicate` or `orphan`.
    """
    sources, tags = (
        as_table(_with_survivor_id(df, "name")) for df in (store.sources, store.tags)
    )
    with_source_df = store.observations.join(
        sources.selectExpr("id AS source_id", "kept_id AS source"), "source_id", "left"
    )
    id_map_df = as_table(
        _with_survivor_id(
            with_source_df.where("source IS NOT NULL").select("id", "content_hash"),
            "content_hash",
        )
    )
    observations = with_source_df.join(
        id_map_df.where("id != kept_id").drop("content_hash"), "id", "left"
    )
    links = (
        store.links.distinct()
        .join(tags.selectExpr("id AS tag_id", "kept_id AS tag"), "tag_id", "left")
        .join(
            id_map_df.where("id = kept_id").selectExpr(
                "id AS observation_id", "true AS stays"
            ),
            "observation_id",
            "left",
        )
        .withColumn("kept_id", F.lit(None).cast("bigint"))
    )

    duplicate_reason = F.when(F.col("id") != F.col("kept_id"), "duplicate")
    flagged_tables = {
        "sources": sources.withColumn("reason", duplicate_reason),
        "tags": tags.withColumn("reason", duplicate_reason),
        "observations": observations.withColumn(
            "reason", F.when(F.isnull("source"), "orphan").otherwise(duplicate_reason)
        ),
        "observation_tags": links.withColumn(
            "reason", F.when(F.isnull("tag") | F.isnull("stays"), "orphan")
        ),
    }
    valid_tables = {
        name: df.where("reason IS NULL") for name, df in flagged_tables.items()
    }
    valid_tables["observations"] = valid_tables["observations"].withColumn(
        "source_id", F.col("source")
    )
    valid_tables["observation_tags"] = (
        valid_tables["observation_tags"]
        .selectExpr("observation_id", "tag AS tag_id")
        .distinct()
    )
    write_tables(
        {
            name: df.select(STORE_TABLES[name].names)
            for name, df in valid_tables.items()
        },
        output_dir,
    )
    if store.files(WITHDRAWN):
        Store(store.spark, output_dir).append(WITHDRAWN, store.table(WITHDRAWN))

    invalid_tables = {
        name: df.where("reason IS NOT NULL") for name, df in flagged_tables.items()
    }
    to_quarantine = {
        name: df.select(*STORE_TABLES[name].names, "reason", "kept_id")
        for name, df in invalid_tables.items()
    }
    quarantine_tables = write_tables(to_quarantine, f"{output_dir}/quarantine")
    if (
        violations := audit_constraints(Store(store.spark, output_dir))
        .where("violations > 0")
        .collect()
    ):
        raise ValueError(
            f"the copy in {output_dir} still breaks rules that no repair covers: {violations}"
        )
    return reduce(
        DataFrame.union,
        [_build_removal_report(name, df) for name, df in quarantine_tables.items()],
    )


def _with_survivor_id(df: DataFrame, unique_key: str) -> DataFrame:
    duplicates_df = (
        df.groupBy(unique_key)
        .agg(F.min("id").alias("kept_id"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    return df.join(
        prepare_for_skew_join(duplicates_df.drop("rows")), unique_key, "left"
    ).withColumn("kept_id", F.ifnull("kept_id", "id"))


def _build_removal_report(table_name: str, removed_df: DataFrame) -> DataFrame:
    row_key = F.concat_ws(
        ",", *(["id"] if "id" in removed_df.columns else STORE_TABLES[table_name].names)
    )
    return removed_df.select(
        F.lit(table_name).alias("table_name"),
        row_key.alias("row_key"),
        "reason",
        "kept_id",
    )
