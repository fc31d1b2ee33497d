"""Permanently retract observations, such as those that analysts have tagged as false positives."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators.history import filter_matching
from threatlake.scratch import as_table, short_lived_tables
from threatlake.session import run_concurrently
from threatlake.store import layout
from threatlake.store.layout import DAY, KEYS, WITHDRAWN
from threatlake.store.lease import sole_writer
from threatlake.store.rewrite import RewriteTransaction, rewriting
from threatlake.store.tables import Store

FALSE_POSITIVE_TAG = "false positive"


def retract(store: Store, tag: str = FALSE_POSITIVE_TAG) -> None:
    """Delete the observations with the given tag from the store, along with all their links.

    Only files that contain affected rows are rewritten. Tombstones are written to the `withdrawn` table, which
    prevents the items from being re-ingested and their ids from being reused. All changes commit atomically, so
    the operation is idempotent and safe to retry after an interruption.
    """
    with sole_writer(store), rewriting(
        store, "retraction"
    ) as rewrite, short_lived_tables():
        tagged_ids = as_table(
            store.named_links([tag]).selectExpr("observation_id AS id").distinct()
        )
        link_counts = (
            filter_matching(store.links, "observation_id", tagged_ids)
            .groupBy(F.col("observation_id").alias("id"))
            .count()
        )
        tagged_df = filter_matching(
            store.table("observations", DAY), "id", tagged_ids
        ).join(link_counts, "id", "left")
        withdrawn_df = as_table(
            layout.conform_to_storage_schema(
                WITHDRAWN, tagged_df.withColumn("links", F.zeroifnull("count"))
            )
        )
        if not withdrawn_df.isEmpty():
            run_concurrently(
                store.spark,
                partial(rewrite.put, WITHDRAWN, withdrawn_df),
                partial(_delete_rows, rewrite, "observations", "id", withdrawn_df),
                partial(
                    _delete_rows,
                    rewrite,
                    "observation_tags",
                    "observation_id",
                    withdrawn_df,
                ),
            )


def _delete_rows(
    rewrite: RewriteTransaction, name: str, column: str, going: DataFrame
) -> None:
    matched_df = filter_matching(
        rewrite.store.table(name, "file").select(column, "file"),
        column,
        going.select("id"),
    )
    uris = [row.file for row in matched_df.select("file").distinct().collect()]
    existing_df = rewrite.take(name, uris)
    retained_df = existing_df.join(
        going.select(F.col("id").alias(column)), column, "left_anti"
    ).select(existing_df.columns)
    rewrite.put(name, layout.repartition_for_write(name, retained_df))
    if name == "observations" and (keys := rewrite.missing_keys(uris)) is not None:
        rewrite.put(KEYS, layout.repartition_for_write(KEYS, keys))
