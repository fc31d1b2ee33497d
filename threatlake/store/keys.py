"""Audit the keys table against the observations it is derived from, and rebuild it.

Ingestion deduplicates against the keys table alone. If partition files are restored or deleted manually, the two
go out of sync: an item with a missing key would be duplicated, and an item with a stale key never re-ingested.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.scratch import checkpoint
from threatlake.sources.data_files import is_from_files
from threatlake.store import layout
from threatlake.store.layout import DAY, KEYS, SCHEMAS, WITHDRAWN
from threatlake.store.lease import sole_writer
from threatlake.store.rewrite import RewriteTransaction, is_day_partitioned, rewriting
from threatlake.store.tables import Store
from threatlake.store.writer import update_id_high_water_mark


def audit_keys(store: Store) -> DataFrame:
    """Return `(collected_date, items, missing_keys, stale_keys)`, where `items` counts stored and withdrawn items.

    A key is valid if its hash, id and day all match. The comparison needs a single shuffle of these three columns.
    """
    key_columns = SCHEMAS[KEYS].names
    items_df = (
        store.table("observations", DAY)
        .select(key_columns)
        .union(store.table(WITHDRAWN).select(key_columns))
    )
    combined_df = items_df.selectExpr(*key_columns, "true AS is_item").union(
        store.keys().selectExpr(*key_columns, "false")
    )
    comparison_df = combined_df.groupBy(*key_columns).agg(
        F.expr("bool_or(is_item) AS stored"), F.expr("bool_or(NOT is_item) AS keyed")
    )
    return comparison_df.groupBy(DAY).agg(
        F.expr("count_if(stored) AS items"),
        F.expr("count_if(NOT keyed) AS missing_keys"),
        F.expr("count_if(NOT stored) AS stale_keys"),
    )


def repair_keys(store: Store) -> DataFrame:
    """Rebuild the keys under the writer lease if `audit_keys` finds a mismatch, and return the audit result.

    The new keys are committed atomically. Ids of stale keys are not reused, since facts may still reference them.
    """
    with sole_writer(store) as locked_store, rewriting(
        locked_store, "rekeying"
    ) as rewrite:
        locked_store.index_flat_files()
        audit_df = checkpoint(audit_keys(locked_store))
        if not audit_df.where("missing_keys + stale_keys > 0").isEmpty():
            update_id_high_water_mark(locked_store, "observations")
            _replace_keys(rewrite)
    return audit_df


def _replace_keys(rewrite: RewriteTransaction) -> None:
    """Rebuild keys from partitioned files only. Flat-file keys are tied to a version of those files, so never stale."""
    store = rewrite.store
    partitioned_uris = [
        file.uri for file in store.files("observations") if is_day_partitioned(file.uri)
    ]
    observations_df = store.table("observations", DAY, "file").where(
        is_from_files(partitioned_uris, "file")
    )
    rewrite.take(KEYS, [file.uri for file in store.files(KEYS)])
    rewrite.put(
        KEYS,
        layout.repartition_for_write(
            KEYS, layout.conform_to_storage_schema(KEYS, observations_df)
        ),
    )
