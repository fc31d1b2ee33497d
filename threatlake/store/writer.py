"""Appends that enforce the store's constraints: unique names, hashes and ids, and no observation without its links.

Parquet enforces none of these, so each append first filters out existing rows. This also makes every
function here safe to retry after a failure at any point. `appending` acquires the writer lease itself;
the other functions expect the store yielded by `lease.sole_writer`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from threatlake import files
from threatlake.functions.tagging import distinct_tags
from threatlake.functions.times import truncate_to_seconds
from threatlake.operators.history import prefilter_history
from threatlake.operators.skew import first_per_key, prepare_for_skew_join
from threatlake.schemas import ITEM_SCHEMA
from threatlake.scratch import checkpoint
from threatlake.session import run_concurrently
from threatlake.store.layout import WITHDRAWN
from threatlake.store.lease import sole_writer, staged
from threatlake.store.tables import Store

# Type assigned to a source that delivered records but was never declared.
UNKNOWN_SOURCE_TYPE = "unknown"

# The foreign key (table, column) that references each table's ids. Manual deletes can leave orphaned ids there.
_ID_REFERENCES = {
    "sources": ("observations", "source_id"),
    "tags": ("observation_tags", "tag_id"),
    "observations": ("observation_tags", "observation_id"),
}

_LOAD_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("run_id", LongType()),
        StructField("source_name", StringType()),
        StructField("content_hash", StringType()),
        StructField("collected_at", TimestampType()),
        *ITEM_SCHEMA,
    ]
)


def register_sources(store: Store, starts: DataFrame) -> None:
    """Insert new sources from the `collector_runs` rows in `starts`, using the attributes of their earliest run."""
    unregistered_runs = starts.join(
        store.sources.selectExpr("name AS source_name"), "source_name", "left_anti"
    )
    new_sources = first_per_key(
        unregistered_runs, ["source_name"], [F.asc_nulls_last("run_id"), "started_at"]
    ).select(
        F.col("source_name").alias("name"),
        F.col("source_type").alias("type"),
        F.col("source_url").alias("url"),
        truncate_to_seconds("started_at").alias("added_at"),
    )
    _append_with_ids(store, "sources", new_sources)


def add_tags(store: Store, df: DataFrame) -> None:
    """Insert the names in the `tag` column that are not yet in the `tags` table."""
    _append_with_ids(
        store,
        "tags",
        df.selectExpr("tag AS name").distinct().join(store.tags, "name", "left_anti"),
    )


def add_links(store: Store, links: DataFrame) -> None:
    """Link observations to tags by name. `links` must hold distinct `(observation_id, tag)` pairs not yet linked."""
    add_tags(store, links)
    store.append(
        "observation_tags", _join_lookup_id(links, store.tags, "tag", "tag_id")
    )


@contextmanager
def appending(
    store: Store,
    records: DataFrame,
    order: Sequence[str],
    starts: DataFrame | None = None,
    all_declared: bool = False,
) -> Iterator[DataFrame]:
    """Append the new records (see `Store.unseen`) with their tags, and yield the inserted rows.

    Ids increase across loads and follow `order` within each file of a load, but are not consecutive. Sources
    in `starts` are registered as declared there; any other new source gets `UNKNOWN_SOURCE_TYPE`. If
    `all_declared` is true, `starts` is assumed to cover every source and the scan for undeclared ones is skipped.

    Rows are assigned ids and staged in a load directory, then committed to the tables, links before
    observations, so a reader never sees an observation without its tags. The load stays open until the
    `with` block exits. Any load left open by an earlier call is committed first and its rows are also yielded,
    so results derived in the block, such as run statistics, are the same after a crash.
    """
    spark = store.spark
    with sole_writer(store) as store:
        interrupted_loads = _list_open_loads(spark, store.path)
        for load_path in interrupted_loads:
            _commit_load(
                store,
                spark.read.schema(_LOAD_SCHEMA).parquet(load_path),
                starts,
                resuming=True,
            )

        store.index_flat_files()
        tasks = partial(store.unseen, records, order), partial(
            _generate_id, store, "observations"
        )
        new_records, id_expr = run_concurrently(spark, *tasks)
        records_with_ids = (
            new_records.sortWithinPartitions(*order)
            .withColumn("id", id_expr)
            .select(*_LOAD_SCHEMA.names)
        )
        load_dir = files.ManagedDirectory(spark, f"{store.path}/_loads", "load")
        with staged(spark, store.path, store.lease) as staging_dir:
            staged_path = staging_dir + load_dir.path.removeprefix(store.path)
            records_with_ids.write.parquet(staged_path)
            files.touch(spark, f"{staged_path}/_WRITTEN")
        load_df = spark.read.schema(_LOAD_SCHEMA).parquet(load_dir.path)
        _commit_load(store, load_df, starts, resuming=False, all_declared=all_declared)

        yield spark.read.schema(_LOAD_SCHEMA).parquet(*interrupted_loads, load_dir.path)

        store.lease.check()
        for load_path in (*interrupted_loads, load_dir.path):
            files.touch(spark, f"{load_path}/_CLOSED")
        load_dir.remove()


def get_first_uncommitted_id(store: Store) -> int | None:
    """Return the lowest id of any in-progress or interrupted append. Rows from this id onward may still be missing."""
    load_paths = [
        path
        for root in (store.base, store.path)
        if root
        for path in _list_open_loads(store.spark, root)
    ]
    return (
        store.spark.read.schema(_LOAD_SCHEMA)
        .parquet(*load_paths)
        .agg(F.min("id"))
        .first()[0]
        if load_paths
        else None
    )


def _list_open_loads(spark: SparkSession, root: str) -> list[str]:
    load_paths = [
        f"{root}/_loads/{name}" for name in files.children(spark, f"{root}/_loads")
    ]
    written_paths = [
        path for path in load_paths if files.exists(spark, f"{path}/_WRITTEN")
    ]
    return [
        path for path in written_paths if not files.exists(spark, f"{path}/_CLOSED")
    ]


def _commit_load(
    store: Store,
    load_df: DataFrame,
    starts: DataFrame | None,
    resuming: bool,
    all_declared: bool = False,
) -> None:
    if resuming:
        load_df = load_df.join(store.table(WITHDRAWN), "id", "left_anti")
    links = load_df.select(
        F.col("id").alias("observation_id"),
        F.explode(distinct_tags("tags")).alias("tag"),
    )
    source_runs = load_df.selectExpr(
        "bigint(NULL) AS run_id",
        "source_name",
        f"'{UNKNOWN_SOURCE_TYPE}' AS source_type",
        "'' AS source_url",
        "collected_at AS started_at",
    )
    if starts is not None:
        starts = starts.select(*source_runs.columns)
        source_runs = starts if all_declared else source_runs.union(starts)
    run_concurrently(
        store.spark,
        lambda: register_sources(store, source_runs),
        lambda: add_tags(store, links),
    )

    links = _join_lookup_id(links, store.tags, "tag", "tag_id")
    observations = _join_lookup_id(load_df, store.sources, "source_name", "source_id")
    if resuming:
        join_keys = ["observation_id", "tag_id"]
        links = links.join(
            prefilter_history(store.links, links, join_keys), join_keys, "left_anti"
        )
        observations = observations.join(
            prefilter_history(store.observations.select("id"), load_df, ["id"]),
            "id",
            "left_anti",
        )
    store.append("observations", observations, links)


def _join_lookup_id(
    df: DataFrame, lookup_df: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    id_map_df = lookup_df.groupBy(F.col("name").alias(name_column)).agg(
        F.min("id").alias(id_column)
    )
    return df.join(prepare_for_skew_join(id_map_df), name_column)


def _append_with_ids(store: Store, table: str, df: DataFrame) -> None:
    df = checkpoint(df)
    if not df.isEmpty():
        store.append(table, df.withColumn("id", _generate_id(store, table)))


def _generate_id(store: Store, table: str) -> Column:
    return update_id_high_water_mark(store, table) + 1 + F.monotonically_increasing_id()


def update_id_high_water_mark(store: Store, table: str) -> int:
    """Persist and return the table's highest id among stored, withdrawn, referenced and previously recorded ids.

    The next call scans only above this mark, so Parquet statistics skip all but the rows added since, by any writer.
    Foreign keys are scanned last and only above the table's own ids, so only orphaned references are read.
    """
    spark = store.spark
    mark_path = f"{store.path}/_highest_id/{table}"
    referencing_table, foreign_key = _ID_REFERENCES[table]
    max_id = int(files.read(spark, mark_path) or 0)
    table_df = store.keys() if table == "observations" else store.table(table)
    for ids_df in (
        table_df.select("id"),
        store.table(referencing_table).select(F.col(foreign_key).alias("id")),
    ):
        max_row = ids_df.where(F.col("id") > max_id).orderBy(F.desc("id")).first()
        max_id = max_row.id if max_row else max_id
    files.write(spark, mark_path, str(max_id).encode())
    return max_id
