"""Materialized fact tables, for stores that are too large to recompute the fact views on every query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import files
from threatlake.functions.identity import row_hash
from threatlake.operators.history import BatchKeys, filter_matching
from threatlake.scratch import as_table, short_lived_tables
from threatlake.session import run_concurrently
from threatlake.sources.data_files import (
    FILE_PATH,
    DataFile,
    ProcessedFileLog,
    is_from_files,
)
from threatlake.sources.tables import read_or_empty, table_path
from threatlake.store import Store
from threatlake.store.layout import WITHDRAWN
from threatlake.store.lease import Lease, claimed, staged
from threatlake.store.writer import get_first_uncommitted_id
from threatlake.warehouse import swaps
from threatlake.warehouse.star import relation

_OBSERVATION_KEY = "observation_key"
_COMMON_SCHEMA = f"{_OBSERVATION_KEY} bigint, source_key bigint, published_date_key date, collected_date_key date"
_SCHEMAS = {
    "fact_observations": f"{_COMMON_SCHEMA}, title string, url string, external_id string, tag_count bigint",
    "fact_observation_tags": f"{_COMMON_SCHEMA}, tag_key bigint",
}
_PRIMARY_KEYS = {
    "fact_observations": [_OBSERVATION_KEY],
    "fact_observation_tags": [_OBSERVATION_KEY, "tag_key"],
}
# Store tables whose new files can change already loaded facts, mapped to their observation id column.
_CHANGES = {"observation_tags": "observation_id", WITHDRAWN: "id"}


@dataclass(frozen=True)
class FactTables:
    """Materializes both fact views as plain Parquet tables under `path`, partitioned by `collected_month`.

    Incremental loads track the observation id rather than the collection time, so late-arriving rows still reach
    their original month's partition. Tag links added after an observation was loaded, and withdrawals, are detected
    from the store's new files. Only the files containing the affected facts are rewritten (`warehouse.swaps`).
    """

    spark: SparkSession
    path: str

    def table(self, name: str, collected: tuple[date, date] | None = None) -> DataFrame:
        """Read a fact table, optionally limited to the inclusive `collected` date range using partition pruning."""
        df = swaps.read(self.spark, self.path, name, _schema_with_month(name))
        if collected is None:
            return df
        partition_filter = F.col("collected_month").between(
            *(day.replace(day=1) for day in collected)
        )
        return df.where(
            partition_filter & F.col("collected_date_key").between(*collected)
        )

    def loaded_through(self) -> int | None:
        """Return the high-water mark: the observation id up to which both tables are fully loaded."""
        return max(
            map(int, files.children(self.spark, f"{self.path}/_loaded_through")),
            default=None,
        )

    def refresh(self, store: Store, through_id: int | None = None) -> None:
        """Apply changes to already loaded observations, then load new ones, up to `through_id` if given.

        Any interrupted refresh is completed. Uncommitted appends are left for a later refresh. A concurrent
        refresh raises `StoreBusy`.
        """
        file_log = ProcessedFileLog(self.spark, f"{self.path}/_fact_inputs")
        with claimed(
            self.spark, self.path, "fact_writer"
        ) as lease, short_lived_tables():
            swaps.complete_pending_swap(self.path, lease)
            new_files = {
                name: table_files
                for name in _CHANGES
                if (table_files := file_log.unread(store.files(name)))
            }
            high_water_mark = self.loaded_through()
            if (
                new_files
                and (max_written_id := self._written_through(high_water_mark))
                is not None
            ):
                self._correct(
                    store,
                    lease,
                    as_table(
                        _read_changed_observation_ids(store, new_files).where(
                            F.col(_OBSERVATION_KEY) <= max_written_id
                        )
                    ),
                )
            self._load(store, lease, high_water_mark, through_id)
            file_log.note(
                [file for table_files in new_files.values() for file in table_files]
            )

    def daily_totals(self) -> DataFrame:
        """Return both tables' row counts, the undated observation count and the `tag_count` sum per collection date."""
        date_column = "collected_date_key"
        observations = self.table("fact_observations").selectExpr(
            date_column, "false AS is_link", "published_date_key", "tag_count"
        )
        links = self.table("fact_observation_tags").selectExpr(
            date_column, "true", "NULL", "0"
        )
        return (
            observations.union(links)
            .groupBy(date_column)
            .agg(
                F.expr("count_if(NOT is_link) AS observations"),
                F.expr("count_if(is_link) AS links"),
                F.expr(
                    "count_if(NOT is_link AND published_date_key IS NULL) AS undated"
                ),
                F.sum("tag_count").alias("tag_count_sum"),
            )
        )

    def _stored(self, name: str) -> DataFrame:
        """Read a table directly from its directory, adding a `file` column with each row's file path."""
        path = table_path(self.path, name)
        file_col = F.col(FILE_PATH) if files.exists(self.spark, path) else F.lit("")
        return read_or_empty(self.spark, _schema_with_month(name), path).withColumn(
            "file", file_col
        )

    def _written_through(self, high_water_mark: int | None) -> int | None:
        """Return the highest id written, which can exceed the high-water mark after an interrupted refresh."""
        keys_df = reduce(
            DataFrame.union,
            [self._stored(name).select(_OBSERVATION_KEY) for name in _SCHEMAS],
        )
        max_new_id = (
            keys_df.where(_build_incremental_filter(high_water_mark))
            .agg(F.max(_OBSERVATION_KEY))
            .first()[0]
        )
        return high_water_mark if max_new_id is None else max_new_id

    def _correct(self, store: Store, lease: Lease, affected_keys: DataFrame) -> None:
        """Sync the affected observations' facts with the views, rewriting only files that hold changed observations."""
        if affected_keys.isEmpty():
            return
        batch_keys = BatchKeys(affected_keys)
        expected_facts = _compute_expected_facts(store, batch_keys)
        columns = {name: df.columns for name, df in expected_facts.items()}
        stored_hashes = _hash_fact_rows(
            {name: self._stored(name) for name in _SCHEMAS}, columns, "file"
        )
        affected_hashes = as_table(
            filter_matching(stored_hashes, _OBSERVATION_KEY, batch_keys)
        )
        changed_keys = as_table(
            count_mismatched_rows(
                affected_hashes, _hash_fact_rows(expected_facts, columns)
            ).select(_OBSERVATION_KEY)
        )
        if changed_keys.isEmpty():
            return
        stale_files = [
            row.file
            for row in affected_hashes.join(changed_keys, _OBSERVATION_KEY)
            .select("file")
            .distinct()
            .collect()
        ]

        def rewrite_files(name: str, output_dir: str) -> None:
            unchanged_df = (
                self._stored(name)
                .where(is_from_files(stale_files, "file"))
                .join(changed_keys, _OBSERVATION_KEY, "left_anti")
            )
            merged_df = (
                expected_facts[name]
                .join(changed_keys, _OBSERVATION_KEY, "left_semi")
                .union(unchanged_df.select(expected_facts[name].columns))
            )
            _write(name, merged_df.repartitionByRange(_OBSERVATION_KEY), output_dir)

        with swaps.swapping(self.path, lease, stale_files) as staging_dir:
            run_concurrently(
                self.spark,
                *(partial(rewrite_files, name, staging_dir) for name in _SCHEMAS),
            )

    def _load(
        self,
        store: Store,
        lease: Lease,
        high_water_mark: int | None,
        through_id: int | None,
    ) -> None:
        """Load new observations. All filters are on the id, so Parquet statistics can skip older data."""
        pending_keys = store.observations.selectExpr(f"id AS {_OBSERVATION_KEY}").where(
            _build_incremental_filter(high_water_mark)
        )
        if through_id is not None:
            pending_keys = pending_keys.where(F.col(_OBSERVATION_KEY) <= through_id)
        if (first_uncommitted_id := get_first_uncommitted_id(store)) is not None:
            pending_keys = pending_keys.where(
                F.col(_OBSERVATION_KEY) < first_uncommitted_id
            )
        max_id = pending_keys.agg(F.max(_OBSERVATION_KEY)).first()[0]
        if max_id is None:
            return
        load_filter = f"{_build_incremental_filter(high_water_mark)} AND {_OBSERVATION_KEY} <= {max_id}"

        def write_missing_rows(name: str, output_dir: str) -> None:
            existing_df = self._stored(name).where(load_filter)
            _write(
                name,
                relation(store, name)
                .where(load_filter)
                .join(existing_df, _PRIMARY_KEYS[name], "left_anti"),
                output_dir,
            )

        with staged(self.spark, self.path, lease) as staging_dir:
            run_concurrently(
                self.spark,
                *(partial(write_missing_rows, name, staging_dir) for name in _SCHEMAS),
            )
        files.touch(self.spark, f"{self.path}/_loaded_through/{max_id}")


def count_mismatched_rows(table_df: DataFrame, view_df: DataFrame) -> DataFrame:
    """Count rows found on only one side, as `(observation_key, rows)`. Compares hashes to avoid shuffling text."""
    hash_col = row_hash(view_df.columns).alias("row")
    table_hashes, view_hashes = (
        df.select(_OBSERVATION_KEY, hash_col, F.lit(sign).alias("sign"))
        for df, sign in ((table_df, 1), (view_df, -1))
    )
    diff_df = (
        table_hashes.union(view_hashes)
        .groupBy(_OBSERVATION_KEY, "row")
        .agg(F.abs(F.sum("sign")).alias("rows"))
    )
    return (
        diff_df.where("rows > 0")
        .groupBy(_OBSERVATION_KEY)
        .agg(F.sum("rows").alias("rows"))
    )


def _compute_expected_facts(
    store: Store, observation_ids: BatchKeys
) -> dict[str, DataFrame]:
    """Compute both facts for the given observations, scanning the store's observations and tag links once each."""
    unused_columns = (
        "summary",
        "raw_json",
        "content_hash",
        "published_at",
        "collected_at",
    )
    filtered_tables = {
        "observations": as_table(
            filter_matching(
                store.dated_observations.drop(*unused_columns), "id", observation_ids
            )
        ),
        "observation_tags": as_table(
            filter_matching(store.links, "observation_id", observation_ids)
        ),
    }
    return {
        name: as_table(relation(store, name, **filtered_tables)) for name in _SCHEMAS
    }


def _hash_fact_rows(
    facts: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]],
    *extra_columns: str,
) -> DataFrame:
    """Union both facts into one narrow DataFrame, replacing each fact's `columns` with a row hash."""
    hashed_dfs = [
        df.select(
            _OBSERVATION_KEY,
            F.lit(name).alias("fact"),
            row_hash(columns[name]).alias("digest"),
            *extra_columns,
        )
        for name, df in facts.items()
    ]
    return reduce(DataFrame.union, hashed_dfs)


def _read_changed_observation_ids(
    store: Store, new_files: Mapping[str, Sequence[DataFile]]
) -> DataFrame:
    """Return the distinct observation ids referenced by the given files of the `_CHANGES` tables."""
    id_dfs = [
        store.table(name, "file")
        .where(is_from_files([file.uri for file in table_files], "file"))
        .select(_CHANGES[name])
        for name, table_files in new_files.items()
    ]
    return reduce(DataFrame.union, id_dfs).toDF(_OBSERVATION_KEY).distinct()


def _write(name: str, df: DataFrame, output_dir: str) -> None:
    with_month_df = df.withColumn(
        "collected_month", F.trunc("collected_date_key", "month")
    )
    sorted_df = with_month_df.sortWithinPartitions("collected_month", _OBSERVATION_KEY)
    sorted_df.write.partitionBy("collected_month").parquet(table_path(output_dir, name))


def _schema_with_month(name: str) -> str:
    return f"{_SCHEMAS[name]}, collected_month date"


def _build_incremental_filter(high_water_mark: int | None) -> str:
    return (
        "true" if high_water_mark is None else f"{_OBSERVATION_KEY} > {high_water_mark}"
    )
