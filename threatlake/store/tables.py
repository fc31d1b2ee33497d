"""The observation store: four Parquet tables in one directory, whose rows are appended but never updated."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import files
from threatlake.functions.tagging import level_number
from threatlake.operators.history import (
    is_broadcastable,
    lookup_by_values,
    filter_matching,
    prefilter_history,
)
from threatlake.operators.skew import first_per_key
from threatlake.schemas import STORE_TABLES
from threatlake.scratch import resolve_work_dir
from threatlake.session import run_concurrently
from threatlake.sources.data_files import DataFile, list_data_files
from threatlake.sources.tables import read_or_empty, table_path
from threatlake.store import layout
from threatlake.store.layout import (
    DAY,
    KEYS,
    SCHEMAS,
    WITHDRAWN,
    TableLocation,
    RewriteLog,
)
from threatlake.store.lease import Lease, staged


@dataclass(frozen=True)
class Store:
    """The `sources`, `tags`, `observations` and `observation_tags` tables under `path`; missing tables read as empty.

    If `base` is set, this is a zero-copy working copy of the store in that directory: it reads from both locations
    and writes only under `path`. Every read lists the files again, so it sees all committed appends. Concurrent
    writers are rejected (see `store.lease`). A base store must not be written to while one of its working copies is
    being written to. See `store.layout` for the directory structure.
    """

    spark: SparkSession
    path: str
    base: str | None = None
    lease: Lease | None = field(default=None, compare=False)

    @classmethod
    def working_copy(
        cls, spark: SparkSession, base: str, path: str | None = None
    ) -> "Store":
        """Create a working copy of the store in `base` that writes under `path` (a new directory by default).

        If both refer to the same directory, the base store itself is opened for writing.
        """
        if path and files.qualify_path(spark, path) == files.qualify_path(spark, base):
            return cls(spark, base)
        return cls(spark, resolve_work_dir(spark, path, "store"), base)

    @property
    def roots(self) -> list[str]:
        return [root for root in (self.base, self.path) if root]

    def table(self, table_name: str, *extra_columns: str) -> DataFrame:
        """Read a table's schema columns plus any requested `extra_columns`.

        `file` is the data file that contains the row. Observations also offer `collected_date`, which supports
        partition pruning, and `published_date`, which supports row group and page skipping.
        """
        return self._read(
            table_name, self._places(table_name, self._log()), extra_columns
        )

    def files(self, table_name: str, live: bool = True) -> list[DataFile]:
        """List a table's live files or, if `live` is false, the replaced and uncommitted rewrite files under `path`."""
        locations = [
            loc
            for loc in self._places(table_name, self._log())
            if live or loc.root == self.path
        ]
        return [
            f
            for loc in locations
            for f in list_data_files(self.spark, [loc.path])
            if loc.is_live(f.uri) == live
        ]

    def append(
        self, table_name: str, df: DataFrame, links: DataFrame | None = None
    ) -> None:
        """Append rows without enforcing constraints; see `store.writer` for appends that enforce them.

        Observations are evaluated twice, once for the table and once for its keys. The keys and any `links` are
        written concurrently with the observations but published first, because their directory names sort first.
        """
        df = layout.conform_to_storage_schema(table_name, df)
        outputs = {table_name: df} | (
            {KEYS: layout.conform_to_storage_schema(KEYS, df)}
            if table_name == "observations"
            else {}
        )
        if links is not None:
            outputs["observation_tags"] = layout.conform_to_storage_schema(
                "observation_tags", links
            )
        with staged(self.spark, self.path, self.lease) as staging_dir:

            def write_table(table: str) -> None:
                layout.write(
                    table,
                    layout.repartition_for_write(table, outputs[table]),
                    f"{staging_dir}/{layout.append_dir(table)}",
                )

            run_concurrently(
                self.spark, *(partial(write_table, table) for table in outputs)
            )

    def create_tables(self) -> None:
        """Create an empty directory for each table that does not yet exist under `path`."""
        for path in (table_path(self.path, name) for name in STORE_TABLES):
            if not files.exists(self.spark, path):
                files.make_directory(self.spark, path)

    @property
    def sources(self) -> DataFrame:
        return self.table("sources")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @property
    def dated_observations(self) -> DataFrame:
        """The observations with `collected_date` and `published_date`."""
        return self.table("observations", *layout.DATES)

    def collected_between(
        self, start_date: date | str, end_date: date | str
    ) -> DataFrame:
        """Return the `dated_observations` collected in an inclusive UTC date range, plus any with a null date.

        Only partitions in the range are listed, so planning time does not grow with the size of the store.
        """
        dfs = [self._read("observations", [], layout.DATES)]
        for location in self._places("observations", self._log()):
            if location.is_flat:
                dfs.append(location.read(layout.DATES))
            elif partition_dirs := location.day_folders(str(start_date), str(end_date)):
                dfs.append(location.read(layout.DATES, partition_dirs))
        day = F.col(DAY).cast("string")
        return reduce(DataFrame.union, dfs).where(
            day.between(str(start_date), str(end_date)) | day.isNull()
        )

    @property
    def links(self) -> DataFrame:
        return self.table("observation_tags")

    def keys(self) -> DataFrame:
        """Return `(content_hash, id, collected_date)` for every stored or withdrawn item, possibly with duplicates.

        These narrow rows are sorted by hash, so a lookup reads one page per hash and load, or one per hash after
        compaction. Unpartitioned (flat) files are scanned directly until `index_flat_files` has indexed them.
        """
        log = self._log()
        flat_locations = self._flat_observations(log)
        index_dir = self._flat_index(flat_locations)
        index_paths = [
            f"{root}/{index_dir}"
            for root in self.roots
            if index_dir and files.exists(self.spark, f"{root}/{index_dir}")
        ]
        flat_keys = (
            read_or_empty(self.spark, SCHEMAS[KEYS], *index_paths[:1])
            if index_paths
            else self._keys_of(flat_locations)
        )
        key_dfs = [
            loc.read() for name in (KEYS, WITHDRAWN) for loc in self._places(name, log)
        ]
        return reduce(
            DataFrame.union, [df.select(flat_keys.columns) for df in key_dfs], flat_keys
        )

    def index_flat_files(self) -> None:
        """Index the keys of unpartitioned files in sorted runs, without a shuffle, unless the index is up to date."""
        flat_locations = self._flat_observations(self._log())
        index_dir = self._flat_index(flat_locations)
        if index_dir and not any(
            files.exists(self.spark, f"{root}/{index_dir}") for root in self.roots
        ):
            with staged(self.spark, self.path, self.lease) as staging_dir:
                layout.write(
                    KEYS, self._keys_of(flat_locations), f"{staging_dir}/{index_dir}"
                )

    def unseen(self, records: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the first record per `content_hash` by `order_by`, excluding hashes already stored or withdrawn.

        A typical batch reads a small fraction of the store's `keys` and does not shuffle them.
        """
        existing_hashes = prefilter_history(
            self.keys().select("content_hash"), records, ["content_hash"]
        )
        return first_per_key(records, ["content_hash"], order_by).join(
            existing_hashes, "content_hash", "left_anti"
        )

    def find(
        self,
        source: str | None = None,
        collected: tuple[date, date] | None = None,
        published: tuple[date, date] | None = None,
        hashes: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the observations that match all given filters, pruning data that cannot match.

        `source` is a source name, `collected` and `published` are inclusive UTC date ranges, and `hashes` are
        content hashes.
        """
        df = (
            self.dated_observations
            if collected is None
            else self.collected_between(*collected)
        )
        for column, date_range in zip(layout.DATES, (collected, published)):
            if date_range is not None:
                df = df.where(F.col(column).between(*map(str, date_range)))
        if source is not None:
            source_rows = (
                self.sources.where(F.col("name") == source)
                .select("id")
                .distinct()
                .collect()
            )
            df = df.where(F.col("source_id").isin([row.id for row in source_rows]))
        if hashes is not None:
            matched_keys = (
                lookup_by_values(self.keys(), "content_hash", hashes)
                .distinct()
                .collect()
            )
            df = df.where(
                F.col(DAY).isin([key[DAY] for key in matched_keys]) | F.isnull(DAY)
            )
            df = lookup_by_values(
                df, "content_hash", [key.content_hash for key in matched_keys]
            )
        return df.drop(*layout.DATES)

    def sourced_observations(self, date_range: Sequence[date | str] = ()) -> DataFrame:
        """Inner join observations to sources, adding the source name as `source` and its type as `source_type`.

        If `date_range` gives a start and end date, the observations are filtered with `collected_between`.
        """
        sources = self.sources.selectExpr(
            "id AS source_id", "name AS source", "type AS source_type"
        )
        observations = (
            self.collected_between(*date_range).drop(*layout.DATES)
            if date_range
            else self.observations
        )
        return observations.join(sources, "source_id")

    def observations_of(self, source: str | Column, *extra_columns: str) -> DataFrame:
        """Return the observations of the sources that match a name or a filter condition.

        In a large store, the source ids are pushed down to Parquet to skip the pages of other sources.
        """
        condition = F.col("name") == source if isinstance(source, str) else source
        return filter_matching(
            self.table("observations", *extra_columns),
            "source_id",
            self.sources.where(condition).select("id"),
        )

    def named_links(self, tag_names: Sequence[str] | None = None) -> DataFrame:
        """Return `(observation_id, tag)` for links to existing tags, optionally restricted to `tag_names`."""
        tags = (
            self.tags
            if tag_names is None
            else self.tags.where(F.col("name").isin(*tag_names))
        )
        return self.links.join(
            tags.selectExpr("id AS tag_id", "name AS tag"), "tag_id"
        ).select("observation_id", "tag")

    def highest_level(self, levels: Sequence[str]) -> DataFrame:
        """Return `(id, level)` with the highest level number of each observation tagged with any of `levels`.

        `levels` is ordered from lowest to highest.
        """
        return (
            self.named_links(levels)
            .groupBy(F.col("observation_id").alias("id"))
            .agg(F.max(level_number("tag", levels)).alias("level"))
        )

    def _log(self) -> RewriteLog:
        return RewriteLog.read(self.spark, self.path, self.base)

    def _places(self, table_name: str, log: RewriteLog) -> list[TableLocation]:
        locations = (
            TableLocation(self.spark, root, table_name, table_dir, log)
            for root in self.roots
            for table_dir in layout.table_dirs(table_name)
        )
        return [loc for loc in locations if files.exists(self.spark, loc.path)]

    def _read(
        self,
        table_name: str,
        locations: Sequence[TableLocation],
        extra_columns: Sequence[str],
    ) -> DataFrame:
        if locations:
            return reduce(
                DataFrame.union, [loc.read(extra_columns) for loc in locations]
            )
        null_exprs = [
            f"CAST(NULL AS {'string' if column == 'file' else 'date'}) AS {column}"
            for column in extra_columns
        ]
        return read_or_empty(self.spark, SCHEMAS[table_name]).selectExpr(
            "*", *null_exprs
        )

    def _flat_observations(self, log: RewriteLog) -> list[TableLocation]:
        return [loc for loc in self._places("observations", log) if loc.is_flat]

    def _keys_of(self, flat_locations: Sequence[TableLocation]) -> DataFrame:
        return self._read("observations", flat_locations, [DAY]).select(
            SCHEMAS[KEYS].names
        )

    def _flat_index(self, flat_locations: Sequence[TableLocation]) -> str | None:
        """Return the key index directory for the current unpartitioned files, or None if there are too few keys."""
        if not flat_locations or is_broadcastable(self._keys_of(flat_locations)):
            return None
        live_files = [
            file
            for loc in flat_locations
            for file in list_data_files(self.spark, [loc.path])
            if loc.is_live(file.uri)
        ]
        return (
            f"flat_keys/{hashlib.sha256(repr(live_files).encode()).hexdigest()}"
            if live_files
            else None
        )
