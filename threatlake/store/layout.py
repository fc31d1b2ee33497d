"""Physical layout of a store, partitioned and sorted for partition pruning and Parquet data skipping.

    <table>.parquet                                   any table; for observations, flat files from other tools
    observations_by_day.parquet/collected_date=<day>  observations appended by this library
    rewrites/<table>/rewrite=<name>                   compaction or retraction output; observations partitioned by day
    rewrites/log                                      files added and replaced by each committed rewrite

A rewrite commits atomically when its log entry is written. Replaced files stay in place, so a reader that reads
the log before listing the directories sees every row exactly once, no matter how long it runs.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from threatlake import files
from threatlake.functions.times import parse_iso_timestamp_sql, utc_day_sql
from threatlake.operators.history import SMALL_PAGES
from threatlake.schemas import BOOKKEEPING_TABLES, STORE_TABLES
from threatlake.sources.data_files import (
    FILE_PATH,
    append_log_entry,
    is_from_files,
    read_log_entries,
    get_input_uris,
)

SCHEMAS = STORE_TABLES | BOOKKEEPING_TABLES
KEYS, WITHDRAWN = BOOKKEEPING_TABLES
DAY = "collected_date"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
REWRITES, LOG = "rewrites", "rewrites/log"
LOG_LINE = "file string, in_base boolean, live boolean"

# UTC date columns of an observation. Stored in the day-partitioned layout and computed on read for flat files.
DATES = {
    DAY: utc_day_sql("collected_at"),
    "published_date": utc_day_sql(parse_iso_timestamp_sql("published_at")),
}
DATED_OBSERVATIONS = StructType(
    [*SCHEMAS["observations"], *(StructField(column, DateType()) for column in DATES)]
)

_ORDER = {
    "observations": (DAY, "source_id", "published_date", "id"),
    "observation_tags": ("observation_id", "tag_id"),
    KEYS: ("content_hash",),
    WITHDRAWN: ("content_hash",),
}
_OPTIONS = {
    "observations": {"parquet.page.row.count.limit": "2048"},
    KEYS: SMALL_PAGES,
    WITHDRAWN: SMALL_PAGES,
}


def flat_dir(name: str) -> str:
    return f"{name}.parquet"


def append_dir(name: str) -> str:
    return "observations_by_day.parquet" if name == "observations" else flat_dir(name)


def table_dirs(name: str) -> list[str]:
    """Return all directories that can hold a table's files, relative to the store root."""
    return list(dict.fromkeys([flat_dir(name), append_dir(name), f"{REWRITES}/{name}"]))


def order(name: str) -> Sequence[str]:
    """Return the sort columns for a table's files."""
    return _ORDER.get(name, ("id",))


def conform_to_storage_schema(name: str, rows: DataFrame) -> DataFrame:
    """Select and cast the table's declared columns, adding the derived date columns for observations."""
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in SCHEMAS[name]
    ]
    date_exprs = (
        [f"{expr} AS {column}" for column, expr in DATES.items()]
        if name == "observations"
        else []
    )
    return rows.selectExpr(*cast_exprs).selectExpr("*", *date_exprs)


def repartition_for_write(name: str, rows: DataFrame) -> DataFrame:
    """Repartition storage-schema rows into few files with narrow key ranges. AQE splits oversized day partitions."""
    if name == "observations":
        return rows.hint("rebalance", DAY)
    return rows.repartitionByRange("content_hash") if name == KEYS else rows


def write(name: str, rows: DataFrame, path: str) -> None:
    """Write storage-schema rows to a new directory, with one sorted file per Spark partition and day."""
    partition_columns = [DAY] if name == "observations" else []
    rows.sortWithinPartitions(*order(name)).write.options(
        **_OPTIONS.get(name, {})
    ).partitionBy(partition_columns).parquet(path)


@dataclass(frozen=True)
class RewriteLog:
    """Snapshot of the committed rewrites of a store and its base, mapping each logged file to whether it is live."""

    states: Mapping[str, bool]

    @classmethod
    def read(cls, spark: SparkSession, path: str, base: str | None) -> "RewriteLog":
        states = dict(cls.read(spark, base, None).states) if base else {}
        if entries := read_log_entries(spark, f"{path}/{LOG}"):
            roots = {
                False: files.uri(spark, path),
                True: base and files.uri(spark, base),
            }
            for entry in entries:
                uri = f"{roots[entry['in_base']]}/{entry['file']}"
                states[uri] = states.get(uri, True) and entry["live"]
        return cls(states)

    @staticmethod
    def line(uri: str, root: str, base: str | None, live: bool) -> dict:
        """Build a log record with the file path relative to its store's URI, so that the store can be relocated."""
        is_under_root = any(
            uri.startswith(f"{root}/{table_dir}")
            for name in SCHEMAS
            for table_dir in table_dirs(name)
        )
        return {
            "file": uri.removeprefix(f"{root if is_under_root else base}/"),
            "in_base": not is_under_root,
            "live": live,
        }

    @staticmethod
    def add(
        spark: SparkSession, path: str, purpose: str, lines: Iterable[dict]
    ) -> None:
        append_log_entry(spark, f"{path}/{LOG}", purpose, lines)


@dataclass(frozen=True)
class TableLocation:
    """An existing table directory (see `table_dirs`) in the store at `root`."""

    spark: SparkSession
    root: str
    name: str
    folder: str
    log: RewriteLog

    @property
    def path(self) -> str:
        return f"{self.root}/{self.folder}"

    @property
    def is_flat(self) -> bool:
        return self.folder == flat_dir(self.name)

    def is_live(self, uri: str) -> bool:
        """Return whether a file is live: not logged as replaced and, for rewrite output, committed to the log."""
        return self.log.states.get(uri, not self.folder.startswith(REWRITES))

    def day_folders(self, start_date: str, end_date: str) -> list[str]:
        """Return the partition directories in the inclusive date range, plus the null partition.

        Rewrite partitions are resolved from the log.
        """
        if self.folder.startswith(REWRITES):
            prefix = f"{files.uri(self.spark, self.path)}/"
            live_uris = (
                uri
                for uri, is_live in self.log.states.items()
                if is_live and uri.startswith(prefix)
            )
            partition_dirs = {
                unquote(uri.removeprefix(prefix)).rpartition("/")[0]
                for uri in live_uris
            }
        else:
            partition_dirs = [
                name
                for name in files.children(self.spark, self.path)
                if name.startswith(f"{DAY}=")
            ]
        day_by_dir = {name: name.rpartition("=")[2] for name in partition_dirs}
        return sorted(
            f"{self.path}/{name}"
            for name, day in day_by_dir.items()
            if start_date <= day <= end_date or day == NO_DAY
        )

    def read(
        self, extra_columns: Sequence[str] = (), partition_dirs: Sequence[str] = ()
    ) -> DataFrame:
        """Read the declared columns of the live files, plus any `extra_columns` (`file` or a column in `DATES`).

        If `partition_dirs` is given (see `day_folders`), Spark skips listing the other partitions.
        """
        schema = SCHEMAS[self.name]
        is_partitioned = self.name == "observations" and not self.is_flat
        reader = self.spark.read.schema(
            DATED_OBSERVATIONS if is_partitioned else schema
        )
        df = (
            reader.option("basePath", self.path).parquet(*partition_dirs)
            if partition_dirs
            else reader.parquet(self.path)
        )
        may_have_inactive_files = self.log.states or self.folder.startswith(REWRITES)
        if inactive_uris := [
            uri
            for uri in (get_input_uris(df) if may_have_inactive_files else ())
            if not self.is_live(uri)
        ]:
            df = df.where(~is_from_files(inactive_uris))
        computed_columns = {"file": FILE_PATH} | ({} if is_partitioned else DATES)
        return df.selectExpr(
            *schema.names,
            *(
                f"{computed_columns.get(column, column)} AS {column}"
                for column in extra_columns
            ),
        )
