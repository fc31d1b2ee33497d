"""Import and export CSV dumps of the four store tables, for migrating from or to a database.

A dump is a directory with one `<table>.csv` file or directory per table: UTF-8, with a header and RFC 4180 quoting.
Null is an empty field and the empty string is `""`. Timestamps are UTC, formatted as `YYYY-MM-DD HH:MM:SS`. Fields
can contain line breaks, so each file is read by a single task and large tables should be split into many files.
"""

import csv
import logging
import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threatlake import files
from threatlake.schemas import STORE_TABLES
from threatlake.scratch import as_table
from threatlake.session import run_concurrently
from threatlake.sources.data_files import FILE_PATH
from threatlake.store.checksums import Checksum, ChecksumMismatchError, checksum
from threatlake.store.derived import UpsertTable
from threatlake.store.lease import sole_writer, staged
from threatlake.store.tables import Store

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
_REPORT_SCHEMA = "table_name string, rows_read bigint, loaded bigint, quarantined bigint, checksum string"
_QUARANTINE_SCHEMA = "table_name string, file string, record string"


def export_dump(store: Store, dump_dir: str) -> None:
    """Export each table that is not yet in `dump_dir`, so an interrupted export can be resumed."""

    def export_table(name: str) -> None:
        with staged(store.spark, dump_dir, None) as staging_dir:
            writer = store.table(name).write.options(
                **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
            )
            writer.csv(f"{staging_dir}/{name}.csv")

    if missing_tables := [
        name
        for name in STORE_TABLES
        if not files.exists(store.spark, f"{dump_dir}/{name}.csv")
    ]:
        run_concurrently(
            store.spark, *(partial(export_table, name) for name in missing_tables)
        )


def read_dump(spark: SparkSession, dump_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, plus the source `file` and the text of any corrupt record as `unreadable`.

    Columns may be in any order, as long as it is the same in all files. Extra columns are ignored.
    Both LF and CRLF line endings are supported.
    """
    path = f"{dump_dir}/{name}.csv"
    declared_schema = STORE_TABLES[name]
    header = (
        spark.read.text(path, lineSep="\n").first() or [",".join(declared_schema.names)]
    )[0]
    header_columns = next(csv.reader([header]))
    if missing_columns := set(declared_schema.names) - set(header_columns):
        raise ValueError(
            f"the header of {path} lacks the columns {sorted(missing_columns)}"
        )

    fields = [
        (
            declared_schema[column]
            if column in declared_schema.names
            else StructField(column, StringType())
        )
        for column in header_columns
    ]
    # Spark also reads `""` as null unless `nullValue` is set to a sentinel that matches no field.
    options = _CSV_OPTIONS | {
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "unreadable",
    }
    if not header.endswith("\r"):
        df = (
            spark.read.schema(StructType(fields).add("unreadable", "string"))
            .options(**options)
            .csv(path)
        )
        return df.select(
            *declared_schema.names, F.col(FILE_PATH).alias("file"), "unreadable"
        )

    # Setting `lineSep` to CRLF would convert CRLF inside quoted fields to LF, so strip the trailing CR manually.
    last_field = fields[-1]
    schema = StructType(fields[:-1]).add("ending", "string").add("unreadable", "string")
    df = spark.read.schema(schema).options(**options).csv(path)
    raw_value = F.when(F.col("ending") != "\r", F.regexp_replace("ending", r"\r\z", ""))
    parsed_value = (
        F.concat(raw_value, F.lit("Z"))
        if last_field.dataType.typeName() == "timestamp"
        else raw_value
    ).try_cast(last_field.dataType)
    corrupt_record = F.ifnull(
        "unreadable",
        F.when(
            raw_value.isNotNull() & parsed_value.isNull(),
            F.concat_ws(",", *schema.names),
        ),
    )
    df = df.withColumns(
        {
            last_field.name: parsed_value,
            "file": F.col(FILE_PATH),
            "unreadable": corrupt_record,
        }
    )
    return df.select(*declared_schema.names, "file", "unreadable")


@dataclass(frozen=True)
class _Dumped:
    """A dump table, parsed once and split into valid rows and corrupt records."""

    name: str
    rows: DataFrame
    checksum: Checksum
    unreadable: DataFrame
    records: int

    @classmethod
    def read(cls, spark: SparkSession, dump_dir: str, name: str) -> "_Dumped":
        records_df = as_table(read_dump(spark, dump_dir, name))
        valid_df = records_df.where("unreadable IS NULL").select(
            STORE_TABLES[name].names
        )
        corrupt_df = records_df.where("unreadable IS NOT NULL").select(
            F.lit(name), "file", "unreadable"
        )
        return cls(
            name,
            valid_df,
            checksum(valid_df),
            corrupt_df.toDF("table_name", "file", "record"),
            records_df.count(),
        )


class DumpImporter:
    """Load a dump into a new store, preserving ids, content hashes and links, including orphans and duplicates.

    The `report` table reconciles the read, loaded and quarantined row counts; `quarantine` holds the corrupt records.
    """

    def __init__(self, store: Store):
        self.store = store
        self.report = UpsertTable(
            store.spark, f"{store.path}/import_report", _REPORT_SCHEMA, ["table_name"]
        )
        self.quarantine = UpsertTable(
            store.spark,
            f"{store.path}/import_quarantine",
            _QUARANTINE_SCHEMA,
            ["file", "record"],
        )

    def run(self, dump_dir: str) -> DataFrame:
        """Import the dump in `dump_dir`, or resume an interrupted import, and return the report.

        Rerunning a completed import is a no-op, regardless of what was ingested or withdrawn since. Raises
        `ValueError` for a different dump, or when loading into a store that already has rows not in the dump.
        """
        spark = self.store.spark
        tables = run_concurrently(
            spark,
            *(partial(_Dumped.read, spark, dump_dir, name) for name in STORE_TABLES),
        )
        with sole_writer(self.store) as store:
            if not self.report.exists():
                self._load(store, tables)
        imported_checksums = {
            row.table_name: row.checksum for row in self.report.read().collect()
        }
        if imported_checksums != {
            table.name: str(table.checksum.total) for table in tables
        }:
            raise ValueError(f"{self.store.path} was imported from another dump")
        return self.report.read().drop("checksum")

    def _load(self, store: Store, tables: list[_Dumped]) -> None:
        spark = store.spark
        unloaded_dfs = run_concurrently(
            spark, *(partial(_find_unloaded_rows, store, table) for table in tables)
        )
        self.quarantine.replace(
            reduce(DataFrame.union, [table.unreadable for table in tables])
        )
        stored_checksums = run_concurrently(
            spark,
            *(
                partial(_append_and_checksum, store, table, df)
                for table, df in zip(tables, unloaded_dfs)
            ),
        )

        quarantine_counts = dict(
            self.quarantine.read().groupBy("table_name").count().collect()
        )
        report_rows = []
        for table, stored_checksum in zip(tables, stored_checksums):
            num_quarantined = quarantine_counts.get(table.name, 0)
            if (
                stored_checksum != table.checksum
                or stored_checksum.rows + num_quarantined != table.records
            ):
                raise ChecksumMismatchError(
                    f"{table.name} has {stored_checksum.rows} rows and {num_quarantined} in quarantine, unlike the dump"
                )
            report_rows.append(
                (
                    table.name,
                    table.records,
                    stored_checksum.rows,
                    num_quarantined,
                    str(stored_checksum.total),
                )
            )
        if quarantine_counts:
            log.warning(
                "unreadable records per table: %s; see %s",
                quarantine_counts,
                self.quarantine.path,
            )
        self.report.replace(
            spark.createDataFrame(report_rows, _REPORT_SCHEMA).coalesce(1)
        )


def _find_unloaded_rows(store: Store, table: _Dumped) -> DataFrame:
    existing_df = store.table(table.name)
    if not existing_df.inputFiles():
        return table.rows
    if not existing_df.exceptAll(table.rows).isEmpty():
        raise ValueError(
            f"{store.path} holds {table.name} of its own; a dump goes into a new store"
        )
    return as_table(table.rows.exceptAll(existing_df))


def _append_and_checksum(store: Store, table: _Dumped, rows: DataFrame) -> Checksum:
    store.append(table.name, rows)
    return checksum(store.table(table.name))
