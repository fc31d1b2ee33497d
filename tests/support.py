"""Helpers for building small test tables and comparing results."""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from threatlake import plans
from threatlake.schemas import TABLES

JOBS = plans.jobs()
START_TIME = datetime(2026, 2, 1)


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(**offset)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_reference_sql(job_name: str) -> str | None:
    """Return the DuckDB reference query from the job's companion `_sql` module, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_rows(data_dir: str, table: str) -> list[dict]:
    return [
        {k: _normalize_value(v) for k, v in row.items()}
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    spark: SparkSession, job_name: str, data_dir: str
) -> int:
    """Assert that a job's output matches its DuckDB reference query, and return the row count."""
    result_df = JOBS[job_name](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(get_reference_sql(job_name))
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sorted_rows(result: Iterable[tuple]) -> list[tuple]:
    def nulls_last_key(row: tuple) -> list:
        return [(value is None, 0 if value is None else value) for value in row]

    return sorted(
        (tuple(map(_normalize_value, row)) for row in result), key=nulls_last_key
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if got != wanted and all(
        isinstance(text, str) and text.startswith("{") for text in (got, wanted)
    ):
        return json.loads(got) == json.loads(wanted)
    return got == wanted


class LakeBuilder:
    """Build a test data directory row by row. IDs auto-increment from 1, and omitted fields get simple defaults."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        self.spark, self.folder = spark, data_dir
        self.tables: dict[str, list[dict]] = {name: [] for name in TABLES}

    def add(self, table: str, **row) -> dict:
        self.tables[table].append(row)
        return row

    def source(self, name: str, source_type: str = "api") -> int:
        return self._named(
            "sources",
            name,
            type=source_type,
            url=f"https://{name}.example/",
            added_at=START_TIME,
        )

    def tag(self, name: str) -> int:
        return self._named("tags", name)

    def observation(self, source: str, tags: Iterable[str] = (), **fields) -> int:
        next_id = self._next("observations", "id")
        row = {
            "id": next_id,
            "source_id": self.source(source),
            "title": f"Item {next_id}",
            "collected_at": START_TIME,
        }
        row |= fields
        dedup_key = row.get("external_id") or f"{row['title']}|{row.get('url') or ''}"
        self.add(
            "observations", **{"content_hash": sha256(f"{source}|{dedup_key}")} | row
        )
        for name in tags:
            self.add(
                "observation_tags", observation_id=row["id"], tag_id=self.tag(name)
            )
        return row["id"]

    def watch(self, *lines: str) -> None:
        for line in lines:
            self.add("watchlist", pos=self._next("watchlist", "pos"), line=line)

    def start(self, source: str, run_id: int = 1, **fields) -> dict:
        defaults = {
            "source_type": "api",
            "source_url": f"https://{source}.example/",
            "started_at": START_TIME,
        }
        return self.add(
            "collector_runs", run_id=run_id, source_name=source, **defaults | fields
        )

    def payload(self, source: str, body: str | None, **fields) -> dict:
        defaults = {
            "run_id": 1,
            "request_key": "https://site.example/files/",
            "status": 200,
            "fetched_at": START_TIME,
        }
        defaults["payload_id"] = self._next("payloads", "payload_id")
        return self.add("payloads", source_name=source, body=body, **defaults | fields)

    def record(self, source: str = "plugin", **fields) -> dict:
        next_id = self._next("incoming_records", "record_id")
        defaults = {
            "record_id": next_id,
            "run_id": 1,
            "title": f"Record {next_id}",
            "collected_at": START_TIME,
        }
        return self.add("incoming_records", source_name=source, **defaults | fields)

    def certificate(self, *names: str, **fields) -> dict:
        defaults = {
            "cert_id": self._next("cert_entries", "cert_id"),
            "name_value": "\n".join(names),
        }
        return self.add(
            "cert_entries", **defaults | {"entry_timestamp": START_TIME} | fields
        )

    def write(self) -> str:
        """Write all tables as Parquet and return the data directory path."""
        self.folder.mkdir(exist_ok=True)
        for name, table in self.tables.items():
            pq.write_table(
                pa.Table.from_pylist(table, to_arrow_schema(TABLES[name])),
                self.folder / f"{name}.parquet",
            )
        return str(self.folder)

    def run(self, job_name: str, **options) -> DataFrame:
        return JOBS[job_name](self.spark, self.write(), **options)

    def _next(self, table: str, column: str) -> int:
        return max((row[column] for row in self.tables[table]), default=0) + 1

    def _named(self, table: str, name: str, **fields) -> int:
        existing = [row for row in self.tables[table] if row["name"] == name]
        return (
            existing[0]
            if existing
            else self.add(table, id=self._next(table, "id"), name=name, **fields)
        )["id"]
