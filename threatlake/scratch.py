"""Intermediate results stored in the cluster's shared scratch directory, where they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from threatlake import files

log = logging.getLogger(__name__)

_scoped_temp_dirs: ContextVar[list[files.ManagedDirectory] | None] = ContextVar(
    "short_lived", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{files.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="threatlake-"))
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, requested_dir: str | None, label: str) -> str:
    """Return a job's output directory: `requested_dir` if given, otherwise a new path in the scratch directory."""
    work_dir = requested_dir or files.unique_path(get_scratch_dir(spark), label)
    log.info("writing %s to %s", label, work_dir)
    return work_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate its lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table, using the given write `options`.

    Unlike `checkpoint`, this supports column pruning and gives Spark accurate size statistics, so it
    broadcasts the table only if it is under the threshold, and otherwise splits skewed joins.
    The table is deleted when the application ends, or when the enclosing `short_lived_tables` block exits.
    """
    spark = rows.sparkSession
    table_dir = files.ManagedDirectory(spark, get_scratch_dir(spark), "table")
    rows.write.options(**options or {}).parquet(table_dir.path)
    if (scoped_dirs := _scoped_temp_dirs.get()) is None:
        table_dir.remove_at_exit()
    else:
        scoped_dirs.append(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables `as_table` wrote in this block, so that streaming jobs do not accumulate them."""
    temp_dirs = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
