"""SQL view definitions for a store's tables. They are resolved on every query, so they never go stale."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlake import files
from threatlake.functions.text import sql_literal
from threatlake.schemas import STORE_TABLES
from threatlake.scratch import get_scratch_dir
from threatlake.sources.data_files import FILE_PATH
from threatlake.store import layout
from threatlake.store.tables import Store

_PARENT_DIR_EXPR = "substring_index(substring_index(file, '/', -2), '/', 1)"
_STORED_DATE_EXPRS = {
    layout.DAY: f"try_cast(substring_index({_PARENT_DIR_EXPR}, '=', -1) AS DATE)"
}


def build_table_sql(store: Store, table_name: str) -> str:
    """Build the SQL equivalent of `Store.table`, including the `DATES` columns for observations.

    `create_tables` must have run, because directories that do not exist yet are globbed together with one that
    does. The rewrite log comes first in the query so that it is listed before the data. It has one row per file,
    like Spark's own file listing, and is broadcast.
    """
    spark = store.spark
    table_dirs = layout.table_dirs(table_name)
    schema = (
        layout.DATED_OBSERVATIONS
        if table_name == "observations"
        else STORE_TABLES[table_name]
    )
    options = f"WITH (path = {sql_literal(_ensure_schema_dir(spark, schema))}, recursiveFileLookup = true)"
    scans = [
        f"SELECT *, {FILE_PATH} AS file, {_build_uri_prefix_literal(spark, root)} AS root FROM parquet.{_build_glob(root, table_dirs)} {options}"
        for root in store.roots
        if any(files.exists(spark, f"{root}/{table_dir}") for table_dir in table_dirs)
    ]
    log_queries = [_build_log_sql(spark, store.path, store.base)]
    if store.base and files.exists(spark, f"{store.base}/{layout.LOG}"):
        log_queries.append(_build_log_sql(spark, store.base, None))
    replaced_uris = [
        uri
        for uri, live in layout.RewriteLog.read(
            spark, store.path, store.base
        ).states.items()
        if not live
    ]
    return f"""
        WITH logged AS (SELECT file AS named, bool_and(live) AS live FROM ({" UNION ALL ".join(log_queries)}) GROUP BY file),
             listed AS ({" UNION ALL ".join(scans)})
        {" UNION ALL ".join(_build_live_rows_sql(table_name, table_dir, replaced_uris) for table_dir in table_dirs)}
    """


def _build_live_rows_sql(
    table_name: str, table_dir: str, replaced_uris: Sequence[str]
) -> str:
    """Build the SQL that selects the live rows in one of a table's directories.

    The date of a day-partitioned file is parsed from its path, so Spark can apply date filters to the file listing
    and skip other days. Files in `replaced_uris` never become live again and are pruned the same way. The join
    filters out files that are replaced later.
    """
    columns = list(STORE_TABLES[table_name].names)
    if table_name == "observations":
        date_exprs = (
            layout.DATES
            if table_dir == layout.flat_dir(table_name)
            else _STORED_DATE_EXPRS
        )
        columns += [
            f"{date_exprs.get(column, column)} AS {column}" for column in layout.DATES
        ]
    join_type, state_filter = (
        ("SEMI", "live")
        if table_dir.startswith(layout.REWRITES)
        else ("ANTI", "NOT live")
    )
    excluded_files = ", ".join(
        sql_literal(uri) for uri in replaced_uris if f"/{table_dir}" in uri
    )
    return f"""
        SELECT /*+ BROADCAST(logged) */ {", ".join(columns)} FROM listed {join_type} JOIN logged ON file = named AND {state_filter}
        WHERE startswith(file, root || '{table_dir}') {excluded_files and f"AND file NOT IN ({excluded_files})"}
    """


def _build_log_sql(spark: SparkSession, root: str, base: str | None) -> str:
    log_glob = _build_glob(root, [layout.LOG, layout.flat_dir("sources")])
    return f"""
        SELECT if(in_base, {_build_uri_prefix_literal(spark, base) if base else "NULL"}, {_build_uri_prefix_literal(spark, root)}) || file AS file, live
        FROM text.{log_glob} WITH (pathGlobFilter = '*.json')
        LATERAL VIEW inline(array(from_json(value, '{layout.LOG_LINE}'))) line
    """


def _build_uri_prefix_literal(spark: SparkSession, directory: str) -> str:
    return sql_literal(f"{files.uri(spark, directory)}/")


def _build_glob(root: str, subdirs: list[str]) -> str:
    escaped_root = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", root)
    return "`{}/{{{}}}`".format(escaped_root.replace("`", "``"), ",".join(subdirs))


def _ensure_schema_dir(spark: SparkSession, schema: StructType) -> str:
    """Create a directory containing only a Parquet summary file with the given schema, and return its path.

    SQL cannot specify a schema when querying a path, but Spark infers it from a summary file if one exists,
    without opening any data files.
    """
    schema_dir = files.unique_path(get_scratch_dir(spark), "schema")
    metadata_buffer = pa.BufferOutputStream()
    pq.write_metadata(to_arrow_schema(schema), metadata_buffer)
    files.write(
        spark, f"{schema_dir}/_common_metadata", metadata_buffer.getvalue().to_pybytes()
    )
    return schema_dir
