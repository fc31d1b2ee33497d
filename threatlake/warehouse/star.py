"""The star schema: three dimensions, two facts and a denormalized view of observations with their tags.

Each relation is defined once, in SQL, and is available both as a DataFrame and as a view for SQL users.
Joins have no broadcast hints: Spark decides whether to broadcast a dimension from the size of its files.
The date keys match the store's physical layout, so filtering on one skips the files or pages of other dates.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.operators.history import prefilter_history
from threatlake.schemas import STORE_TABLES
from threatlake.session import run_concurrently
from threatlake.store import Store
from threatlake.store.layout import DAY
from threatlake.store.views import build_table_sql
from threatlake.vocabulary import CVE_TAG, SEVERITIES, VERDICTS

DATED_VIEW = "dated_observations"

RELATIONS = {
    "dim_source": """
        SELECT id AS source_key, name AS source_name, type AS source_type, url AS source_url, added_at
        FROM {sources}
    """,
    "dim_tag": f"""
        SELECT id AS tag_key, name AS tag_name,
               CASE WHEN name IN {SEVERITIES} THEN 'severity'
                    WHEN name IN {VERDICTS} THEN 'verdict'
                    WHEN name = '{CVE_TAG}' THEN 'record_type'
                    ELSE 'keyword' END AS tag_category
        FROM {{tags}}
    """,
    # Collection and publish dates are read in a single scan. Unparseable publish times produce one all-null row.
    "dim_date": """
        WITH days AS (
            SELECT DISTINCT explode(array(
                collected_date, if(published_at IS NULL, collected_date, published_date)
            )) AS date_key
            FROM {observations}
        )
        SELECT date_key, date_key AS full_date, year(date_key) AS year, month(date_key) AS month,
               day(date_key) AS day, dayofweek(date_key) - 1 AS day_of_week,
               date_format(date_key, 'yyyy-MM') AS year_month
        FROM days
    """,
    # The link counts are unique per id, so Spark eliminates the join from queries that do not use `tag_count`.
    "fact_observations": """
        WITH link_counts AS (SELECT observation_id AS id, count(*) AS links FROM {observation_tags} GROUP BY ALL)
        SELECT id AS observation_key, source_id AS source_key,
               published_date AS published_date_key, collected_date AS collected_date_key,
               title, url, external_id, coalesce(links, 0) AS tag_count
        FROM {observations} LEFT JOIN link_counts USING (id)
    """,
    "fact_observation_tags": """
        SELECT id AS observation_key, source_id AS source_key, tag_id AS tag_key,
               published_date AS published_date_key, collected_date AS collected_date_key
        FROM {observations} JOIN {observation_tags} ON observation_id = id
    """,
    "v_observations_tagged": """
        WITH tag_lists AS (
            SELECT observation_id AS id, array_join(sort_array(collect_list(name)), ', ') AS tags
            FROM {observation_tags} JOIN {tags} ON id = tag_id
            GROUP BY observation_id
        ), source_names AS (SELECT id AS source_id, name AS source FROM {sources})
        SELECT id, source, title, url, published_at, collected_at, tags
        FROM {observations} JOIN source_names USING (source_id) LEFT JOIN tag_lists USING (id)
    """,
}


def relation(store: Store, name: str, **parts: DataFrame) -> DataFrame:
    """Build one of the `RELATIONS` over the current store. Subsets passed in `parts` replace the full tables.

    An `observations` subset must be derived from `Store.dated_observations`.
    """

    def read_full_table(table: str) -> DataFrame:
        return (
            store.dated_observations if table == "observations" else store.table(table)
        )

    sql = RELATIONS[name]
    referenced_tables = [table for table in STORE_TABLES if f"{{{table}}}" in sql]
    return store.spark.sql(
        sql,
        **{
            table: parts[table] if table in parts else read_full_table(table)
            for table in referenced_tables
        },
    )


def collected_between(
    store: Store, start_date: date, end_date: date
) -> dict[str, DataFrame]:
    """Return the `parts` for a `relation` over a UTC date range. Tag links have no date, so are prefiltered by id."""
    observations = store.collected_between(start_date, end_date).where(F.isnotnull(DAY))
    links = prefilter_history(
        store.links, observations.selectExpr("id AS observation_id"), ["observation_id"]
    )
    return {"observations": observations, "observation_tags": links}


def register_views(store: Store) -> None:
    """Register the store's four tables, `dated_observations` and the `RELATIONS` as temporary views of the same names.

    SQL-defined views are re-resolved on every query, so they reflect appends, compactions and withdrawals from any
    session without a refresh. This requires the table directories to exist, so missing tables are created.
    Registering the views again after a compaction keeps queries from opening the files that it replaced.
    """
    store.create_tables()
    view_names = {table: table for table in STORE_TABLES} | {"observations": DATED_VIEW}
    _create_views(
        store.spark,
        {view: build_table_sql(store, table) for table, view in view_names.items()},
    )
    observations_view = {
        "observations": f"SELECT {', '.join(STORE_TABLES['observations'].names)} FROM {DATED_VIEW}"
    }
    _create_views(
        store.spark,
        observations_view
        | {name: sql.format(**view_names) for name, sql in RELATIONS.items()},
    )


def count_view_rows(spark: SparkSession) -> DataFrame:
    """Return `(relation, row_count)` by querying the registered view of each relation."""
    queries = [
        f"SELECT '{name}' AS relation, count(*) AS row_count FROM {name}"
        for name in RELATIONS
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(spark.sql, query) for query in queries]),
    )


def _create_views(spark: SparkSession, view_definitions: dict[str, str]) -> None:
    statements = [
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}"
        for name, sql in view_definitions.items()
    ]
    run_concurrently(
        spark, *[partial(spark.sql, statement) for statement in statements]
    )
