"""Audit the not-null, unique and foreign key constraints that Parquet files cannot enforce."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.schemas import STORE_TABLES
from threatlake.store.tables import Store

NOT_NULL_COLUMNS = {
    "sources": ("id", "name", "type", "url", "added_at"),
    "observations": ("id", "source_id", "title", "collected_at", "content_hash"),
    "tags": ("id", "name"),
    "observation_tags": ("observation_id", "tag_id"),
}
UNIQUE_KEYS = (
    ("sources", ("id",)),
    ("sources", ("name",)),
    ("observations", ("id",)),
    ("observations", ("content_hash",)),
    ("tags", ("id",)),
    ("tags", ("name",)),
    ("observation_tags", ("observation_id", "tag_id")),
)
FOREIGN_KEYS = (
    ("observations", "source_id", "sources"),
    ("observation_tags", "observation_id", "observations"),
    ("observation_tags", "tag_id", "tags"),
)


def audit_constraints(store: Store) -> DataFrame:
    """Return `(table_name, column_name, rule, violations)` for every constraint, even those with no violations."""
    tables = {name: store.table(name) for name in STORE_TABLES}
    checks = [
        (name, "not_null", _count_nulls(tables[name], columns))
        for name, columns in NOT_NULL_COLUMNS.items()
    ]
    checks += [
        (name, "unique", _count_duplicates(tables[name], columns))
        for name, columns in UNIQUE_KEYS
    ]
    checks += [
        (name, "foreign_key", _count_orphans(tables[name], key, tables[parent]))
        for name, key, parent in FOREIGN_KEYS
    ]
    return reduce(
        DataFrame.union,
        [
            counts_df.selectExpr(
                f"'{name}' AS table_name",
                "column_name",
                f"'{rule}' AS rule",
                "violations",
            )
            for name, rule, counts_df in checks
        ],
    )


def _count_nulls(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    null_counts_df = df.selectExpr(
        *[f"count_if({column} IS NULL) AS {column}" for column in columns]
    )
    return null_counts_df.unpivot([], list(columns), "column_name", "violations")


def _count_duplicates(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    key_counts_df = df.dropna(subset=columns).groupBy(*columns).count()
    return key_counts_df.selectExpr(
        f"'{','.join(columns)}' AS column_name",
        "coalesce(sum(count - 1), 0) AS violations",
    )


def _count_orphans(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Count rows whose foreign key has no parent row. Aggregating before the join avoids skew from hot keys."""
    key_counts_df = df.dropna(subset=column).groupBy(F.col(column).alias("id")).count()
    orphans_df = key_counts_df.join(parent_df, "id", "left_outer").where(
        parent_df["id"].isNull()
    )
    return orphans_df.selectExpr(
        f"'{column}' AS column_name", "coalesce(sum(count), 0) AS violations"
    )
