"""Readers for the corpus tables and helpers for joining results back to them."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.operators.components import connected_components
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table
from threatlake.sources.tables import spread, table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(vec_id, embedding, label)`, inferring the embedding precision and label type from the files."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_as_struct(
    docs: DataFrame, results: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left join `results` to `docs` as one struct column, and return the joined DataFrame and that column's name.

    `join_keys` maps columns of `results` to expressions over `docs`, compared with null-safe equality. `results` is
    materialized first, so Spark only broadcasts it if it is small and can split skewed join partitions.
    """
    struct_col = temp_column_name()
    struct_df = as_table(results).select(F.struct("*").alias(struct_col))
    return (
        docs.join(
            struct_df,
            [
                F.col(struct_col)[key].eqNullSafe(value)
                for key, value in join_keys.items()
            ],
            "left",
        ),
        struct_col,
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to nodes `(node, first_id, ...)`: the smallest `first_id` reachable via edges `(a, b)`."""
    joined = nodes.join(connected_components(edges), "node", "left")
    assigned = as_table(joined.withColumn("component", F.coalesce("component", "node")))
    component_ids = assigned.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
    )
    return salted_join(assigned, component_ids, "component", "nodes").select(
        *nodes.columns, "component_id"
    )
