"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *(
        "value",
        "node",
        "start",
        "end",
        "digest",
        "group",
        "size",
        "count",
        "rank",
        "kind",
        "score",
        "shingles",
    ),
    *(
        "weight",
        "rate",
        "rows",
        "words",
        "bucket",
        "scope",
        "shard",
        "toxic",
        "_salt",
        "_place",
        "a.b",
        "two words",
    ),
)


def random_text(num_words: int, seed: int) -> str:
    """Generate random lowercase words without punctuation. Texts from different seeds share no word trigram."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéä"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("the caller's") for name in CONFLICTING_COLUMNS})


def conflicting_columns_preserved(df: DataFrame) -> bool:
    return all(
        row[name] == "the caller's"
        for row in df.collect()
        for name in CONFLICTING_COLUMNS
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def embeddings(
    spark: SparkSession, rows, schema: str = "vec_id bigint, embedding array<double>"
) -> DataFrame:
    python_rows = (
        [value.tolist() if isinstance(value, np.ndarray) else value for value in row]
        for row in rows
    )
    return documents(spark, python_rows, schema)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
