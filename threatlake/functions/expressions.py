"""Helpers that make Spark evaluate an expensive expression, such as a parse, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column while preventing predicate pushdown from duplicating its expression in downstream filters."""
    return df.select("*", F.explode(F.array(value)).alias(col_name))
