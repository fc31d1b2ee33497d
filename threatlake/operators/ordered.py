"""Ordered window calculations that scale to groups of any size, including the whole table.

A plain window sorts each group in a single task. Here rows are range-partitioned into chunks of roughly
equal size, so a large group spans several chunks. Windows run within each chunk, and a group's carry-over
between chunks is computed from per-chunk summaries. Only a chunk's first group can have started in an
earlier chunk, so the carry-over is a row or two per chunk and is broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threatlake.scratch import checkpoint
from threatlake.session import get_shuffle_partitions

_CHUNK_COLUMN = "_chunk"


def with_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of the group, or 0 for its first row."""
    chunk_sum = F.col("_inside")
    carry_over = F.col("_carried")
    return _before(
        df,
        group_by,
        order_by,
        value,
        F.sum,
        F.zeroifnull(chunk_sum) + F.zeroifnull(carry_over),
        output_col,
    )


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows of the group, or null for its first row."""
    return _before(
        df,
        group_by,
        order_by,
        value,
        F.max,
        F.greatest("_inside", "_carried"),
        output_col,
    )


def number_consecutive_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    state_col: str,
    output_col: str,
    neighbours: bool = False,
) -> DataFrame:
    """Number the runs of consecutive rows with the same non-null state, from 1 in each group (gaps and islands).

    If `neighbours` is set, also add `previous` (the preceding row's state, null for a group's first row) and `is_last`.
    """
    chunk_keys = [_CHUNK_COLUMN, *group_by]
    within_chunk = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    numbered = checkpoint(
        _partition_by_chunk(_range_partition(df, group_by, order_by))
        .withColumns(
            {
                "_previous": F.lag(state_col).over(within_chunk),
                "_is_last": F.lead(state_col).over(within_chunk).isNull(),
            }
        )
        .withColumn(
            output_col,
            F.count_if(~F.col(state_col).eqNullSafe(F.col("_previous"))).over(
                _through_current_row(within_chunk)
            ),
        )
    )
    # Only the first and last run of a chunk can cross a chunk boundary.
    run = F.struct(*group_by, output_col, state_col)
    boundary_runs = (
        numbered.groupBy(_CHUNK_COLUMN)
        .agg(F.min(run).alias("_opening"), F.max(run).alias("_closing"))
        .select(_CHUNK_COLUMN, F.inline(F.array("_opening", "_closing")))
        .groupBy(*chunk_keys)
        .agg(
            F.max(output_col).alias("_stretches"),
            F.min_by(state_col, output_col).alias("_first"),
            F.max_by(state_col, output_col).alias("_last"),
        )
    )
    across_chunks = Window.partitionBy(*group_by).orderBy(_CHUNK_COLUMN)
    num_merged_runs = F.count_if(F.col("_first") == F.col("_before")).over(
        _through_current_row(across_chunks)
    )
    carry_over = boundary_runs.withColumn(
        "_before", F.lag("_last").over(across_chunks)
    ).select(
        *chunk_keys,
        "_before",
        (
            F.sum("_stretches").over(_before_current_row(across_chunks))
            - num_merged_runs
        ).alias("_carried"),
        F.lead(_CHUNK_COLUMN).over(across_chunks).alias("_next_chunk"),
    )
    previous = F.coalesce("_previous", "_before").alias("previous")
    is_last = (F.col("_is_last") & F.isnull("_next_chunk")).alias("is_last")
    return (
        numbered.join(F.broadcast(carry_over), chunk_keys, "left")
        .withColumn(output_col, F.col(output_col) + F.zeroifnull("_carried"))
        .select(*df.columns, output_col, *([previous, is_last] if neighbours else []))
    )


def rank(df: DataFrame, key: str, tiebreak_col: str, output_col: str) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a smaller, non-null `key`.

    `tiebreak_col` distributes equal keys across chunks. Only a chunk's first key can also occur in earlier
    chunks, and only as their last key, so each chunk's summary counts the rows that share its last key.
    """
    chunks = _partition_by_chunk(_checkpoint_chunks(df, [], [key, tiebreak_col]))
    preceding_chunks = _before_current_row(Window.orderBy(_CHUNK_COLUMN))
    chunk_stats = (
        chunks.groupBy(_CHUNK_COLUMN, key)
        .count()
        .groupBy(_CHUNK_COLUMN)
        .agg(
            F.sum("count").alias("_rows"),
            F.max(key).alias("_last"),
            F.max_by("count", key).alias("_last_rows"),
        )
        .withColumn("_before", F.zeroifnull(F.sum("_rows").over(preceding_chunks)))
        .withColumn(
            "_last_rank",
            F.expr("min(_before + _rows - _last_rows + 1) OVER (PARTITION BY _last)"),
        )
    )
    previous = F.lag(F.struct("_last", "_last_rank")).over(
        Window.orderBy(_CHUNK_COLUMN)
    )
    carry_over = chunk_stats.select(
        _CHUNK_COLUMN, "_before", previous.alias("_previous")
    )
    offset_rank = F.col("_before") + F.rank().over(
        Window.partitionBy(_CHUNK_COLUMN).orderBy(key)
    )
    global_rank = F.when(
        F.col(key) == F.col("_previous._last"), F.col("_previous._last_rank")
    ).otherwise(offset_rank)
    return chunks.join(F.broadcast(carry_over), _CHUNK_COLUMN).select(
        *df.columns, global_rank.alias(output_col)
    )


def with_lead(
    df: DataFrame,
    group_by: Sequence[str],
    sequence_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `value_col` from the group's row with the next sequence number: `lead` as a self-join on unique keys."""
    df = checkpoint(df)
    successors = df.select(
        *group_by,
        (F.col(sequence_col) - 1).alias(sequence_col),
        F.col(value_col).alias(output_col),
    )
    return df.join(successors, [*group_by, sequence_col], "left")


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list:
    """Return ascending inclusive upper bounds that split the rows into at most `num_ranges` ranges of similar size."""
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles, max_value = df.agg(
        F.percentile_approx(column, fractions, 100), F.max(column)
    ).first()
    return (
        []
        if max_value is None
        else sorted({min(bound, max_value) for bound in quantiles[:-1]} | {max_value})
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a chunk ID. Bounds are sampled, so checkpoint the result before reusing it."""
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        _CHUNK_COLUMN, F.spark_partition_id()
    )


def _checkpoint_chunks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return checkpoint(_range_partition(df, group_by, order_by))


def _partition_by_chunk(chunks: DataFrame) -> DataFrame:
    """Put each chunk in its own partition. Hash partitioning would send several chunks to the same task."""
    return chunks.repartitionById(
        get_shuffle_partitions(chunks.sparkSession), _CHUNK_COLUMN
    )


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _before(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column | str], Column],
    merge_expr: Column,
    output_col: str,
) -> DataFrame:
    chunk_keys = [_CHUNK_COLUMN, *group_by]
    chunks = _partition_by_chunk(_checkpoint_chunks(df, group_by, order_by))
    carry_over = (
        chunks.groupBy(*chunk_keys)
        .agg(agg_func(value).alias("_whole"))
        .select(
            *chunk_keys,
            agg_func("_whole")
            .over(
                _before_current_row(
                    Window.partitionBy(*group_by).orderBy(_CHUNK_COLUMN)
                )
            )
            .alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    return (
        chunks.withColumn(
            "_inside",
            agg_func(value).over(
                _before_current_row(Window.partitionBy(*chunk_keys).orderBy(*order_by))
            ),
        )
        .join(F.broadcast(carry_over), chunk_keys, "left")
        .select(*df.columns, merge_expr.alias(output_col))
    )
