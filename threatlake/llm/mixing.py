"""Mix sources to target weights by upsampling and downsampling their documents.

    sources = assign_cyclic_weights(compute_source_sizes(docs), (5, 2, 1))    # or join your own weights
    mixed = resample_documents(docs, compute_repetition_rates(sources, budget=1.5, max_rate=2))

The sources table is never collected to the driver, so it scales to one source per website.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm.tables import join_as_struct, temp_column_name
from threatlake.operators.ordered import with_preceding_sum
from threatlake.scratch import as_table


def word_count(text: Column | str = "text") -> Column:
    """Count the tokens separated by ASCII whitespace. Null counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def compute_source_sizes(docs: DataFrame, doc_size: Column | None = None) -> DataFrame:
    """Return `(source, source_size)` by summing `doc_size` (default: word count). Null is treated as its own source."""
    total_size = F.zeroifnull(F.sum(word_count() if doc_size is None else doc_size))
    return as_table(docs.groupBy("source").agg(total_size.alias("source_size")))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to the sources in code point order, nulls last."""
    flagged_df = sources.select(
        "source", "source_size", F.isnull("source").alias("unnamed")
    )
    indexed_df = with_preceding_sum(
        flagged_df, [], ["unnamed", "source"], F.lit(1), "place"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("place") % len(weights)).cast("int"),
    )
    return indexed_df.select("source", "source_size", weight.alias("weight"))


def compute_repetition_rates(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Compute `(source, source_size, target, rate)` from `(source, source_size, weight)`.

    A total of `budget` times the combined source size is allocated in proportion to weight. Each target is capped at
    `max_rate` times its source's size, and the excess is redistributed until no target exceeds its cap. A source
    that is empty or has a null or zero weight gets a rate of 0.
    """
    sources = as_table(
        sources.select(
            "source",
            "source_size",
            F.zeroifnull("weight").cast("double").alias("weight"),
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_rate)

    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale

    target = F.least(weight * scale, cap)
    rate = F.least(F.zeroifnull(F.try_divide(target, size)), F.lit(float(max_rate)))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the number of `copies` that `resample_documents` emits per row, and its source's `source_size` and `target`.

    Existing columns with these names are overwritten; all other columns are preserved.
    """
    decisions_df, decision_col = _with_sampling_decision(docs, rates, seed)
    return decisions_df.withColumns(
        {
            field: F.col(decision_col)[field]
            for field in ("source_size", "target", "copies")
        }
    ).drop(decision_col)


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit `floor(rate)` copies of each row, plus one more with probability equal to the rate's fractional part.

    Sampling uses a hash of the seed, `doc_id` and `text`, so the result is deterministic regardless of partitioning.
    Duplicate rows are counted separately and get the same sampling decision. Null or empty texts have size 0 and are
    copied at their source's rate. Documents are never split, so a very long text can move its source away from the
    target by up to its own size. Sources missing from `rates` are dropped, and an empty input gives an empty output.
    """
    decisions_df, decision_col = _with_sampling_decision(docs, rates, seed)
    return decisions_df.withColumn(
        decision_col, F.explode(F.array_repeat(F.lit(0), F.col(decision_col).copies))
    ).drop(decision_col)


def _with_sampling_decision(
    docs: DataFrame, rates: DataFrame, seed: int
) -> tuple[DataFrame, str]:
    random_col = temp_column_name()
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 11
    ) / float(2**53)
    joined_df, struct_col = join_as_struct(
        docs.withColumn(random_col, uniform), rates, source=F.col("source")
    )
    rate = F.zeroifnull(F.col(struct_col).rate)
    copies = F.floor(rate).cast("int") + (F.col(random_col) < rate % 1).cast("int")
    decision = F.struct(
        F.col(struct_col).source_size.alias("source_size"),
        F.col(struct_col).target.alias("target"),
    )
    return (
        joined_df.withColumn(struct_col, decision.withField("copies", copies)).drop(
            random_col
        ),
        struct_col,
    )
