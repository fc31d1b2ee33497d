"""Bloom filters that drop most non-matching rows before a join, regardless of the size of the other side.

Both variants have a bounded size, and each value sets two bits in one 64-bit word. With far more values than words
the false positive rate rises, so the next step processes more rows but its result stays exact.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.scratch import checkpoint

MAX_WORDS = 65_536
MAX_BROADCAST_WORDS = 8_000_000
# Extra words cost very little and all but eliminate false positives for small inputs.
_SPARE_WORDS = 1021


def build_bloom_filter(values: DataFrame) -> Callable[[Column], Column]:
    """Return a membership predicate for a single-column table, with no false negatives and few false positives.

    The filter has at most `MAX_WORDS` words and is embedded in the plan as a literal, so it works in any expression.
    """
    size = min(values.count() // 2 + _SPARE_WORDS, MAX_WORDS)
    words_by_index = dict(_build_filter_words(values, size).collect())
    words = F.from_json(
        F.lit(json.dumps([words_by_index.get(index, 0) for index in range(size)])),
        "array<bigint>",
    )
    return lambda value: _might_contain(value, F.get(words, _word(value, size)))


def split_by_bloom_filter(
    df: DataFrame, column: str, values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose `column` might be in `values` and the rest, which includes nulls.

    `values` must have a single column of the same type. The filter is a broadcast table of at most
    `MAX_BROADCAST_WORDS` words, enough for on the order of a hundred million values. Neither output is
    shuffled, and each one rescans `df`.
    """
    size = min(values.count() // 2 + _SPARE_WORDS, MAX_BROADCAST_WORDS)
    value = F.col(column)
    words = F.broadcast(checkpoint(_build_filter_words(values, size)))
    joined = df.join(words, _word(value, size) == F.col("_word"), "left")
    might_match = value.isNotNull() & _might_contain(value, F.zeroifnull("_bits"))
    return joined.where(might_match).drop(*words.columns), joined.where(
        ~might_match
    ).drop(*words.columns)


def _build_filter_words(values: DataFrame, size: int) -> DataFrame:
    value = F.col(values.columns[0])
    return values.groupBy(_word(value, size).alias("_word")).agg(
        F.bit_or(_bits(value)).alias("_bits")
    )


def _might_contain(value: Column, word: Column) -> Column:
    return word.bitwiseAND(_bits(value)) == _bits(value)


def _word(value: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(value), size).cast("int")


def _bits(value: Column) -> Column:
    hashes = (F.hash(value), F.shiftright(F.hash(value), 6))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(63))
        for h in hashes
    )
    return first_bit.bitwiseOR(second_bit)
