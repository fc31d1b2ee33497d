"""Mine collocations per language: phrases whose words co-occur far more often than expected by chance.

The counts come from a `PhraseIndex`. This module processes only the frequent phrases, entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm.phrase_index import MAX_WORDS, PhraseIndex
from threatlake.operators.ordered import with_preceding_sum
from threatlake.operators.skew import prepare_for_skew_join
from threatlake.scratch import as_table

MIN_COUNT = 100
SUBSUMED_PERCENT = 100
TOP_K = 2000
SCORE_SCALE = 1000

# A phrase is a left extension of its suffix and a right extension of its prefix.
_EXTENSION_OFFSETS = {"left_extension": "1 - words", "right_extension": "words - 1"}


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP_K,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """Return the `top` collocations of each language, ranked by `score_phrases`.

    The output is `(lang, rank, phrase, a, l, r, n, score, left_extension, right_extension)`. Candidates are phrases of
    2 to `max_words` words that occur at least `min_count` times, including overlaps. A phrase is excluded if at least
    `subsumed_percent` percent of its occurrences are inside a single longer candidate. Ties are broken by higher
    frequency, then by byte order.

    `docs` must have `text` and `lang`; other columns are ignored. A null language becomes `und`, null and empty texts
    have no words, long texts are not truncated, and duplicate rows are each counted. Empty input returns no rows.
    """
    _validate_phrase_params(min_count, max_words)
    return mine_collocations_from_index(
        PhraseIndex.of(docs, max_words), min_count, top, subsumed_percent
    )


def mine_collocations_from_index(
    index: PhraseIndex,
    min_count: int = MIN_COUNT,
    top: int = TOP_K,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """Run `mine_collocations` on an existing index, to tune thresholds or add data without rereading old texts."""
    _validate_phrase_params(min_count, index.max_words)
    candidates = score_phrases(index.frequent_phrases(min_count), index.word_totals())
    not_subsumed = 100 * F.greatest(*_EXTENSION_OFFSETS) < subsumed_percent * F.col("a")
    return _top_k_per_language(candidates.where(not_subsumed), top)


def score_phrases(phrases: DataFrame, word_totals: DataFrame) -> DataFrame:
    """Return the counts and score of each multi-word phrase, given an index's `frequent_phrases` and `word_totals`.

    Splitting a phrase that occurs `a` times gives a prefix and a suffix that occur `l` and `r` times among the
    language's `n` words. Each split scores floor(1000 * a * n / (l * r)), and the lowest-scoring split is used, with
    ties going to the first. The last two columns hold the count of the phrase's most common frequent one-word extension
    on each side, or 0 if there is none. No longer phrase can contain it more often.
    """
    multiword = phrases.where("words > 1")
    splits = multiword.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    ).withColumnRenamed("count", "a")
    for name, num_words_expr in (("l", "cut"), ("r", "cut - words")):
        counts = phrases.selectExpr(
            "lang", f"phrase AS {name}_part", f"count AS {name}"
        )
        splits = splits.withColumn(f"{name}_part", _part(num_words_expr)).join(
            counts, ["lang", f"{name}_part"]
        )
    score = F.call_function(
        "div",
        _to_wide_decimal("a") * SCORE_SCALE * _to_wide_decimal("n"),
        _to_wide_decimal("l") * _to_wide_decimal("r"),
    )
    scored = splits.join(prepare_for_skew_join(word_totals), "lang").select(
        "lang",
        "phrase",
        F.struct(score.alias("score"), "cut", "a", "l", "r", "n").alias("weakest"),
    )
    for name, num_words_expr in _EXTENSION_OFFSETS.items():
        extensions = multiword.select(
            "lang", _part(num_words_expr).alias("phrase"), F.col("count").alias(name)
        )
        scored = scored.unionByName(extensions, allowMissingColumns=True)
    return (
        scored.groupBy("lang", "phrase")
        .agg(
            F.min("weakest").alias("weakest"),
            *(F.zeroifnull(F.max(name)).alias(name) for name in _EXTENSION_OFFSETS),
        )
        .where("weakest IS NOT NULL")
        .select("lang", "phrase", "weakest.*", *_EXTENSION_OFFSETS)
        .select("lang", "phrase", "a", "l", "r", "n", "score", *_EXTENSION_OFFSETS)
    )


def _validate_phrase_params(min_count: int, max_words: int) -> None:
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "a collocation has at least two words and occurs at least once"
        )


def _part(num_words_expr: str) -> Column:
    """Return the first `num_words_expr` words of the phrase, or the last ones if the expression is negative."""
    return F.expr(f"substring_index(phrase, ' ', {num_words_expr})")


def _to_wide_decimal(column: str) -> Column:
    """Cast a count to a decimal so that the product of two counts and `SCORE_SCALE` does not overflow."""
    return F.col(column).cast("decimal(16, 0)")


def _top_k_per_language(candidates: DataFrame, top: int) -> DataFrame:
    """Keep the `top` candidates per language, ranking over range partitions so no task sorts a whole language."""
    with_sort_keys = as_table(candidates).withColumns(
        {"lower": -F.col("score"), "rarer": -F.col("a")}
    )
    ranked = with_preceding_sum(
        with_sort_keys, ["lang"], ["lower", "rarer", "phrase"], F.lit(1), "better"
    )
    top_ranked = ranked.where(F.col("better") < top)
    return top_ranked.select(
        "lang", (F.col("better") + 1).alias("rank"), *candidates.drop("lang").columns
    )
