"""Detect license notices using MinHash LSH for candidate retrieval and shingle containment for verification.

Texts and templates are split into overlapping windows of shingles in the same way. A short notice covers only a small
part of a window, so each band is a single MinHash value. Suppose a text contains n of a template's shingles, and
consider the one with the lowest hash in a given band. Its text window and its template window collide unless one of
their u unshared shingles has an even lower hash, so the band collides with probability at least n / (n + u). Each
template is indexed with enough bands to bring the probability of no collision below the miss rate.

The lowest shared shingle is almost certainly among the template's lowest few, so only those values are indexed for
each band. A full license text therefore produces no more index entries or verifications than a short notice.

The implementation is pure Spark SQL and never shuffles text. Retrieval is a broadcast join with the index of template
ids, and verification is a broadcast join with the templates, which are no larger than the list the caller passes in.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once, with_pushdown_barrier
from threatlake.llm.license_templates import NO_LICENSE, TEMPLATES

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6
WINDOW, STRIDE = 8, 6

# Probability that a band's indexed values omit the one that would collide, as a fraction of the miss rate.
_INDEX_MISS_RATE = 1e-3
_REQUIRED_PHRASE_PATTERN = r"(?s)<<(.*?)>>"


def scan(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_rate: float = MISS_RATE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return `(doc_id, license, containment, shared_shingles)` for each license found anywhere in a document's text.

    `templates` are `(license, text)` pairs with at least `shingle_words` words each. Words are case-insensitive runs
    of letters and digits. Containment is the fraction of a template's distinct shingles found in one region of the
    text. A match with enough shingles within twice the template's length is missed with probability at most
    `miss_rate`. Phrases that identify the license are enclosed in `<<` and `>>` in a template and must all be present.

    A match is superseded by one with a strict superset of its shingles, or with the same shingles and higher
    containment; ties are all reported. "All rights reserved" also appears at the start of many open-source licenses,
    so it is reported only when nothing else matches.

    Documents without a notice, including null and empty texts, produce no rows, and neither does an empty input.
    Rows with the same `doc_id`, including null, are aggregated together. Other columns are ignored.
    """
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("the containment and the miss rate must lie between 0 and 1")
    templates_df, max_bands = _prepare_templates(
        docs.sparkSession, templates, min_containment, miss_rate, shingle_words
    )
    shingles_df = with_pushdown_barrier(
        docs.select("doc_id", "text"), "shingles", shingles("text", shingle_words)
    ).drop("text")

    nearby_shingles = F.slice(
        "shingles",
        F.greatest(F.col("start") - F.col("reach"), F.lit(0)) + 1,
        2 * F.col("reach") + WINDOW,
    )
    match_struct = F.expr(
        "struct(size(shared) / size(wording) AS containment, size(shared) AS size, shared)"
    )
    matches_df = (
        _minhash_bands(shingles_df, F.lit(max_bands))
        .join(
            F.broadcast(
                _build_template_index(templates_df, min_containment, miss_rate)
            ),
            "value",
        )
        .join(F.broadcast(templates_df.drop("shingles", "bands")), "template")
        .withColumn("shared", F.array_intersect("wording", nearby_shingles))
        .where("size(shared) >= needed AND size(array_except(deciding, shared)) = 0")
        .groupBy("doc_id", "template", "license")
        .agg(F.max(match_struct).alias("best"))
    )
    return _resolve_competing_matches(matches_df.select("doc_id", "license", "best.*"))


def shingles(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit hash of each `shingle_words`-word shingle in order, or null if the text has too few words."""

    def hash_shingles(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= shingle_words,
            F.sequence(F.lit(0), F.size(words) - shingle_words),
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + i) for i in range(shingle_words))
            ),
        )

    return bind_once(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), hash_shingles
    )


def required_band_count(
    num_shingles: Column, min_shared: Column, miss_rate: float
) -> Column:
    """Return the number of bands needed for a template when `min_shared` of its distinct shingles must match."""
    max_unshared = WINDOW - 1 + F.least(num_shingles - min_shared, F.lit(WINDOW - 1))
    band_miss_rate = (
        max_unshared / (min_shared + max_unshared) + miss_rate * _INDEX_MISS_RATE
    )
    return F.ceil(F.log(F.lit(miss_rate)) / F.log(band_miss_rate)).cast("int")


def _minhash_bands(df: DataFrame, num_bands: Column) -> DataFrame:
    """Explode to one row per window of `shingles` and `band`, adding the window's `start` and MinHash `value`."""
    last_index = F.size("shingles") - 1
    starts = F.sequence(
        F.lit(0), F.greatest(last_index - (WINDOW - STRIDE), F.lit(0)), F.lit(STRIDE)
    )
    shingle_cols = {
        f"member_{i}": F.get("shingles", F.least(F.col("start") + i, last_index))
        for i in range(WINDOW)
    }
    return (
        df.where("shingles IS NOT NULL")
        .withColumn("start", F.explode(starts))
        .withColumns(shingle_cols)
        .withColumn("band", F.explode(F.sequence(F.lit(1), num_bands)))
        .withColumn(
            "value",
            F.least(
                *(
                    F.xxhash64(F.col(name).bitwiseXOR(F.col("band")))
                    for name in shingle_cols
                )
            ),
        )
        .drop(*shingle_cols)
    )


def _prepare_templates(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    min_containment: float,
    miss_rate: float,
    shingle_words: int,
) -> tuple[DataFrame, int]:
    """Return a DataFrame with each template's shingles and match criteria, and the maximum band count."""
    if not templates:
        raise ValueError("there is no template to look for")
    template_array = F.array(
        *(
            F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
            for name, text in templates
        )
    )
    text = F.col("entry.text")
    required_phrases = F.regexp_extract_all(text, F.lit(_REQUIRED_PHRASE_PATTERN))
    required_shingles = F.flatten(
        F.array_compact(
            F.transform(
                required_phrases, lambda phrase: shingles(phrase, shingle_words)
            )
        )
    )
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "entry"))
        .select(
            "template",
            "entry.license",
            required_shingles.alias("deciding"),
            shingles(text, shingle_words).alias("shingles"),
        )
        .withColumns(
            {"wording": F.array_distinct("shingles"), "reach": 2 * F.size("shingles")}
        )
        .withColumn("needed", F.ceil(F.round(F.size("wording") * min_containment, 9)))
        .withColumn(
            "bands", required_band_count(F.size("wording"), F.col("needed"), miss_rate)
        )
    )
    invalid_license, max_bands = templates_df.agg(
        F.min(F.when(F.isnull("shingles"), F.col("license"))), F.max("bands")
    ).first()
    if invalid_license is not None:
        raise ValueError(
            f"a template of {invalid_license} has fewer than {shingle_words} words"
        )
    return templates_df, max_bands


def _build_template_index(
    templates_df: DataFrame, min_containment: float, miss_rate: float
) -> DataFrame:
    """Build the `(value, template)` index from the lowest MinHash values of each band.

    Enough values are kept that a match is very unlikely to lack all of the corresponding shingles.
    """
    values_per_band = (
        1
        if min_containment == 1
        else math.ceil(math.log(miss_rate * _INDEX_MISS_RATE, 1 - min_containment))
    )
    minhash_df = (
        _minhash_bands(templates_df, F.col("bands"))
        .select("template", "band", "value")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("template", "band").orderBy("value"))
    return (
        minhash_df.withColumn("place", rank)
        .where(F.col("place") <= values_per_band)
        .select("value", "template")
    )


def _resolve_competing_matches(matches_df: DataFrame) -> DataFrame:
    """Drop superseded matches and keep the best remaining match per document and license."""

    def is_superseded(match: Column) -> Column:
        def supersedes_match(other: Column) -> Column:
            ranks_higher = F.array(other.size, other.containment) > F.array(
                match.size, match.containment
            )
            is_superset = F.size(F.array_except(match.shared, other.shared)) == 0
            return (ranks_higher & is_superset) | (
                (match.license == NO_LICENSE) & (other.license != NO_LICENSE)
            )

        return F.exists("matches", supersedes_match)

    return (
        matches_df.groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("license", "containment", "size", "shared")).alias(
                "matches"
            )
        )
        .select(
            "doc_id", F.inline(F.filter("matches", lambda match: ~is_superseded(match)))
        )
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", "size")).alias("best"))
        .select(
            "doc_id",
            "license",
            "best.containment",
            F.col("best.size").alias("shared_shingles"),
        )
    )
