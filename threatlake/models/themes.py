"""Unsupervised topic clustering of news reports."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.text import null_to_empty, report_text
from threatlake.models.terms import hashed, words
from threatlake.scratch import as_table, checkpoint
from threatlake.sources.tables import spread

TERMS_PER_THEME = 5
# Feature vector size. Terms are hashed into buckets, so there is no vocabulary cutoff.
NUM_HASH_BUCKETS = 1 << 16

# Sentinel term added to every report, because cosine distance is undefined for an empty report's zero vector.
_ALL_REPORTS_KEY = "*"

# Base weight of a term that never appears in a headline, relative to the boost for one that always does.
_BODY_WORD_WEIGHT = 0.1


def discover_themes(
    reports: DataFrame,
    num_themes: int = 10,
    seed: int = 0,
    num_features: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Return `(observation_id, theme, theme_terms)` for reports with `title` and `summary` columns.

    Themes are k-means clusters of hashed TF-IDF vectors, using cosine distance. Boilerplate recurs as
    often as real topics do, so each term is also weighted by the fraction of reports containing it
    that have it in their headline.
    """
    tokenized = as_table(
        spread(reports).select(
            "observation_id",
            words(report_text()).alias("terms"),
            words(null_to_empty("title")).alias("headline"),
        )
    )
    num_reports = tokenized.count()
    weights = (
        tokenized.select("headline", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("reports"),
            F.expr("avg(int(array_contains(headline, term))) AS headlined"),
        )
        .withColumn(
            "weight",
            F.log((num_reports + 1) / F.col("reports"))
            * (_BODY_WORD_WEIGHT + F.sqrt("headlined")),
        )
    )
    clustered = (
        _cluster_reports(tokenized, num_reports, num_themes, seed, num_features)
        if num_reports
        else tokenized.withColumn("theme", F.lit(0))
    )
    labels = F.broadcast(_top_terms_per_theme(clustered, weights))
    labelled = clustered.join(labels, "theme", "left")
    return labelled.select(
        "observation_id", "theme", null_to_empty("theme_terms").alias("theme_terms")
    )


def _cluster_reports(
    tokenized: DataFrame,
    num_reports: int,
    num_themes: int,
    seed: int,
    num_features: int,
) -> DataFrame:
    """Assign each report a k-means cluster. Rows are sorted so seeded initialization does not depend on read order."""
    padded = tokenized.withColumn("padded", F.array_append("terms", _ALL_REPORTS_KEY))
    vectorized = hashed(
        hashed(padded, num_features, "padded", "counts"),
        num_features,
        "headline",
        "headlined",
    )
    sums = vectorized.agg(
        *[Summarizer.sum(F.col(column)) for column in ("counts", "headlined")]
    ).first()
    doc_freq = np.maximum(sums[0].toArray(), 1)
    headline_freq = sums[1].toArray()
    weights = np.log((num_reports + 1) / doc_freq) * (
        _BODY_WORD_WEIGHT + np.sqrt(headline_freq / doc_freq)
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    scaled = scaler.transform(vectorized).select("observation_id", "terms", "features")
    vectors = checkpoint(scaled.orderBy("observation_id"))
    kmeans = KMeans(
        k=num_themes,
        distanceMeasure="cosine",
        seed=seed,
        maxIter=20,
        tol=1e-3,
        predictionCol="theme",
    )
    return checkpoint(kmeans.fit(vectors).transform(vectors).drop("features"))


def _top_terms_per_theme(clustered: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per theme, listing the terms that are frequent in it and rare elsewhere."""
    term_score = F.expr("weight * count * count / reports")
    return (
        clustered.select("theme", F.explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
        .join(weights, "term")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("theme").orderBy(term_score.desc(), "term")
            ),
        )
        .where(F.col("place") <= TERMS_PER_THEME)
        .groupBy("theme")
        .agg(F.expr("listagg(term, ', ') WITHIN GROUP (ORDER BY place) AS theme_terms"))
    )
