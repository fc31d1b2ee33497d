"""One text classifier per threat tag, to catch what keywords miss, such as "file locker" for `ransomware`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.text import report_text
from threatlake.models.evaluation import split
from threatlake.models.terms import DEFAULT_SCORE, TermClassifier, words
from threatlake.store import Store

LEARNED_TAGS = ("phishing", "ransomware", "malware", "botnet", "exploit")


def get_news_reports(store: Store) -> DataFrame:
    """Return the observations from all RSS feeds, with `id` renamed to `observation_id`."""
    return store.observations_of(F.col("type") == "rss").withColumnRenamed(
        "id", "observation_id"
    )


def with_terms(reports: DataFrame) -> DataFrame:
    """Add `terms`, the model's only input: the words of the report's `title` and `summary`."""
    return reports.withColumn("terms", words(report_text()))


def examples(store: Store, tags: Sequence[str] = LEARNED_TAGS) -> DataFrame:
    """Build `(observation_id, split, terms, linked)`, where `linked` is the subset of `tags` that the report has."""
    linked_tags_df = (
        store.named_links(tags)
        .groupBy("observation_id")
        .agg(F.collect_set("tag").alias("linked"))
    )
    return (
        get_news_reports(store)
        .join(linked_tags_df, "observation_id", "left")
        .withColumns(
            {"split": split(F.lit(True)), "linked": F.coalesce("linked", F.array())}
        )
        .transform(with_terms)
        .select("observation_id", "split", "terms", "linked")
    )


def fit(
    labelled_df: DataFrame, model_dir: str, tags: Sequence[str] = LEARNED_TAGS
) -> TermClassifier | None:
    train_df = labelled_df.where("split = 'train'")
    return TermClassifier.fit(
        train_df, {tag: F.array_contains("linked", tag) for tag in tags}, model_dir
    )


def predict(
    model: TermClassifier | None, reports: DataFrame, tags: Sequence[str] = LEARNED_TAGS
) -> DataFrame:
    """Return one row per report (see `with_terms`) and `tag`, with `score`, the probability that the tag applies."""
    passthrough_cols = reports.drop("terms").columns
    exploded_tag = F.explode(F.lit(list(tags))).alias("tag")
    if model is None:
        return reports.select(
            *passthrough_cols, exploded_tag, F.lit(DEFAULT_SCORE).alias("score")
        )
    scored_df = model.with_probabilities(reports)
    return scored_df.select("*", exploded_tag).selectExpr(
        *passthrough_cols, "tag", "1 - probabilities[tag][0] AS score"
    )
