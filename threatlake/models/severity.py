"""Predict the severity of unscored vulnerabilities from their description alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.tagging import level_name, level_number
from threatlake.functions.text import null_to_empty
from threatlake.models.evaluation import split
from threatlake.models.terms import TermClassifier, words
from threatlake.store import Store
from threatlake.vocabulary import SEVERITIES, VULNERABILITIES


def with_terms(entries: DataFrame) -> DataFrame:
    """Add `terms`, the model's only input: the words of the vulnerability's `summary`."""
    return entries.withColumn("terms", words(null_to_empty("summary")))


def examples(store: Store) -> DataFrame:
    """Build `(observation_id, split, label, terms)` for each stored vulnerability, labelled by its highest severity."""
    return (
        store.observations_of(VULNERABILITIES)
        .join(store.highest_level(SEVERITIES), "id", "left")
        .transform(with_terms)
        .select(
            F.col("id").alias("observation_id"),
            split(F.col("level").isNotNull()).alias("split"),
            level_name(F.col("level"), SEVERITIES).alias("label"),
            "terms",
        )
    )


def fit(labelled_df: DataFrame, model_dir: str) -> TermClassifier | None:
    train_df = labelled_df.where("split = 'train'")
    return TermClassifier.fit(
        train_df, {"severity": level_number("label", SEVERITIES) - 1}, model_dir
    )


def predict(model: TermClassifier | None, entries: DataFrame) -> DataFrame:
    """Replace `terms` (see `with_terms`) with `predicted`: the most probable severity, or null if there is no model."""
    if model is None:
        return entries.drop("terms").withColumn("predicted", F.lit(None).cast("string"))
    predicted_level = F.expr(
        "array_position(probabilities.severity, array_max(probabilities.severity))"
    )
    scored_df = model.with_probabilities(entries)
    return scored_df.withColumn(
        "predicted", level_name(predicted_level, SEVERITIES)
    ).drop("probabilities")
