"""Machine learning jobs that train on data in the store.

Jobs that train a classifier require an unused `work_dir`. They save the model to its `model` subdirectory, for
`TermClassifier.load`, and write holdout evaluation metrics to the `quality` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.models import (
    domain_verdicts,
    entities,
    evaluation,
    mentions,
    severity,
    tagger,
    themes,
)
from threatlake.schemas import AUXILIARY_TABLES
from threatlake.scratch import as_table, checkpoint, resolve_work_dir
from threatlake.sources.tables import read_or_empty, read_table, table_path
from threatlake.store import Store


def severity_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a severity classifier on the scored vulnerabilities and return predictions for all of them."""
    output_dir = resolve_work_dir(spark, work_dir, "severity-model")
    examples_df = checkpoint(severity.examples(Store(spark, data_dir)))
    predictions_df = checkpoint(
        severity.predict(severity.fit(examples_df, f"{output_dir}/model"), examples_df)
    )
    evaluation.accuracy(predictions_df).write.parquet(table_path(output_dir, "quality"))
    return predictions_df


def learned_tagger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train one classifier per threat tag on the news reports and return each report's score for each tag."""
    output_dir = resolve_work_dir(spark, work_dir, "tag-model")
    examples_df = checkpoint(tagger.examples(Store(spark, data_dir)))
    predictions_df = tagger.predict(
        tagger.fit(examples_df, f"{output_dir}/model"), examples_df
    )
    label_col = F.array_contains("linked", F.col("tag")).alias("label")
    scores_df = checkpoint(
        predictions_df.select("observation_id", "tag", "split", label_col, "score")
    )
    evaluation.area_under_roc(scores_df, ["tag"]).write.parquet(
        table_path(output_dir, "quality")
    )
    return scores_df


def domain_verdict_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a classifier on stored verdicts and score every domain in the certificate log to prioritize lookups."""
    output_dir = resolve_work_dir(spark, work_dir, "verdict-model")
    labels_df = domain_verdicts.labels(Store(spark, data_dir))
    examples_df = domain_verdicts.examples(
        read_table(spark, data_dir, "cert_entries"), labels_df
    )
    scores_df = checkpoint(
        domain_verdicts.predict(
            domain_verdicts.fit(examples_df, f"{output_dir}/model"), examples_df
        )
    )
    metrics_df = evaluation.area_under_roc(
        scores_df.withColumn("verdict", F.lit("malicious")), ["verdict"]
    )
    metrics_df.write.parquet(table_path(output_dir, "quality"))
    return scores_df


def report_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the news reports into ten topics and label each topic with its most distinctive terms."""
    return themes.discover_themes(tagger.get_news_reports(Store(spark, data_dir)))


def threat_entity_extraction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    use_holdout: bool = True,
) -> DataFrame:
    """Suggest tags by extracting malware, threat actor and product names from each observation's text.

    If `data_dir` has these tables, `report_bodies` provides additional text and `entity_names` the known names.
    A quarter of the known names are held out, and the `quality` table reports how well they were recovered.
    Set `use_holdout` to False for production runs.
    """
    store = Store(spark, data_dir)
    aux_tables = {
        name: read_or_empty(spark, schema, table_path(data_dir, name))
        for name, schema in AUXILIARY_TABLES.items()
    }
    known_names_df = as_table(
        entities.normalize_listed_names(aux_tables["entity_names"])
    )
    bodies_df = aux_tables["report_bodies"]
    is_holdout = entities.is_held_out() & F.lit(use_holdout)
    proposals_df = as_table(
        entities.propose_tags(
            store,
            bodies_df,
            known_names_df.where(~is_holdout),
            known_names_df.where(is_holdout),
        )
    )
    if use_holdout:
        metrics_df = entities.quality(
            proposals_df,
            mentions.build_full_texts(store.observations, bodies_df),
            known_names_df.where(is_holdout),
        )
        metrics_df.write.parquet(
            table_path(resolve_work_dir(spark, work_dir, "entities"), "quality")
        )
    return proposals_df
