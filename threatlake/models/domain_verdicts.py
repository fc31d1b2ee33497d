"""Predict verdicts for domains that were never looked up, using lexical and certificate features."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.analytics.verdicts import earliest_stored_lookups
from threatlake.functions.hostnames import extract_domain
from threatlake.models.evaluation import split
from threatlake.models.terms import DEFAULT_SCORE, TermClassifier
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table, checkpoint
from threatlake.session import run_concurrently
from threatlake.sources.certificates import explode_log_hosts
from threatlake.store import Store

# Domain features, each encoded as one term. Counts are bucketed on a log scale.
_FEATURE_EXPRS = {
    "ending": "substring_index(domain, '.', -1)",
    "digits": "domain RLIKE '[0-9]'",
    "hyphens": "least(regexp_count(domain, '-'), 3)",
    "first_word_length": "least(length(regexp_extract(domain, '^[a-z]*', 0)) DIV 4, 4)",
    "certificates": "floor(log2(certificates))",
    "main_issuer": "main_issuer",
    "shortest_validity": "floor(log2(greatest(shortest_days, 1)))",
    "malicious_neighbours": "round(2 * malicious_share)",
}
_NAME_WORDS_EXPR = "transform(regexp_extract_all(substring_index(domain, '.', 1), '[a-z]+', 0), word -> 'word:' || word)"


def labels(store: Store) -> DataFrame:
    """Return `(domain, split, label)` per looked-up domain. `label` is true if its earliest lookup was malicious."""
    return earliest_stored_lookups(store).select(
        "domain",
        split(F.lit(True)).alias("split"),
        F.col("verdict").eqNullSafe("malicious").alias("label"),
    )


def examples(log_entries_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Build `(domain, split, label, terms)` for each domain in a certificate log, given the output of `labels`."""
    cert_domains_df = (
        explode_log_hosts(log_entries_df)
        .groupBy("cert_id", extract_domain("host").alias("domain"))
        .agg(
            F.expr(
                "min(if(issuer_name IS NULL, NULL, xxhash64(issuer_name))) AS issuer"
            ),
            F.expr(
                "min((unix_seconds(not_after) - unix_seconds(entry_timestamp)) DIV 86400) AS days"
            ),
        )
    )
    cert_domains_df, labels_df = run_concurrently(
        log_entries_df.sparkSession,
        partial(as_table, cert_domains_df),
        partial(as_table, labels_df),
    )
    domain_stats_df = (
        cert_domains_df.groupBy("domain", "issuer")
        .agg(F.count("*").alias("issued"), F.min("days").alias("days"))
        .groupBy("domain")
        .agg(
            F.sum("issued").alias("certificates"),
            F.max_by("issuer", F.struct("issued", "issuer")).alias("main_issuer"),
            F.min("days").alias("shortest_days"),
        )
    )
    features_sql = ", ".join(
        f"concat('{name}:', {expression})"
        for name, expression in _FEATURE_EXPRS.items()
    )
    return checkpoint(
        domain_stats_df.join(
            _neighbour_malicious_share(cert_domains_df, labels_df), "domain", "left"
        )
        .join(labels_df, "domain", "left")
        .selectExpr(
            "domain",
            "coalesce(split, 'unlabelled') AS split",
            "label",
            f"concat(array_compact(array({features_sql})), {_NAME_WORDS_EXPR}) AS terms",
        )
    )


def fit(labelled_df: DataFrame, model_dir: str) -> TermClassifier | None:
    return TermClassifier.fit(
        labelled_df.where("split = 'train'"), {"malicious": F.col("label")}, model_dir
    )


def predict(model: TermClassifier | None, examples_df: DataFrame) -> DataFrame:
    """Replace `terms` in the output of `examples` with `score`, the probability that the domain is malicious."""
    if model is None:
        return examples_df.drop("terms").withColumn("score", F.lit(DEFAULT_SCORE))
    scored_df = model.with_probabilities(examples_df)
    return scored_df.withColumn("score", F.expr("1 - probabilities.malicious[0]")).drop(
        "probabilities"
    )


def _neighbour_malicious_share(
    cert_domains_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return, per domain, the highest fraction of known malicious domains among the others on any of its certificates.

    To prevent label leakage, only training labels are used and the domain's own label is excluded.
    """
    malicious_df = labels_df.where("split = 'train' AND label").selectExpr(
        "domain", "1 AS malicious"
    )
    members_df = (
        cert_domains_df.select("cert_id", "domain")
        .join(malicious_df, "domain", "left")
        .fillna(0, ["malicious"])
    )
    cert_stats_df = (
        members_df.groupBy("cert_id")
        .agg(F.count("*").alias("domains"), F.sum("malicious").alias("all_malicious"))
        .where("domains > 1 AND all_malicious > 0")
    )
    return (
        salted_join(members_df, cert_stats_df, "cert_id", size="domains")
        .where("all_malicious > malicious")
        .groupBy("domain")
        .agg(
            F.expr(
                "max((all_malicious - malicious) / (domains - 1)) AS malicious_share"
            )
        )
    )
