"""Graph analytics for pivoting between domains that share certificates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators.distances import find_nearest_seeds
from threatlake.operators.memberships import find_components, shared
from threatlake.operators.neighbourhoods import propagate_scores
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table, checkpoint
from threatlake.sources.certificates import get_cert_domain_pairs
from threatlake.store import Store
from threatlake.vocabulary import REPUTATION


def malicious_domains(store: Store) -> DataFrame:
    """Return the `domain` of each stored lookup that is tagged malicious."""
    malicious_ids = store.named_links(["malicious"]).selectExpr("observation_id AS id")
    return (
        store.observations_of(REPUTATION)
        .join(malicious_ids, "id", "left_semi")
        .selectExpr("external_id AS domain")
    )


def cluster_domains(cert_entries: DataFrame) -> DataFrame:
    """Cluster domains by shared certificates, labeling each with its cluster's minimum domain and size."""
    memberships = _certificate_memberships(cert_entries)
    assignments = checkpoint(
        memberships.select("node")
        .distinct()
        .join(find_components(shared(memberships)), "node", "left")
        .selectExpr("node AS domain", "coalesce(component, node) AS component")
    )
    clusters = assignments.groupBy("component").agg(
        F.min("domain").alias("cluster"), F.count("*").alias("cluster_size")
    )
    return salted_join(assignments, clusters, "component", size="cluster_size").drop(
        "component"
    )


def distance_to_seeds(cert_entries: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable domain's nearest seed and its distance in shared-certificate hops."""
    distances = find_nearest_seeds(
        _certificate_memberships(cert_entries), seeds.selectExpr("domain AS node")
    )
    return distances.toDF("domain", "hops", "nearest_seed")


def propagate_risk_scores(
    cert_entries: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    iterations: int = 10,
) -> DataFrame:
    """Compute each domain's `risk` by propagating a prior of 1 from the `seeds` through shared certificates."""
    memberships = _certificate_memberships(cert_entries)
    seed_priors = seeds.selectExpr("domain AS node", "1D AS prior").distinct()
    priors = as_table(
        memberships.select("node")
        .distinct()
        .join(seed_priors, "node", "left")
        .fillna(0, ["prior"])
    )
    return propagate_scores(memberships, priors, damping, iterations).toDF(
        "domain", "risk", "neighbours"
    )


def _certificate_memberships(cert_entries: DataFrame) -> DataFrame:
    return checkpoint(get_cert_domain_pairs(cert_entries).toDF("group", "node"))
