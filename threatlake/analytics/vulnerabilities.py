"""Analytics on stored vulnerabilities and the reports that mention them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.expressions import with_pushdown_barrier
from threatlake.functions.json_text import whole_object
from threatlake.functions.tagging import cve_ids, level_name
from threatlake.functions.text import report_text
from threatlake.functions.times import (
    parse_iso_timestamp_sql,
    month_index,
    utc_day,
    year_month,
)
from threatlake.operators.components import connected_components
from threatlake.operators.skew import make_skew_joiner, salted_join
from threatlake.scratch import as_table, checkpoint
from threatlake.sources import cve
from threatlake.sources.tables import spread
from threatlake.store import Store
from threatlake.vocabulary import SEVERITIES, VULNERABILITIES


def read_stored_vulnerabilities(store: Store) -> DataFrame:
    """Return stored vulnerabilities with `raw_json` parsed into `cve`, which is null unless it is one valid JSON object."""
    entries = spread(store.observations_of(VULNERABILITIES).select("id", "raw_json"))
    return with_pushdown_barrier(
        entries, "cve", F.from_json(whole_object(F.col("raw_json")), cve.CVE_SCHEMA)
    )


def reparse_raw_json(store: Store) -> DataFrame:
    """Extract the vulnerability fields that ingestion skips from `raw_json`, along with its parse status."""
    cve_col = F.col("cve")
    raw_state = (
        F.when(F.col("raw_json").isNull(), "missing")
        .when(cve_col.isNull(), "malformed")
        .otherwise("ok")
    )
    return read_stored_vulnerabilities(store).select(
        F.col("id").alias("observation_id"),
        raw_state.alias("raw_state"),
        cve.get_preferred_metric(cve_col).alias("metric"),
        cve.get_preferred_rating(cve_col)["cvssData"]["baseScore"].alias("base_score"),
        cve_col["vulnStatus"].alias("vuln_status"),
        F.when(
            cve_col.isNotNull(), F.zeroifnull(F.array_size(cve_col["references"]))
        ).alias("reference_count"),
    )


def monthly_severity_shares(store: Store) -> DataFrame:
    """Return each severity's share per publication month and the previous month; the window has one row per month."""
    month = F.trunc(utc_day(parse_iso_timestamp_sql("published_at")), "month")
    entries = store.observations_of(VULNERABILITIES).select(
        F.col("id").alias("observation_id"), month.alias("month")
    )
    counts = F.create_map(
        *[
            col
            for severity in SEVERITIES
            for col in (F.lit(severity), F.count_if(F.col("tag") == severity))
        ]
    )
    prev_month_window = (
        Window.partitionBy("severity")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return (
        entries.join(store.named_links(SEVERITIES), "observation_id")
        .groupBy("month")
        .agg(counts.alias("counts"), F.count("month").alias("dated"))
        .where("dated > 0")
        .select("month", "dated", F.explode("counts").alias("severity", "cve_count"))
        .withColumn("share", F.col("cve_count") / F.col("dated"))
        .withColumn("previous_share", F.max("share").over(prev_month_window))
        .select(
            year_month("month").alias("year_month"),
            "severity",
            "cve_count",
            "share",
            "previous_share",
        )
    )


def mentions(store: Store) -> DataFrame:
    """Return mention statistics for each CVE ID cited in reports, plus its collection time and severity if stored."""
    mention_stats = (
        _reports_citing_cves(store)
        .select("source_id", "collected_at", F.explode("cves").alias("cve_id"))
        .groupBy("cve_id")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("source_id").alias("sources"),
            F.min("collected_at").alias("first_mentioned_at"),
        )
    )
    stored_cves = (
        store.observations_of(VULNERABILITIES)
        .join(store.highest_level(SEVERITIES), "id", "left")
        .groupBy(F.col("external_id").alias("cve_id"))
        .agg(
            F.min("collected_at").alias("stored_at"),
            level_name(F.max("level"), SEVERITIES).alias("severity"),
        )
    )
    return mention_stats.join(stored_cves, "cve_id", "left")


def cluster_reports(store: Store) -> DataFrame:
    """Assign each report that cites a CVE to a cluster of reports connected by shared CVE IDs.

    Graph nodes are CVE IDs rather than reports: each report links its IDs to its smallest one. A report
    with a single ID adds no edge between nodes, so a frequently cited CVE does not enlarge the graph.
    """
    reports = checkpoint(
        _reports_citing_cves(store).selectExpr(
            "id AS observation_id", "cves", "array_min(cves) AS node"
        )
    )
    edges = checkpoint(reports.selectExpr("node AS a", "explode(cves) AS b").distinct())
    components = as_table(connected_components(edges))
    assignments = checkpoint(
        make_skew_joiner(reports.drop("cves"), "node")(components).drop("node")
    )
    clusters = (
        assignments.groupBy("component")
        .agg(
            F.min("observation_id").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
        )
        .join(
            components.groupBy("component").agg(F.count("*").alias("cluster_cves")),
            "component",
            "left",
        )
    )
    return salted_join(assignments, clusters, "component", size="cluster_size").drop(
        "component"
    )


def _reports_citing_cves(store: Store) -> DataFrame:
    """Return observations from outside the vulnerability source that mention a CVE, with the IDs in `cves`."""
    reports = store.observations_of(F.col("name") != VULNERABILITIES)
    return with_pushdown_barrier(reports, "cves", cve_ids(report_text())).where(
        "size(cves) > 0"
    )
