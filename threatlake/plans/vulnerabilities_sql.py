"""DuckDB reference queries for `plans.vulnerabilities`."""

from threatlake.plans.shared_sql import (
    LANDED_CVES_CTE,
    TAG_LINKS_CTE,
    CVE_MENTIONS_CTE,
    OBSERVATION_SOURCES_CTE,
    day,
    instant,
    try_parse_json,
    metric,
    cvss_rating,
    severity,
)
from threatlake.vocabulary import SEVERITIES

_STORED_CVES_CTE = f"""{OBSERVATION_SOURCES_CTE}, stored AS (
    SELECT id, raw_json, {try_parse_json("raw_json", "OBJECT")} AS cve FROM sourced WHERE source = 'nvd_cve'
)"""

CVE_FILE_BACKFILL = f"""
WITH elements AS (
    SELECT unnest(json_extract({try_parse_json("body", "OBJECT")}, '$.vulnerabilities[*].cve')) AS cve
    FROM (SELECT DISTINCT payload_id, body FROM payloads WHERE source_name = 'nvd_cve')
), fields AS (
    SELECT cve ->> 'id' AS cve_id, cve ->> 'published' AS published, cve ->> 'lastModified' AS modified FROM elements
)
SELECT cve_id, count(*) AS occurrences, min({instant("published")}) AS published_at,
       max({instant("modified")}) AS last_modified
FROM fields WHERE cve_id <> '' GROUP BY cve_id
"""

CVE_LATEST_UPSERT = f"""
WITH {_STORED_CVES_CTE}, {LANDED_CVES_CTE}, texts AS (
    SELECT cve ->> 'id' AS cve_id, cve ->> 'lastModified' AS modified, {severity("cve")} AS severity, landed, id, place
    FROM (
        SELECT cve, false AS landed, id, 0 AS place FROM stored
        UNION ALL SELECT cve, true, payload_id, item_pos FROM landed_cves
    )
), versions AS (
    SELECT *, {instant("modified")} AS last_modified,
           row_number() OVER (ORDER BY last_modified DESC NULLS LAST, landed, id, place) AS preference
    FROM texts WHERE cve_id <> ''
)
SELECT cve_id, max(last_modified) AS last_modified, first(severity ORDER BY preference) AS severity,
       first(severity ORDER BY preference) FILTER (NOT landed) AS stored_severity,
       CASE WHEN bool_and(landed) THEN 'inserted' WHEN first(landed ORDER BY preference) THEN 'updated'
            ELSE 'kept' END AS action
FROM versions GROUP BY cve_id
"""

REPROCESS_RAW_CVES = f"""
WITH {_STORED_CVES_CTE}
SELECT id AS observation_id,
       CASE WHEN raw_json IS NULL THEN 'missing' WHEN cve IS NULL THEN 'malformed' ELSE 'ok' END AS raw_state,
       {metric("cve")} AS metric,
       CAST({cvss_rating("cve")} ->> '$.cvssData.baseScore' AS DOUBLE) AS base_score, cve ->> 'vulnStatus' AS vuln_status,
       CASE WHEN cve IS NOT NULL THEN coalesce(json_array_length(cve, '$.references'), 0)::INTEGER
            END AS reference_count
FROM stored
"""

SEVERITY_MIX_SHIFT = f"""
WITH {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE}, rated AS (
    SELECT date_trunc('month', {day(instant("published_at"))}) AS month, tag
    FROM sourced JOIN linked USING (id) WHERE source = 'nvd_cve' AND tag IN {SEVERITIES} AND month IS NOT NULL
), mix AS (
    SELECT month, severity, count(*) FILTER (tag = severity) AS cve_count, avg((tag = severity)::INTEGER) AS share
    FROM (SELECT *, unnest({list(SEVERITIES)}) AS severity FROM rated) GROUP BY month, severity
)
SELECT strftime(m.month, '%Y-%m') AS year_month, m.severity, m.cve_count, m.share, earlier.share AS previous_share
FROM mix m LEFT JOIN mix earlier ON earlier.severity = m.severity AND earlier.month + INTERVAL 1 MONTH = m.month
"""

CVE_MENTIONS = f"""
WITH {CVE_MENTIONS_CTE}, {TAG_LINKS_CTE}, entries AS (
    SELECT external_id AS cve_id, collected_at AS stored_at, list_position({list(SEVERITIES)}, tag) AS level, tag
    FROM sourced LEFT JOIN linked USING (id) WHERE source = 'nvd_cve'
)
SELECT cve_id, count(DISTINCT id) AS reports, count(DISTINCT source_id) AS sources,
       min(collected_at) AS first_mentioned_at, min(stored_at) AS stored_at, arg_max(tag, level) AS severity
FROM mentions LEFT JOIN entries USING (cve_id) GROUP BY cve_id
"""

REPORT_CLUSTERS = f"""
WITH RECURSIVE {CVE_MENTIONS_CTE},
related AS (SELECT DISTINCT a.cve_id, b.cve_id AS other FROM mentions a JOIN mentions b USING (id)),
lowest (cve_id, cluster_id) USING KEY (cve_id) AS (
    SELECT cve_id, min(id) FROM mentions GROUP BY cve_id
    UNION ALL
    SELECT other, min(l.cluster_id)
    FROM lowest l JOIN related USING (cve_id) JOIN recurring.lowest known ON known.cve_id = other
    WHERE l.cluster_id < known.cluster_id GROUP BY other
)
SELECT DISTINCT id AS observation_id, cluster_id, count(DISTINCT id) OVER story AS cluster_size,
       count(DISTINCT cve_id) OVER story AS cluster_cves
FROM mentions JOIN lowest USING (cve_id) WINDOW story AS (PARTITION BY cluster_id)
"""
