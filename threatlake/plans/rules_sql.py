"""DuckDB reference queries for `plans.rules`, excluding jobs that parse RSS feeds or listing pages."""

from threatlake.plans.shared_sql import (
    HASH_BASIS_EXPR,
    HOSTNAME_PATTERN,
    LANDED_CVES_CTE,
    LOOKUPS_CTE,
    MATCHED_KEYWORDS_EXPR,
    OBSERVATION_SOURCES_CTE,
    json_responses_sql,
    day,
    instant,
    metric,
    severity,
    strip,
)

LOOKUP_STATUS_FILTER = """
SELECT source_name, status,
       CASE WHEN fetch_error IS NOT NULL THEN 'fail' WHEN status < 400 THEN 'read'
            WHEN status = 404 AND source_name = 'virustotal' THEN 'skip' ELSE 'fail' END AS action,
       count(DISTINCT payload_id) AS responses
FROM payloads GROUP BY ALL
"""

RECORD_CONFORM = """
SELECT doc_id AS record_id, 'documents' AS source_name, text AS title, NULL::VARCHAR AS url, NULL::VARCHAR AS summary,
       NULL::VARCHAR AS published_at, NULL::VARCHAR AS external_id, NULL::VARCHAR AS raw_json, lang AS tags
FROM documents
"""

CONTENT_HASH = f"""
WITH {OBSERVATION_SOURCES_CTE}
SELECT id AS observation_id, {HASH_BASIS_EXPR} AS basis, sha256(source || '|' || basis) AS content_hash,
       sha256(source || '|' || basis) = sourced.content_hash AS as_stored
FROM sourced
"""

KEYWORD_TAGS = f"""
SELECT id AS observation_id, list_aggregate({MATCHED_KEYWORDS_EXPR}, 'string_agg', ', ') AS tags FROM observations
"""

CVE_ID_FILTER = f"""
WITH {LANDED_CVES_CTE}
SELECT payload_id, count(cve_id)::INTEGER AS kept,
       (coalesce(max(json_array_length(doc, '$.vulnerabilities')), 0) - kept)::INTEGER AS dropped
FROM {json_responses_sql("nvd_cve", "OBJECT")} LEFT JOIN landed_cves USING (payload_id) GROUP BY payload_id
"""

SEVERITY_TAGS = f"""
WITH {LANDED_CVES_CTE}
SELECT payload_id, item_pos, cve_id, {metric("cve")} AS metric, {severity("cve")} AS severity FROM landed_cves
"""

VERDICT_TAGS = (
    f"WITH {LOOKUPS_CTE} SELECT payload_id, domain, fetched_at, verdict FROM lookups"
)

HOSTNAME_FILTER = f"""
SELECT name, ltrim(lower({strip("name")}), '*.') AS host, count(*) AS occurrences,
       regexp_full_match(host, '{HOSTNAME_PATTERN}') AS accepted
FROM (SELECT unnest(string_split(name_value, chr(10))) AS name FROM cert_entries) GROUP BY name
"""

DATE_KEY = f"""
SELECT published_at, count(*) AS observations, {instant("published_at")} AS instant, {day("instant")} AS date_key
FROM observations GROUP BY published_at
"""
