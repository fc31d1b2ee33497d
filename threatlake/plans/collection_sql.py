"""DuckDB reference queries for `plans.collection`, excluding the feeds and listings, which DuckDB cannot parse."""

from threatlake.plans.shared_sql import (
    HOSTS_CTE,
    LANDED_CVES_CTE,
    LOOKUPS_CTE,
    SUBDOMAIN_SEARCH_CTE,
    WATCHLIST_CTE,
    severity,
)

CVE_RECORDS = f"""
WITH {LANDED_CVES_CTE}, described AS (
    SELECT *, json_extract(cve, '$.descriptions[*]') AS descriptions,
           list_transform(descriptions, lambda text: json_extract_string(text, '$.lang')) AS languages
    FROM landed_cves
)
SELECT run_id, payload_id, item_pos, cve_id AS title, 'https://nvd.nist.gov/vuln/detail/' || cve_id AS url,
       coalesce(descriptions[list_position(languages, 'en')] ->> 'value', '') AS summary,
       cve ->> 'published' AS published_at, cve_id AS external_id, concat_ws(', ', 'cve', {severity("cve")}) AS tags,
       CAST(cve AS VARCHAR) AS raw_json
FROM described
"""

REPUTATION_RECORDS = f"""
WITH {WATCHLIST_CTE}, {LOOKUPS_CTE}, described AS (
    SELECT *, list_aggregate(doc ->> '$.data.attributes.categories.*', 'string_agg', ', ') AS categories FROM lookups
)
SELECT run_id, payload_id, 0 AS item_pos, 'VirusTotal domain reputation: ' || domain AS title,
       'https://www.virustotal.com/gui/domain/' || domain AS url,
       concat('VT reputation score: ', coalesce(doc ->> '$.data.attributes.reputation', '0'),
              '. Detections -- malicious: ', malicious, ', suspicious: ', suspicious,
              ', harmless: ', coalesce(doc ->> '$.data.attributes.last_analysis_stats.harmless', '0'), '.',
              ' Categories: ' || categories || '.') AS summary,
       domain AS external_id, verdict AS tags
FROM described WHERE domain IN (SELECT domain FROM watched)
"""

SUBDOMAIN_RECORDS = f"""
WITH {SUBDOMAIN_SEARCH_CTE}
SELECT run_id, payload_id, CAST(row_number() OVER (PARTITION BY payload_id ORDER BY host) - 1 AS INTEGER) AS item_pos,
       'Subdomain via certificate transparency: ' || host AS title, 'https://crt.sh/?q=' || host AS url,
       'Observed in a public CA certificate for ' || domain || ', found via crt.sh.' AS summary,
       host AS external_id, 'subdomain' AS tags
FROM searched
"""

WATCHLIST_SCAN = f"WITH {WATCHLIST_CTE} SELECT * FROM watched"

WATCHLIST_HEAD = f"""
WITH {WATCHLIST_CTE}
SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS position, domain FROM watched ORDER BY pos LIMIT 4
"""

WATCHLIST_LOOKUP = f"""
WITH {WATCHLIST_CTE}, expected AS (
    SELECT domain, unnest(['virustotal', 'crtsh_subdomains']) AS source_name, first_pos
    FROM (SELECT domain, min(pos) AS first_pos FROM watched GROUP BY domain)
)
SELECT domain, e.source_name, first_pos, count(DISTINCT payload_id) AS responses, max(fetched_at) AS last_fetched_at,
       last(status ORDER BY fetched_at, payload_id) AS last_status
FROM expected e LEFT JOIN payloads p ON p.request_key = domain AND p.source_name = e.source_name
GROUP BY ALL
"""

DOMAIN_SCOPE_MATCH = f"""
WITH {WATCHLIST_CTE}, {HOSTS_CTE}
SELECT w.domain, host, count(DISTINCT cert_id) AS certificates, min(entry_timestamp) AS first_logged_at
FROM hosts JOIN watched w ON ends_with('.' || host, '.' || w.domain)
GROUP BY ALL
"""
