"""Brute-force DuckDB reference queries for the `plans.domains` jobs with exact results."""

from threatlake.plans.shared_sql import (
    HOSTNAME_PATTERN,
    HOSTS_CTE,
    TAG_LINKS_CTE,
    LOOKUPS_CTE,
    SUBDOMAIN_SEARCH_CTE,
    OBSERVATION_SOURCES_CTE,
    WATCHLIST_CTE,
    day,
    strip,
)
from threatlake.vocabulary import LOOKUP_VERDICTS

_WORST_VERDICT_EXPR = f"arg_min(tag, list_position({list(LOOKUP_VERDICTS)}, tag))"

_GRAPH_CTES = f"""{HOSTS_CTE}, {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE},
members AS (SELECT DISTINCT cert_id, domain FROM hosts),
edges AS MATERIALIZED (
    SELECT DISTINCT a.domain, b.domain AS other FROM members a JOIN members b USING (cert_id) WHERE a.domain <> b.domain
),
nodes AS MATERIALIZED (
    SELECT DISTINCT domain, EXISTS (
        SELECT * FROM sourced JOIN linked USING (id)
        WHERE source = 'virustotal' AND tag = 'malicious' AND external_id = domain
    ) AS is_seed
    FROM members
)"""

DOMAIN_PROFILE = f"""
WITH {WATCHLIST_CTE}, {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE}, verdicts AS (
    SELECT external_id AS domain, {_WORST_VERDICT_EXPR} AS verdict
    FROM sourced JOIN linked USING (id) WHERE source = 'virustotal' GROUP BY ALL
), known AS (SELECT * FROM sourced WHERE source = 'crtsh_subdomains')
SELECT domain, verdict, count(DISTINCT external_id) AS hosts, max(collected_at) AS newest_host_at
FROM watched LEFT JOIN verdicts USING (domain) LEFT JOIN known ON ends_with('.' || external_id, '.' || domain)
GROUP BY ALL
"""

VERDICT_HISTORY = f"""
WITH {LOOKUPS_CTE}, changes AS (
    SELECT *,
           verdict IS DISTINCT FROM lag(verdict) OVER (PARTITION BY domain ORDER BY fetched_at, payload_id) AS changed
    FROM lookups
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY domain ORDER BY fetched_at, payload_id)::INTEGER AS period
    FROM changes
)
SELECT domain, period, verdict, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY domain ORDER BY period) AS valid_to, count(*) AS lookups
FROM numbered GROUP BY domain, period, verdict
"""

REPUTATION_UPSERT = f"""
WITH {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE}, {LOOKUPS_CTE}, stored AS (
    SELECT id, external_id AS domain, collected_at, {_WORST_VERDICT_EXPR} AS stored_verdict
    FROM sourced LEFT JOIN linked USING (id) WHERE source = 'virustotal' AND external_id <> ''
    GROUP BY id, external_id, collected_at QUALIFY id = min(id) OVER (PARTITION BY external_id)
), latest AS (
    SELECT * FROM lookups QUALIFY row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, payload_id DESC) = 1
), merged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'inserted' WHEN fetched_at > collected_at THEN 'updated'
                   ELSE 'kept' END AS action
    FROM stored FULL JOIN latest USING (domain)
)
SELECT domain, if(action = 'kept', stored_verdict, verdict) AS verdict,
       if(action = 'kept', collected_at, fetched_at) AS as_of, stored_verdict, action
FROM merged
"""

DISTINCT_SUBDOMAINS = f"""
WITH {SUBDOMAIN_SEARCH_CTE} SELECT domain, host, min(fetched_at) AS first_found_at FROM searched GROUP BY ALL
"""

NEW_SUBDOMAINS_BY_DAY = f"""
WITH {OBSERVATION_SOURCES_CTE}
SELECT domain, {day("first_found_at")} AS day, count(*) AS new_hosts,
       sum(count(*)) OVER (PARTITION BY domain ORDER BY day)::BIGINT AS total_new_hosts
FROM ({DISTINCT_SUBDOMAINS}) ANTI JOIN sourced ON source = 'crtsh_subdomains' AND external_id = host
GROUP BY domain, day
"""

WATCHLIST_CANDIDATES = rf"""
WITH runs AS (
    SELECT id, source_id, collected_at,
           unnest(regexp_extract_all(replace(concat(title, ' ', summary), '[.]', '.'), '[A-Za-z0-9.-]+')) AS run
    FROM observations
), named AS (
    SELECT *, lower(trim(run, '.-')) AS host, regexp_extract(host, '[^.]+\.[a-z][a-z]+$') AS domain FROM runs
)
SELECT domain, count(DISTINCT id) AS observations, count(DISTINCT source_id) AS sources,
       min(collected_at) AS first_collected_at
FROM named
WHERE regexp_full_match(host, '{HOSTNAME_PATTERN}') AND domain <> ''
  AND domain NOT IN (SELECT lower({strip("line")}) FROM watchlist)
GROUP BY domain
"""

INDICATOR_EXPORT = rf"""
WITH {TAG_LINKS_CTE}, runs AS (
    SELECT id, source_id, collected_at,
           (SELECT min(tag) FROM linked WHERE linked.id = o.id AND tag IN ('malicious', 'suspicious')) AS flag,
           unnest(regexp_extract_all(replace(concat(title, ' ', summary), '[.]', '.'), '[A-Za-z0-9.-]+')) AS run
    FROM observations o
), named AS (
    SELECT DISTINCT * EXCLUDE (run), lower(trim(run, '.-')) AS indicator, string_split(indicator, '.') AS parts
    FROM runs
), typed AS (
    SELECT *, CASE
        WHEN regexp_full_match(indicator, '{HOSTNAME_PATTERN}') AND regexp_full_match(parts[-1], '[a-z][a-z]+') THEN 'host'
        WHEN len(parts) = 4 AND list_has_all(range(256)::VARCHAR[], parts) THEN 'ipv4' END AS kind
    FROM named
)
SELECT indicator, kind, min(flag) AS verdict, count(*) AS flagged, count(DISTINCT source_id) AS sources,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen,
       last(id ORDER BY collected_at, id) AS latest_observation_id,
       (SELECT count(*) FROM named WHERE named.indicator = typed.indicator AND flag IS NULL) AS unflagged
FROM typed WHERE kind IS NOT NULL AND flag IS NOT NULL
GROUP BY indicator, kind
"""

LOOKALIKE_DOMAINS = f"""
WITH {WATCHLIST_CTE}, {HOSTS_CTE}, certified AS (
    SELECT domain, count(DISTINCT cert_id) AS certificates FROM hosts ANTI JOIN watched USING (domain) GROUP BY domain
)
SELECT DISTINCT w.domain AS watched, c.domain AS lookalike, certificates
FROM watched w JOIN certified c ON split_part(w.domain, '.', 2) = split_part(c.domain, '.', 2)
WHERE len(string_split(w.domain, '.')) = 2
  AND levenshtein(regexp_replace(w.domain, '[^[:ascii:]]', '?', 'g'), c.domain) = 1
"""

CERTIFICATE_CLUSTERS = f"""
WITH RECURSIVE {_GRAPH_CTES}, lowest (domain, cluster) USING KEY (domain) AS (
    SELECT domain, domain FROM nodes
    UNION ALL
    SELECT other, min(l.cluster)
    FROM lowest l JOIN edges USING (domain) JOIN recurring.lowest known ON known.domain = other
    WHERE l.cluster < known.cluster GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM lowest
"""

MALICIOUS_PROXIMITY = f"""
WITH RECURSIVE {_GRAPH_CTES}, reached (domain, hops, nearest_seed) USING KEY (domain) AS (
    SELECT domain, 0, domain FROM nodes WHERE is_seed
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_seed) FROM reached JOIN edges USING (domain)
    WHERE other NOT IN (SELECT domain FROM recurring.reached) GROUP BY other
)
SELECT * FROM reached
"""

DOMAIN_RISK_SCORES = f"""
WITH RECURSIVE {_GRAPH_CTES}, risks (step, domain, risk, neighbours) AS (
    SELECT 0, domain, is_seed::DOUBLE, 0::BIGINT FROM nodes
    UNION ALL
    SELECT step + 1, other, 0.15 * is_seed::DOUBLE + 0.85 * avg(risk), count(*)
    FROM risks JOIN edges USING (domain) JOIN nodes ON nodes.domain = other
    WHERE step < 10 GROUP BY step, other, is_seed
)
SELECT domain, arg_max(risk, step) AS risk, arg_max(neighbours, step) AS neighbours FROM risks GROUP BY domain
"""
