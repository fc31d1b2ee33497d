"""Building blocks of the DuckDB statements that check the jobs: scalar expressions and named subqueries."""

from threatlake.vocabulary import (
    BUILT_IN_SOURCES,
    CVE_TAG,
    KEYWORDS,
    SEVERITIES,
    VERDICTS,
)

_SPACE = r"[\t-\r\x{85}\pZ]"
_LABEL = "[a-z0-9]([a-z0-9-]*[a-z0-9])?"
HOSTNAME_PATTERN = rf"{_LABEL}(\.{_LABEL})+"

BUILT_IN_SOURCES_SQL = str(BUILT_IN_SOURCES)
NON_KEYWORD_TAGS_SQL = str((*SEVERITIES, *VERDICTS, CVE_TAG))
HASH_BASIS_EXPR = "coalesce(nullif(external_id, ''), title || '|' || coalesce(url, ''))"
CONTENT_HASH_EXPR = f"sha256(source_name || '|' || {HASH_BASIS_EXPR})"
MATCHED_KEYWORDS_EXPR = f"list_filter({list(KEYWORDS)}, lambda word: contains(lower(concat(title, ' ', summary)), word))"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def day(moment: str) -> str:
    return f"CAST(timezone('UTC', {moment}) AS DATE)"


def month(moment: str) -> str:
    return f"strftime({day(moment)}, '%Y-%m')"


def instant(text: str) -> str:
    shape = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?"
    local = rf"try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    offset = rf"coalesce(try_cast(replace(regexp_extract({text}, '[+-]\d\d:\d\d$'), ':', '') AS INTEGER), 0)"
    utc = f"{local} - to_minutes({offset} // 100 * 60 + {offset} % 100)"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN timezone('UTC', {utc}) END"


def try_parse_json(text: str, kind: str) -> str:
    """The text as JSON if it is wholly an `OBJECT` or an `ARRAY`, as asked for, else null."""
    parsed = f"try_cast({strip(text)} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = '{kind}' THEN {parsed} END"


def metric(cve: str) -> str:
    lists = ["cvssMetricV31", "cvssMetricV30", "cvssMetricV2"]
    return f"list_filter({lists}, lambda name: json_array_length({cve}, '$.metrics.' || name) > 0)[1]"


def cvss_rating(cve: str) -> str:
    return f"json_extract({cve}, '$.metrics.' || {metric(cve)} || '[0]')"


def severity(cve: str) -> str:
    stated = [
        f"nullif({cvss_rating(cve)} ->> '{path}', '')"
        for path in ("$.cvssData.baseSeverity", "$.baseSeverity")
    ]
    return f"lower(coalesce({', '.join(stated)}))"


def json_responses_sql(source: str, kind: str) -> str:
    """A source's usable JSON responses, copies once, with the parsed body as `doc`."""
    return f"""(
        SELECT DISTINCT *, {try_parse_json("body", kind)} AS doc FROM payloads
        WHERE source_name = '{source}' AND fetch_error IS NULL AND status < 400 AND doc IS NOT NULL
    )"""


WATCHLIST_CTE = f"""watched AS (
    SELECT pos, {strip("line")} AS domain FROM watchlist WHERE domain <> '' AND domain NOT LIKE '#%'
)"""

HOSTS_CTE = rf"""hosts AS (
    SELECT *, regexp_extract(host, '[^.]+\.[^.]+$') AS domain
    FROM (
        SELECT cert_id, entry_timestamp, ltrim(lower({strip("name")}), '*.') AS host
        FROM (SELECT *, unnest(string_split(name_value, chr(10))) AS name FROM cert_entries)
    )
    WHERE regexp_full_match(host, '{HOSTNAME_PATTERN}')
)"""

OBSERVATION_SOURCES_CTE = """sourced AS (
    SELECT o.*, s.name AS source, s.type AS source_type FROM observations o JOIN sources s ON s.id = o.source_id
)"""

TAG_LINKS_CTE = """linked AS (
    SELECT observation_id AS id, t.name AS tag FROM observation_tags JOIN tags t ON t.id = tag_id
)"""

HASHED_RECORDS_CTE = f"hashed AS (SELECT DISTINCT *, {CONTENT_HASH_EXPR} AS content_hash FROM incoming_records WHERE title IS NOT NULL)"

UNSEEN_RECORDS_CTE = f"""{HASHED_RECORDS_CTE}, unseen AS (
    SELECT * FROM hashed WHERE content_hash NOT IN (SELECT content_hash FROM observations)
    QUALIFY record_id = min(record_id) OVER (PARTITION BY content_hash)
)"""

LOOKUPS_CTE = f"""lookups AS (
    SELECT *, request_key AS domain,
           coalesce(CAST(doc ->> '$.data.attributes.last_analysis_stats.malicious' AS BIGINT), 0) AS malicious,
           coalesce(CAST(doc ->> '$.data.attributes.last_analysis_stats.suspicious' AS BIGINT), 0) AS suspicious,
           CASE WHEN malicious > 0 THEN 'malicious' WHEN suspicious > 0 THEN 'suspicious' ELSE 'harmless' END AS verdict
    FROM {json_responses_sql("virustotal", "OBJECT")}
)"""

LANDED_CVES_CTE = f"""landed_cves AS (
    SELECT run_id, payload_id, CAST(place - 1 AS INTEGER) AS item_pos, (element -> '$.cve') AS cve,
           (element ->> '$.cve.id') AS cve_id
    FROM (
        SELECT run_id, payload_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM (SELECT *, json_extract(doc, '$.vulnerabilities[*]') AS elements FROM {json_responses_sql("nvd_cve", "OBJECT")})
    )
    WHERE cve_id <> ''
)"""

SUBDOMAIN_SEARCH_CTE = f"""{WATCHLIST_CTE}, searched AS (
    SELECT DISTINCT run_id, payload_id, fetched_at, request_key AS domain, ltrim(lower({strip("name")}), '*.') AS host
    FROM (
        SELECT *, unnest(string_split(names, chr(10))) AS name
        FROM (
            SELECT * EXCLUDE (body, doc), unnest(json_extract_string(doc, '$[*].name_value')) AS names
            FROM {json_responses_sql("crtsh_subdomains", "ARRAY")}
        )
    )
    WHERE request_key IN (SELECT domain FROM watched) AND regexp_full_match(host, '{HOSTNAME_PATTERN}')
      AND ends_with('.' || host, '.' || request_key)
)"""

CVE_MENTIONS_CTE = f"""{OBSERVATION_SOURCES_CTE}, mentions AS (
    SELECT DISTINCT id, source_id, collected_at,
           upper(unnest(regexp_extract_all(concat(title, ' ', summary), '(?i)CVE-[0-9]{{4}}-[0-9]{{4,}}'))) AS cve_id
    FROM sourced WHERE source <> 'nvd_cve'
)"""
