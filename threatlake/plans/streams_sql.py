"""DuckDB batch reference queries for the final results of `plans.streams`."""

from threatlake.plans.collection_sql import DOMAIN_SCOPE_MATCH
from threatlake.plans.ingestion_sql import OBSERVATION_APPEND
from threatlake.plans.shared_sql import (
    HASH_BASIS_EXPR,
    BUILT_IN_SOURCES_SQL,
    HASHED_RECORDS_CTE,
    LOOKUPS_CTE,
    MATCHED_KEYWORDS_EXPR,
    OBSERVATION_SOURCES_CTE,
    UNSEEN_RECORDS_CTE,
    day,
    instant,
)
from threatlake.plans.warehouse_sql import FACT_OBSERVATIONS

_SLOT_EXPR = "floor(epoch(collected_at) / 21600)"

INCREMENTAL_APPEND = OBSERVATION_APPEND

INCREMENTAL_WAREHOUSE = f"""
WITH {UNSEEN_RECORDS_CTE}, facts AS (
    SELECT collected_date_key, published_date_key, tag_count FROM ({FACT_OBSERVATIONS})
    UNION ALL
    SELECT {day("collected_at")}, {day(instant("published_at"))}, coalesce(len(list_distinct(tags)), 0) FROM unseen
)
SELECT collected_date_key, count(*) AS observations, sum(tag_count)::BIGINT AS links,
       count(*) FILTER (published_date_key IS NULL) AS undated, sum(tag_count)::BIGINT AS tag_count_sum
FROM facts GROUP BY ALL
"""

STREAM_DEDUPE = f"""
WITH {HASHED_RECORDS_CTE} SELECT DISTINCT ON (content_hash) content_hash, source_name, {HASH_BASIS_EXPR} AS basis FROM hashed
"""

STREAM_SOURCE_VOLUME = f"""
SELECT source_name, to_timestamp({_SLOT_EXPR} * 21600) AS slot_start, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (list_count(tags) > 0) AS tagged
FROM incoming_records GROUP BY ALL
"""

STREAM_KEYWORD_WINDOWS = f"""
WITH matches AS (SELECT record_id, {_SLOT_EXPR} AS slot, unnest({MATCHED_KEYWORDS_EXPR}) AS keyword FROM incoming_records)
SELECT to_timestamp((slot - back) * 21600) AS window_start, keyword, count(DISTINCT record_id) AS records
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM matches) GROUP BY ALL
"""

STREAM_VERDICT_ALERTS = f"""
WITH {LOOKUPS_CTE}, accepted AS (
    SELECT * FROM lookups l WHERE NOT EXISTS (
        SELECT * FROM lookups earlier
        WHERE earlier.domain = l.domain AND earlier.payload_id < l.payload_id AND earlier.fetched_at >= l.fetched_at
    )
)
SELECT payload_id, domain, fetched_at, lag(verdict) OVER (PARTITION BY domain ORDER BY payload_id) AS previous_verdict,
       verdict
FROM accepted QUALIFY previous_verdict <> verdict
"""

STREAM_CERTIFICATE_WATCH = f"""
WITH {OBSERVATION_SOURCES_CTE}
SELECT domain, host FROM ({DOMAIN_SCOPE_MATCH}) ANTI JOIN sourced ON source = 'crtsh_subdomains' AND external_id = host
"""

STREAM_RUN_MONITOR = f"""
SELECT run_id, source_name, count(DISTINCT payload_id) AS responses,
       count(DISTINCT payload_id) FILTER (fetched_at > started_at + INTERVAL 10 MINUTE) AS overdue,
       CASE WHEN responses = 0 THEN 'silent' WHEN overdue > 0 THEN 'slow' ELSE 'on_time' END AS state
FROM collector_runs LEFT JOIN payloads USING (run_id, source_name)
WHERE source_name IN {BUILT_IN_SOURCES_SQL} GROUP BY run_id, source_name
"""
