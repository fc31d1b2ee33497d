"""DuckDB reference queries for `plans.ingestion`, excluding jobs that need the feeds and listings."""

from threatlake.plans.shared_sql import (
    BUILT_IN_SOURCES_SQL,
    CONTENT_HASH_EXPR,
    HASHED_RECORDS_CTE,
    UNSEEN_RECORDS_CTE,
    instant,
)
from threatlake.store.audit import FOREIGN_KEYS, NOT_NULL_COLUMNS, UNIQUE_KEYS

PLUGIN_INGEST = f"""
WITH started AS (
    SELECT run_id, source_name, 'record ' || min(record_id) FILTER (title IS NULL) || ' has no title' AS error
    FROM collector_runs LEFT JOIN incoming_records USING (run_id, source_name)
    WHERE source_name NOT IN {BUILT_IN_SOURCES_SQL}
    GROUP BY run_id, source_name
), contributed AS (
    SELECT DISTINCT run_id, source_name, record_id, {CONTENT_HASH_EXPR} AS content_hash
    FROM incoming_records JOIN started USING (run_id, source_name) WHERE error IS NULL
), judged AS (
    SELECT *, record_id = min(record_id) OVER (PARTITION BY content_hash)
              AND content_hash NOT IN (SELECT content_hash FROM observations) AS is_new
    FROM contributed
)
SELECT run_id, source_name AS source, count(record_id) AS fetched, count(*) FILTER (is_new) AS new,
       count(*) FILTER (NOT is_new) AS duplicates, error IS NOT NULL AS failed, error
FROM started LEFT JOIN judged USING (run_id, source_name)
GROUP BY ALL
"""

OBSERVATION_APPEND = f"""
WITH {UNSEEN_RECORDS_CTE}
SELECT content_hash, source_name, external_id, title, url, summary, published_at, collected_at, raw_json,
       list_aggregate(list_sort(list_distinct(tags)), 'string_agg', ', ') AS tags
FROM unseen
"""

CUSTOM_SOURCE = """
SELECT sha256('documents|' || text || '|') AS content_hash, doc_id, 'documents' AS source_name, text AS title,
       CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS external_id, lang AS tags
FROM documents
WHERE text IS NOT NULL AND content_hash NOT IN (SELECT content_hash FROM observations)
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY text)
"""

SOURCE_REGISTER = """
SELECT name, type, url, added_at, id AS stored_id, false AS is_new FROM sources
UNION ALL
SELECT source_name, source_type, source_url, date_trunc('second', started_at), NULL, true
FROM collector_runs WHERE source_name NOT IN (SELECT name FROM sources)
QUALIFY run_id = min(run_id) OVER (PARTITION BY source_name)
"""

TAG_LINKS = f"WITH {UNSEEN_RECORDS_CTE} SELECT content_hash, unnest(list_distinct(tags)) AS tag FROM unseen"

TAG_DICTIONARY = f"""
SELECT name, id AS stored_id, id IS NULL AS is_new
FROM tags FULL JOIN (SELECT DISTINCT tag AS name FROM ({TAG_LINKS})) USING (name)
"""

UNSEEN_RECORDS = f"""
WITH {UNSEEN_RECORDS_CTE} SELECT content_hash, record_id, run_id, source_name, external_id, title, url FROM unseen
"""

FIRST_SEEN_DEDUPE = f"""
WITH {HASHED_RECORDS_CTE}
SELECT content_hash, record_id, source_name, title, summary, collected_at, count(*) OVER item AS deliveries
FROM hashed WINDOW item AS (PARTITION BY content_hash) QUALIFY record_id = min(record_id) OVER item
"""

DEDUPE_OUTCOME = f"""
WITH {HASHED_RECORDS_CTE}
SELECT record_id, content_hash, o.id AS stored_id, min(record_id) OVER (PARTITION BY content_hash) AS first_record_id,
       stored_id IS NULL AND record_id = first_record_id AS was_new
FROM hashed LEFT JOIN observations o USING (content_hash)
"""

RECORD_QUALITY = f"""
SELECT source_name, source_name IN (SELECT name FROM sources) AS registered,
       count(DISTINCT record_id) AS records, count(*) - count(DISTINCT record_id) AS copies,
       count(DISTINCT record_id) FILTER (title IS NULL) AS null_titles,
       count(DISTINCT record_id) FILTER (external_id IS NULL OR external_id = '') AS without_id,
       count(DISTINCT record_id) FILTER (published_at IS NOT NULL AND published IS NULL) AS bad_dates,
       count(DISTINCT record_id) FILTER (published > collected_at) AS future_dates,
       count(DISTINCT record_id) FILTER (tags IS NULL OR list_count(tags) = 0) AS untagged
FROM (SELECT *, {instant("published_at")} AS published FROM incoming_records)
GROUP BY source_name
"""


def _violation_count_sql(table: str, columns: str, rule: str, count_query: str) -> str:
    return f"SELECT '{table}' AS table_name, '{columns}' AS column_name, '{rule}' AS rule, ({count_query}) AS violations"


INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        *(
            _violation_count_sql(
                table,
                column,
                "not_null",
                f"SELECT count(*) FROM {table} WHERE {column} IS NULL",
            )
            for table, columns in NOT_NULL_COLUMNS.items()
            for column in columns
        ),
        *(
            _violation_count_sql(
                table,
                ",".join(key),
                "unique",
                f"SELECT count(*) - count(DISTINCT ({','.join(key)})) FROM {table}"
                f" WHERE COLUMNS({list(key)}) IS NOT NULL",
            )
            for table, key in UNIQUE_KEYS
        ),
        *(
            _violation_count_sql(
                table,
                column,
                "foreign_key",
                f"SELECT count({column}) FROM {table} ANTI JOIN {parent_table} t ON t.id = {column}",
            )
            for table, column, parent_table in FOREIGN_KEYS
        ),
    ]
)

_CONTENT_COLUMNS = ("title", "url", "summary", "published_at", "tags")
_CHANGES = ", ".join(
    f"if({field} IS DISTINCT FROM lag({field}) OVER item, '{field}', NULL)"
    for field in _CONTENT_COLUMNS
)

RECORD_REVISIONS = f"""
WITH {HASHED_RECORDS_CTE}, compared AS (
    SELECT *, if(row_number() OVER item = 1, NULL, concat_ws(', ', {_CHANGES})) AS changed,
           row_number() OVER item AS place, count(*) OVER (PARTITION BY content_hash) AS total
    FROM (SELECT * REPLACE (list_sort(list_distinct(coalesce(tags, []))) AS tags) FROM hashed)
    WINDOW item AS (PARTITION BY content_hash ORDER BY record_id)
)
SELECT content_hash, row_number() OVER item AS version, record_id, source_name, title, summary, collected_at,
       coalesce(lead(place) OVER item, total + 1) - place AS deliveries, changed,
       lead(place) OVER item IS NULL AS is_current
FROM compared WHERE changed IS DISTINCT FROM ''
WINDOW item AS (PARTITION BY content_hash ORDER BY record_id)
"""

STORE_REPAIR = """
WITH named AS (
    SELECT 'sources' AS table_name, id, name FROM sources
    UNION ALL SELECT 'tags', id, name FROM tags
    UNION ALL SELECT 'observations', id, content_hash FROM observations WHERE source_id IN (SELECT id FROM sources)
), judged AS (SELECT *, min(id) OVER (PARTITION BY table_name, name) AS kept_id FROM named)
SELECT table_name, CAST(id AS VARCHAR) AS row_key, 'duplicate' AS reason, kept_id FROM judged WHERE id <> kept_id
UNION SELECT 'observations', CAST(id AS VARCHAR), 'orphan', NULL FROM observations
      WHERE source_id NOT IN (SELECT id FROM sources)
UNION SELECT 'observation_tags', observation_id || ',' || tag_id, 'orphan', NULL FROM observation_tags
      WHERE tag_id NOT IN (SELECT id FROM tags)
         OR observation_id NOT IN (SELECT kept_id FROM judged WHERE table_name = 'observations')
"""
