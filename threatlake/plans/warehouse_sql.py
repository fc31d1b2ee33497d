"""DuckDB reference queries for `plans.warehouse`."""

from threatlake.plans.shared_sql import (
    BUILT_IN_SOURCES_SQL,
    TAG_LINKS_CTE,
    NON_KEYWORD_TAGS_SQL,
    OBSERVATION_SOURCES_CTE,
    day,
    instant,
    month,
)
from threatlake.vocabulary import BUILT_IN_SOURCES, SEVERITIES, VERDICTS

_PUBLISHED_AT_EXPR = instant("published_at")
_DATE_KEY_EXPRS = f"{day(_PUBLISHED_AT_EXPR)} AS published_date_key, {day('collected_at')} AS collected_date_key"

DIM_SOURCE = "SELECT * FROM sources AS renamed (source_key, source_name, source_type, source_url, added_at)"

DIM_TAG = f"""
WITH categories AS (
    SELECT unnest({list(SEVERITIES)}) AS name, 'severity' AS category
    UNION ALL SELECT unnest({list(VERDICTS)}), 'verdict'
    UNION ALL SELECT 'cve', 'record_type'
)
SELECT id AS tag_key, name AS tag_name, coalesce(category, 'keyword') AS tag_category
FROM tags LEFT JOIN categories USING (name)
"""

DIM_DATE = f"""
WITH days AS (
    SELECT {day("collected_at")} AS date_key FROM observations
    UNION SELECT {day(_PUBLISHED_AT_EXPR)} FROM observations WHERE published_at IS NOT NULL
)
SELECT date_key, date_key AS full_date, year(date_key)::INTEGER AS year, month(date_key)::INTEGER AS month,
       day(date_key)::INTEGER AS day, dayofweek(date_key)::INTEGER AS day_of_week,
       strftime(date_key, '%Y-%m') AS year_month
FROM days
"""

FACT_OBSERVATIONS = f"""
SELECT id AS observation_key, source_id AS source_key, {_DATE_KEY_EXPRS}, title, url, external_id, count(tag_id) AS tag_count
FROM observations LEFT JOIN observation_tags ON observation_id = id
GROUP BY ALL
"""

FACT_OBSERVATION_TAGS = f"""
SELECT id AS observation_key, source_id AS source_key, tag_id AS tag_key, {_DATE_KEY_EXPRS}
FROM observations JOIN observation_tags ON observation_id = id
"""

OBSERVATIONS_TAGGED = f"""
WITH {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE}
SELECT id, source, title, url, published_at, collected_at, string_agg(tag, ', ' ORDER BY tag) AS tags
FROM sourced LEFT JOIN linked USING (id)
GROUP BY ALL
"""

BUILD_STAR_SCHEMA = f"""
SELECT 'dim_source' AS relation, count(*) AS row_count FROM sources
UNION ALL SELECT 'dim_tag', count(*) FROM tags
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE})
UNION ALL SELECT 'fact_observations', count(*) FROM observations
UNION ALL SELECT 'fact_observation_tags', count(*) FROM ({FACT_OBSERVATION_TAGS})
UNION ALL SELECT 'v_observations_tagged', count(*) FROM ({OBSERVATIONS_TAGGED})
"""

WAREHOUSE_REFRESH = f"""
SELECT collected_date_key, count(*) AS observations, sum(tag_count)::BIGINT AS links,
       count(*) FILTER (published_date_key IS NULL) AS undated
FROM ({FACT_OBSERVATIONS}) GROUP BY ALL
"""

SOURCE_ACTIVITY = f"""
WITH {OBSERVATION_SOURCES_CTE}
SELECT source AS source_name, {day("collected_at")} AS collected_date_key, count(*) AS total_observations,
       count(*) FILTER (id IN (SELECT observation_id FROM observation_tags)) AS tagged_observations
FROM sourced GROUP BY ALL ORDER BY 2, 1
"""

VOLUME_BY_SOURCE_DAY = f"""
SELECT source_name, collected_date_key, total_observations AS observations FROM ({SOURCE_ACTIVITY}) ORDER BY 2, 1
"""

SEVERITY_BY_MONTH = f"""
WITH {TAG_LINKS_CTE}
SELECT {month(_PUBLISHED_AT_EXPR)} AS year_month, tag AS severity, count(*) AS cve_count
FROM observations JOIN linked USING (id) WHERE tag IN {SEVERITIES} AND year_month IS NOT NULL
GROUP BY ALL ORDER BY 1, 2
"""

TOP_KEYWORDS = f"""
WITH {TAG_LINKS_CTE}
SELECT tag AS tag_name, count(*) AS mentions FROM observations JOIN linked USING (id) WHERE tag NOT IN {NON_KEYWORD_TAGS_SQL}
GROUP BY ALL ORDER BY 2 DESC, 1
"""

VERDICT_BY_MONTH = f"""
WITH {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE}
SELECT {month("collected_at")} AS year_month, tag AS verdict, count(*) AS domains
FROM sourced JOIN linked USING (id) WHERE source = 'virustotal' AND tag IN {VERDICTS}
GROUP BY ALL ORDER BY 1, 2
"""

TREND_REPORT = f"""
SELECT 'source_activity' AS report, collected_date_key::VARCHAR AS period, source_name AS label,
       total_observations AS total, tagged_observations AS tagged
FROM ({SOURCE_ACTIVITY})
UNION ALL
SELECT 'volume_by_source_day', collected_date_key::VARCHAR, source_name, observations, NULL
FROM ({VOLUME_BY_SOURCE_DAY})
UNION ALL SELECT 'severity_by_month', *, NULL FROM ({SEVERITY_BY_MONTH})
UNION ALL SELECT 'top_keywords', 'all', *, NULL FROM ({TOP_KEYWORDS})
UNION ALL SELECT 'verdict_by_month', *, NULL FROM ({VERDICT_BY_MONTH})
"""

OBSERVATIONS_WITH_SOURCE = f"""
WITH {OBSERVATION_SOURCES_CTE} SELECT id, source, source_type, title, url, published_at, collected_at FROM sourced
"""

OBSERVATIONS_PREVIEW = f"{OBSERVATIONS_WITH_SOURCE} ORDER BY id LIMIT 5"

OBSERVATION_TAG_NAMES = (
    f"WITH {TAG_LINKS_CTE} SELECT id AS observation_id, tag FROM linked"
)

SOURCE_TAGS = f"""
WITH {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE} SELECT id AS observation_id, tag FROM sourced JOIN linked USING (id) WHERE source = 'nvd_cve'
"""

OTHER_TAG_DETAIL = f"""
WITH {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE}
SELECT id AS observation_id, source, title, tag
FROM sourced JOIN linked USING (id) WHERE tag <> 'cve' AND tag NOT IN {SEVERITIES}
"""

OTHER_TAG_FREQUENCY = f"SELECT tag, count(*) AS mentions FROM ({OTHER_TAG_DETAIL}) GROUP BY tag ORDER BY 2 DESC, 1"

REPUTATION_DETAIL = f"""
WITH {OBSERVATION_SOURCES_CTE}, {TAG_LINKS_CTE}
SELECT id AS observation_id, title, url, tag FROM sourced LEFT JOIN linked USING (id) WHERE source = 'virustotal'
"""

CORPUS_SUMMARY = f"WITH {OBSERVATION_SOURCES_CTE} SELECT count(*) AS observations, count(DISTINCT source_id) AS sources FROM sourced"

SOURCE_COVERAGE = f"""
WITH {OBSERVATION_SOURCES_CTE}
SELECT position, source, count(id) AS observations
FROM (VALUES (1, 'sans_isc'), (2, 'nvd_cve'), (3, 'virustotal'), (4, 'packetstorm')) AS expected (position, source)
LEFT JOIN sourced USING (source)
GROUP BY ALL
"""

SEVERITY_DISTRIBUTION = f"""
SELECT position, severity, count(DISTINCT observation_id) AS cve_count
FROM (VALUES (1, 'low'), (2, 'medium'), (3, 'high'), (4, 'critical')) AS levels (position, severity)
LEFT JOIN ({SOURCE_TAGS}) ON tag = severity
GROUP BY ALL
"""

CVE_TIMELINE = f"""
WITH {OBSERVATION_SOURCES_CTE}, entries AS (SELECT id, title, {_PUBLISHED_AT_EXPR} AS published FROM sourced WHERE source = 'nvd_cve')
SELECT id AS observation_id, title, published AS published_at, rank() OVER (ORDER BY published NULLS LAST) AS position
FROM entries ORDER BY 4, 1
"""

PUBLISHED_RANGE = f"SELECT min(published_at) AS earliest, max(published_at) AS latest FROM ({CVE_TIMELINE})"

RUN_MATRIX = f"""
WITH {OBSERVATION_SOURCES_CTE}
SELECT collected_at, {", ".join(f"count(*) FILTER (source = '{name}') AS {name}" for name in BUILT_IN_SOURCES)},
       count(*) FILTER (source NOT IN {BUILT_IN_SOURCES_SQL}) AS other_sources
FROM sourced GROUP BY collected_at
"""

EXPLORATORY_REPORT = f"""
SELECT 'corpus' AS section, 'observations' AS label, observations AS figure FROM ({CORPUS_SUMMARY})
UNION ALL SELECT 'corpus', 'sources', sources FROM ({CORPUS_SUMMARY})
UNION ALL SELECT 'coverage', source, observations FROM ({SOURCE_COVERAGE})
UNION ALL SELECT 'severity', severity, cve_count FROM ({SEVERITY_DISTRIBUTION})
UNION ALL SELECT 'published', 'earliest', floor(epoch(earliest))::BIGINT FROM ({PUBLISHED_RANGE})
UNION ALL SELECT 'published', 'latest', floor(epoch(latest))::BIGINT FROM ({PUBLISHED_RANGE})
UNION ALL SELECT 'other_tags', tag, mentions FROM ({OTHER_TAG_FREQUENCY})
UNION ALL SELECT 'runs', 'collection_times', count(*) FROM ({RUN_MATRIX})
"""

WAREHOUSE_TRENDS = TREND_REPORT
