"""DuckDB reference queries for the `plans.monitoring` jobs with exact results."""

from threatlake.plans.shared_sql import (
    TAG_LINKS_CTE,
    MATCHED_KEYWORDS_EXPR,
    NON_KEYWORD_TAGS_SQL,
    OBSERVATION_SOURCES_CTE,
    day,
    strip,
)

_COLLECTED_DAY_EXPR = day("collected_at")
_KEYWORD_DAYS_CTE = f"""{TAG_LINKS_CTE}, uses AS (
    SELECT tag AS tag_name, {_COLLECTED_DAY_EXPR} AS day FROM observations JOIN linked USING (id) WHERE tag NOT IN {NON_KEYWORD_TAGS_SQL}
)"""

RECONSTRUCT_RUNS = """
WITH gaps AS (
    SELECT *, epoch(collected_at) - epoch(lag(collected_at) OVER (ORDER BY collected_at)) AS gap,
           coalesce(gap > 1800, true) AS begins
    FROM observations
), numbered AS (SELECT *, count(*) FILTER (begins) OVER (ORDER BY collected_at) AS run_number FROM gaps)
SELECT run_number, min(collected_at) AS started_at, max(collected_at) AS ended_at, count(*) AS observations,
       count(DISTINCT source_id) AS sources
FROM numbered GROUP BY run_number
"""

STALE_SOURCES = f"""
WITH days AS (SELECT DISTINCT source_id, {_COLLECTED_DAY_EXPR} AS day FROM observations),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY source_id ORDER BY day) AS gap FROM days),
activity AS (
    SELECT name AS source_name, max(day) AS last_active,
           ((SELECT max(day) FROM days) - max(day))::INTEGER AS days_silent,
           max(gap)::INTEGER AS longest_gap_days
    FROM sources LEFT JOIN gaps ON source_id = id GROUP BY id, name
)
SELECT *, coalesce(days_silent > 7, true) AS stale FROM activity
"""

ROLLING_SOURCE_ACTIVITY = f"""
WITH {OBSERVATION_SOURCES_CTE},
dated AS (SELECT source, {_COLLECTED_DAY_EXPR} AS day, id IN (SELECT observation_id FROM observation_tags) AS tagged FROM sourced),
calendar AS (
    SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated GROUP BY source
)
SELECT c.source AS source_name, c.day, count(*) FILTER (d.day = c.day) AS observations, count(d.day) AS observations_7d,
       avg(tagged::INTEGER) AS tagged_rate_7d
FROM calendar c LEFT JOIN dated d ON d.source = c.source AND d.day BETWEEN c.day - 6 AND c.day
GROUP BY c.source, c.day
"""

CROSS_SOURCE_OVERLAP = f"""
WITH {OBSERVATION_SOURCES_CTE}
SELECT url, count(DISTINCT source_id) AS sources, count(*) AS observations,
       first(source ORDER BY collected_at, id) AS first_source,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM sourced WHERE url <> '' GROUP BY url HAVING count(DISTINCT source_id) > 1
"""

KEYWORD_TREND_BY_MONTH = f"""
WITH {_KEYWORD_DAYS_CTE},
monthly AS (SELECT tag_name, date_trunc('month', day) AS month, count(*) AS mentions FROM uses GROUP BY ALL)
SELECT strftime(m.month, '%Y-%m') AS year_month, m.tag_name, m.mentions,
       rank() OVER (PARTITION BY m.month ORDER BY m.mentions DESC)::INTEGER AS place,
       coalesce(earlier.mentions, 0) AS previous_mentions
FROM monthly m LEFT JOIN monthly earlier ON earlier.tag_name = m.tag_name AND earlier.month + INTERVAL 1 MONTH = m.month
QUALIFY place <= 10
"""

KEYWORD_SPIKES = f"""
WITH {_KEYWORD_DAYS_CTE}, daily AS (SELECT tag_name, day, count(*) AS mentions FROM uses GROUP BY ALL)
SELECT d.tag_name, d.day, d.mentions, count(u.day) AS prior_mentions
FROM daily d LEFT JOIN uses u ON u.tag_name = d.tag_name AND u.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.mentions >= 3 AND d.day >= (SELECT min({_COLLECTED_DAY_EXPR}) FROM observations) + 28
GROUP BY ALL HAVING 28 * d.mentions > 3 * prior_mentions
"""

TAG_COOCCURRENCE = f"""
WITH {TAG_LINKS_CTE}, uses AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) AS total FROM observations JOIN linked USING (id) GROUP BY id, tag
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.total * b.total) AS lift
FROM uses a JOIN uses b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.total, b.total
"""

KEYWORD_BACKFILL = f"""
WITH {TAG_LINKS_CTE}
SELECT id AS observation_id, unnest({MATCHED_KEYWORDS_EXPR}) AS tag FROM observations
EXCEPT SELECT * FROM linked
"""

LISTED_NAME_TAGS = f"""
WITH names AS (SELECT DISTINCT lower({strip("name")}) AS tag FROM entity_names)
SELECT id AS observation_id, tag
FROM observations JOIN names ON tag != '' AND contains(lower(concat(title, ' ', summary)), tag)
"""
