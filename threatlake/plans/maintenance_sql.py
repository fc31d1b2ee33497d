"""DuckDB reference queries for `plans.maintenance`."""

from threatlake.plans.shared_sql import day
from threatlake.schemas import STORE_TABLES
from threatlake.store.retraction import FALSE_POSITIVE_TAG

_COUNTED_CTE = f"""counted AS (
    SELECT id, {day("collected_at")} AS day, (SELECT count(*) FROM observation_tags WHERE observation_id = id) AS links
    FROM observations
)"""

OBSERVATION_RETRACTION = f"""
WITH {_COUNTED_CTE}, judged AS (
    SELECT *, id IN (SELECT observation_id FROM observation_tags JOIN tags ON tags.id = tag_id
                     WHERE name = '{FALSE_POSITIVE_TAG}') AS goes
    FROM counted
)
SELECT day AS collected_date_key, count(*) FILTER (goes) AS withdrawn,
       sum(if(goes, links, 0))::BIGINT AS withdrawn_links, count(*) FILTER (NOT goes) AS observations,
       sum(if(goes, 0, links))::BIGINT AS links, sum(if(goes, 0, links))::BIGINT AS tag_count_sum
FROM judged GROUP BY day
"""

# Assumes the input store is a single file and each day's data fits in one output file.
STORE_REORGANIZATION = f"""
WITH {_COUNTED_CTE}
SELECT day AS collected_date, count(*) AS observations, min(id) AS first_id, max(id) AS last_id,
       sum(links)::BIGINT AS links, 1::BIGINT AS files_before, 1::BIGINT AS files_after
FROM counted GROUP BY day
"""

# Assumes a flat-file store, which cannot have missing or stale keys.
KEY_REPAIR = f"""
SELECT {day("collected_at")} AS collected_date, count(DISTINCT (content_hash, id)) AS items,
       0::BIGINT AS missing_keys, 0::BIGINT AS stale_keys
FROM observations GROUP BY 1
"""

STORE_EXPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name} HAVING row_count > 0"
    for name in STORE_TABLES
)
