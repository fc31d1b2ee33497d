"""DuckDB reference queries for the parts of `queries` expressible in SQL, used as an independent check in tests."""

# The `source_mix` columns that do not depend on sampling. Sources are sorted by how soon they hit their repetition
# cap, and each is tried as the first uncapped source. The correct share per unit weight is the largest result.
MIX_TARGETS_SQL = r"""
    WITH sized AS (
        SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
    ), weighted AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source
    ), shares AS (
        SELECT (2 * sum(source_size) OVER onward - sum(source_size) OVER () / 2) / sum(weight) OVER onward AS share
        FROM weighted
        WINDOW onward AS (ORDER BY source_size / weight ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )
    SELECT doc_id, size, source_size, least(weight * (SELECT max(share) FROM shares), 2 * source_size) AS target
    FROM sized JOIN weighted ON sized.source IS NOT DISTINCT FROM weighted.source
"""
