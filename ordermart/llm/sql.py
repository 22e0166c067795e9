"""Those parts of the queries' results that plain DuckDB SQL can state. The tests compare the two."""

STORED_SIZES_SQL = "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"

# Sources run out in the order of their cap per weight. The words per unit of weight are the most that any number of
# exhausted sources asks of the others.
MIXING_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) + 2) % 3 + 1 AS weight
    FROM sized
    GROUP BY source),
rates AS (
    SELECT (3 * sum(source_size) OVER remaining - 2 * sum(source_size) OVER ()) / sum(weight) OVER remaining AS rate
    FROM sources
    WINDOW remaining AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size, least(weight * (SELECT max(rate) FROM rates), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
