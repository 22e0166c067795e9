SELECT feed, business_id, sequence_time, count(*) AS row_count, count(DISTINCT content) AS variants
FROM valid_changes
GROUP BY ALL
HAVING variants > 1
