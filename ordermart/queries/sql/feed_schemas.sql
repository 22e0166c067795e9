WITH fields AS (
    SELECT feed, entry.key AS field_name,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(entry.value AS BIGINT) IS NOT NULL
                THEN 'bigint'
                WHEN entry.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN entry.type = 'OBJECT' THEN 'struct'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM landed_objects, json_each(doc) entry)
SELECT feed, field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(kind) AS filled_lines
FROM fields
GROUP BY 1, 2
