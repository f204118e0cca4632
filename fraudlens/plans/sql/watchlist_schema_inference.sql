-- uses: parsed_files
WITH members AS (
    SELECT modified_at, frozen, member.key AS field_name, member.type AS kind
    FROM parsed_files, json_each(entry) AS member
)
SELECT field_name,
       CASE WHEN bool_and(kind = 'NULL') THEN 'string'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'long'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
            WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct'
            ELSE 'string'
       END AS inferred_type,
       count(*) AS file_count,
       count(*) FILTER (kind = 'NULL') AS null_count,
       min(modified_at) AS first_seen,
       bool_or(list_contains(frozen, field_name)) AS in_frozen_schema
FROM members
GROUP BY field_name
