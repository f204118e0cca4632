-- uses: parsed_files
WITH members AS (
    SELECT file_path, modified_at, member.key AS field_name, member.type AS kind, member.value->>'$' AS stated
    FROM parsed_files, json_each(entry) AS member
), frozen AS (
    SELECT field_name,
           CASE WHEN bool_and(kind = 'NULL') THEN 'string'
                WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'long'
                WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
                WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
                WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct'
                ELSE 'string'
           END AS field_type
    FROM members
    WHERE modified_at < TIMESTAMPTZ '2025-01-08 00:00:00Z'
    GROUP BY field_name
    QUALIFY row_number() OVER (PARTITION BY lower(field_name) ORDER BY count(*) DESC, field_name DESC) = 1
)
SELECT file_path AS source_file_path, field_name, field_type,
       NOT CASE field_type WHEN 'string' THEN true
                           WHEN 'long' THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(stated AS BIGINT) IS NOT NULL
                           WHEN 'double' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           WHEN 'boolean' THEN kind = 'BOOLEAN'
                           WHEN 'array' THEN kind = 'ARRAY'
                           WHEN 'struct' THEN kind = 'OBJECT'
                           ELSE false
           END AS rescued,
       CASE WHEN NOT rescued AND field_type IN ('string', 'long', 'boolean') THEN stated END AS value_text
FROM members LEFT JOIN frozen USING (field_name)
WHERE kind <> 'NULL'
UNION ALL
SELECT file_path, '', NULL, true, file_text FROM parsed_files WHERE entry IS NULL
