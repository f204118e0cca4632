-- uses: parsed_messages
SELECT msg_partition, msg_offset, transaction_id, customer_id, amount, transaction_timestamp,
       CASE WHEN msg_timestamp < TIMESTAMPTZ '2025-02-15 00:00:00Z' THEN 1 ELSE 2 END AS first_schema_version,
       CASE WHEN json_type(payload, '$.app_build') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload->>'$.app_build' AS BIGINT) END AS app_build,
       payload->>'$.terminal.kind' AS terminal_kind,
       CASE WHEN json_type(payload, '$.terminal.tags') = 'ARRAY'
            THEN payload->>'$.terminal.tags[*]' END AS terminal_tags
FROM parsed_messages
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
