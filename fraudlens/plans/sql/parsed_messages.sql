-- Every message with its typed fields; payload is null unless it is one JSON object.
WITH objects AS (
    SELECT *, decode(msg_value) AS raw_value,
           CASE WHEN json_valid(raw_value) THEN
               CASE WHEN json_type(raw_value) = 'OBJECT' THEN raw_value::JSON END
           END AS payload
    FROM transaction_messages
)
SELECT msg_partition, msg_offset, msg_timestamp, raw_value, payload, decode(msg_key) AS kafka_key,
       payload->>'$.transaction_id' AS transaction_id,
       payload->>'$.customer_id' AS customer_id,
       payload->>'$.card_number' AS card_number,
       payload->>'$.merchant_id' AS merchant_id,
       payload->>'$.merchant_name' AS merchant_name,
       payload->>'$.merchant_category' AS merchant_category,
       CASE WHEN json_type(payload, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload->>'$.amount' AS DOUBLE) END AS amount,
       payload->>'$.currency' AS currency,
       payload->>'$.transaction_type' AS transaction_type,
       payload->>'$.payment_channel' AS payment_channel,
       payload->>'$.device_id' AS device_id,
       payload->>'$.city' AS city,
       payload->>'$.country' AS country,
       CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN try_cast(stated AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(stated AS TIMESTAMPTZ)
       END AS transaction_timestamp,
       CASE WHEN json_type(payload, '$.is_international') = 'BOOLEAN'
            THEN try_cast(payload->>'$.is_international' AS BOOLEAN) END AS is_international,
       payload->>'$.status' AS status
FROM (SELECT *, payload->>'$.transaction_timestamp' AS stated FROM objects)
