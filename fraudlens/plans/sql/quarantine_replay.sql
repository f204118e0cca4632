-- uses: parsed_messages
WITH quarantined AS (
    SELECT msg_partition, msg_offset, payload
    FROM parsed_messages
    WHERE transaction_id IS NULL OR customer_id IS NULL OR transaction_timestamp IS NULL
), members AS (
    SELECT msg_partition, msg_offset, member.key, member.type AS kind, member.value->>'$' AS stated,
           translate(member.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM quarantined, json_each(payload) AS member
), renamed AS (
    SELECT *, key <> folded AND count(*) OVER (PARTITION BY msg_partition, msg_offset, folded) = 1
              AND folded IN ('transaction_id', 'customer_id', 'card_number', 'merchant_id', 'merchant_name',
                             'merchant_category', 'amount', 'currency', 'transaction_type', 'payment_channel',
                             'device_id', 'city', 'country', 'transaction_timestamp', 'is_international',
                             'status') AS recased,
           CASE WHEN recased THEN folded ELSE key END AS field
    FROM members
), repaired AS (
    SELECT msg_partition, msg_offset, bool_or(recased) AS any_recased,
           max(stated) FILTER (field = 'transaction_id') AS transaction_id,
           max(stated) FILTER (field = 'customer_id') AS customer_id,
           max(stated) FILTER (field = 'transaction_timestamp') AS stated_time,
           max(try_cast(stated AS DOUBLE)) FILTER (field = 'amount' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS amount
    FROM quarantined LEFT JOIN renamed USING (msg_partition, msg_offset)
    GROUP BY msg_partition, msg_offset
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(stated_time, '\d\d/\d\d/\d{4} \d\d:\d\d')
                THEN try_strptime(stated_time, '%d/%m/%Y %H:%M') AT TIME ZONE 'UTC' END AS day_first,
           CASE WHEN regexp_full_match(stated_time, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                THEN try_cast(stated_time AS TIMESTAMP) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(stated_time, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN try_cast(stated_time AS TIMESTAMPTZ)
                ELSE day_first
           END AS transaction_timestamp
    FROM repaired
)
SELECT msg_partition, msg_offset,
       list_filter([CASE WHEN any_recased THEN 'key_case' END, CASE WHEN day_first IS NOT NULL THEN 'day_first_time' END],
                   lambda repair: repair IS NOT NULL) AS repairs,
       CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR transaction_timestamp IS NULL
            THEN 'rejected' ELSE 'replayed' END AS outcome,
       transaction_id, customer_id, transaction_timestamp, amount
FROM timed
