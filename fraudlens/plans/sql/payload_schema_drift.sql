-- uses: parsed_messages
WITH messages AS (
    SELECT *, (msg_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
           ['transaction_id', 'customer_id', 'card_number', 'merchant_id', 'merchant_name',
            'merchant_category', 'amount', 'currency', 'transaction_type', 'payment_channel',
            'device_id', 'city', 'country', 'transaction_timestamp', 'is_international', 'status'] AS declared
    FROM parsed_messages
), members AS (
    SELECT *, json_type(payload, '$.' || field_name) AS kind
    FROM (SELECT *, unnest(declared) AS field_name FROM messages WHERE payload IS NOT NULL)
), issues AS (
    SELECT arrival_date, '' AS field_name, 'unreadable' AS issue FROM messages WHERE payload IS NULL
    UNION ALL
    SELECT arrival_date,
           unnest(list_filter(json_keys(payload), lambda name: NOT list_contains(declared, name))),
           'unknown'
    FROM messages
    UNION ALL
    SELECT arrival_date, field_name, 'missing' FROM members WHERE kind IS NULL
    UNION ALL
    SELECT arrival_date, field_name, 'mistyped'
    FROM members
    WHERE kind <> 'NULL' AND CASE field_name
        WHEN 'amount' THEN amount IS NULL
        WHEN 'is_international' THEN is_international IS NULL
        WHEN 'transaction_timestamp' THEN transaction_timestamp IS NULL
        ELSE kind <> 'VARCHAR'
    END
)
SELECT arrival_date, field_name, issue, count(*) AS message_count,
       count(*) / any_value(arrivals) AS message_share
FROM issues JOIN (SELECT arrival_date, count(*) AS arrivals FROM messages GROUP BY 1) USING (arrival_date)
GROUP BY 1, 2, 3
