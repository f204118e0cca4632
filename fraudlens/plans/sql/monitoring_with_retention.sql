-- uses: valid_messages, valid_customers, traced_high_value_alerts, traced_card_alerts
WITH events AS (
    SELECT 'transaction' AS kind, customer_id, transaction_timestamp, msg_timestamp, amount, merchant_name
    FROM valid_messages
    UNION ALL BY NAME
    SELECT 'high_value' AS kind, customer_id, transaction_timestamp FROM traced_high_value_alerts
    UNION ALL BY NAME
    SELECT 'card' AS kind, customer_id, transaction_timestamp, msg_timestamp, source_file_modified_time
    FROM traced_card_alerts
), raised AS (
    SELECT *, msg_timestamp < cut AND transaction_timestamp < cut - INTERVAL 720 HOURS AS removed
    FROM (SELECT *, TIMESTAMPTZ '2025-02-15 12:00:00Z' AS cut FROM events)
    WHERE NOT (kind = 'card' AND removed AND source_file_modified_time >= cut)
), keyed AS (
    SELECT 'daily' AS report, strftime(transaction_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS report_key, *
    FROM raised
    UNION ALL
    SELECT 'customer', customer_id, * FROM raised WHERE customer_id IN (SELECT customer_id FROM valid_customers)
    UNION ALL BY NAME
    SELECT 'customer' AS report, customer_id AS report_key FROM valid_customers
)
SELECT report, report_key,
       nullif(count(*) FILTER (kind = 'transaction'), 0) AS total_transactions,
       sum(amount) AS total_amount,
       max(amount) AS max_transaction_amount,
       CASE WHEN total_transactions > 0 THEN count(DISTINCT merchant_name) END AS unique_merchants,
       nullif(count(*) FILTER (kind = 'card'), 0) AS fraud_alert_count,
       nullif(count(*) FILTER (kind = 'high_value'), 0) AS high_value_alert_count,
       count(*) FILTER (kind = 'transaction' AND NOT removed) AS retained_transactions
FROM keyed
GROUP BY report, report_key
