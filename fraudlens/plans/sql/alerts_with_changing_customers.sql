-- uses: traced_high_value_alerts
SELECT CASE WHEN msg_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00Z' THEN 1 ELSE 2 END AS run_number,
       alert_id, transaction_id, customer_id, transaction_timestamp, amount, transaction_limit
FROM traced_high_value_alerts
WHERE run_number = 2 OR coalesce(bronze_update_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00Z', true)
