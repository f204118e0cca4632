-- uses: daily_transaction_summary, traced_card_alerts
SELECT *
FROM daily_transaction_summary
LEFT JOIN (
    SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
           count(*) AS previous_transactions
    FROM valid_messages WHERE msg_timestamp < TIMESTAMPTZ '2025-02-15 00:00:00Z' GROUP BY 1
) USING (transaction_date)
LEFT JOIN (
    SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
           count(*) AS previous_fraud_alerts
    FROM traced_card_alerts
    WHERE greatest(msg_timestamp, source_file_modified_time) < TIMESTAMPTZ '2025-02-15 00:00:00Z'
    GROUP BY 1
) USING (transaction_date)
