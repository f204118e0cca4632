-- uses: letters
SELECT alert_kind, delivery_status, count(transaction_id) AS message_count
FROM (
    SELECT *, unnest(['sent', 'failed', 'unrenderable']) AS delivery_status
    FROM (VALUES ('high_value'), ('fraud_card')) kinds(alert_kind)
) LEFT JOIN letters USING (alert_kind, delivery_status)
GROUP BY ALL
