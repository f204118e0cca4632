-- uses: customer_risk_profile, daily_transaction_summary, fraud_trends_by_category
SELECT 'bronze_transactions' AS dataset, count(*) AS row_count, NULL::DOUBLE AS amount_total
FROM transaction_messages
UNION ALL SELECT 'bronze_watchlist', count(*), NULL FROM watchlist_files
UNION ALL SELECT 'silver_transactions', count(*), sum(amount) FROM silver_transactions
UNION ALL SELECT 'silver_watchlist', count(*), NULL FROM silver_watchlist
UNION ALL SELECT 'high_value_alerts', count(*), sum(amount) FROM high_value_alerts
UNION ALL SELECT 'fraud_card_alerts', count(*), sum(amount) FROM fraud_card_alerts
UNION ALL SELECT 'high_value_notifications', count(*), NULL FROM high_value_alerts
UNION ALL SELECT 'fraud_card_notifications', count(*), NULL FROM fraud_card_alerts
UNION ALL SELECT 'customer_risk_profile', count(*), sum(total_transaction_amount)
FROM customer_risk_profile
UNION ALL SELECT 'daily_transaction_summary', count(*), sum(total_volume)
FROM daily_transaction_summary
UNION ALL SELECT 'fraud_trends_by_category', count(*), sum(total_fraud_amount)
FROM fraud_trends_by_category
