-- Both kinds of alert in one table.
-- uses: high_value_alerts, fraud_card_alerts
SELECT 'high_value' AS alert_kind, * FROM high_value_alerts
UNION ALL BY NAME
SELECT 'fraud_card' AS alert_kind, * FROM fraud_card_alerts
