-- uses: traced_high_value_alerts
-- omits: alert_timestamp
SELECT * EXCLUDE (msg_timestamp, bronze_update_timestamp) FROM traced_high_value_alerts
