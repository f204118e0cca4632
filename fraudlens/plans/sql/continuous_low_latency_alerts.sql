-- uses: high_value_alerts
-- omits: alert_timestamp, seconds_since_arrival, seconds_in_stream
SELECT * FROM high_value_alerts
