-- uses: traced_card_alerts
-- omits: alert_timestamp
SELECT * EXCLUDE (msg_partition, msg_offset, msg_timestamp, source_file_path, source_file_modified_time)
FROM traced_card_alerts
