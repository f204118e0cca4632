-- uses: valid_messages
-- omits: ingestion_timestamp
SELECT * EXCLUDE (msg_partition, msg_offset, msg_timestamp) FROM valid_messages
