-- Every message as text.
-- omits: ingestion_timestamp
SELECT decode(msg_key) AS key, decode(msg_value) AS value, topic, msg_partition AS "partition",
       msg_offset AS "offset", msg_timestamp AS "timestamp"
FROM transaction_messages
