-- The messages that give a transaction.
-- uses: parsed_messages
SELECT * EXCLUDE (raw_value, payload)
FROM parsed_messages
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
