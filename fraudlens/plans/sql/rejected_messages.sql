-- uses: parsed_messages
SELECT msg_partition, msg_offset, msg_timestamp, raw_value, payload IS NOT NULL AS readable,
       list_filter([CASE WHEN transaction_id IS NULL THEN 'valid_transaction_id' END,
                    CASE WHEN customer_id IS NULL THEN 'valid_customer_id' END,
                    CASE WHEN transaction_timestamp IS NULL THEN 'valid_timestamp' END],
                   lambda rule: rule IS NOT NULL) AS failed_rules
FROM parsed_messages
WHERE len(failed_rules) > 0
