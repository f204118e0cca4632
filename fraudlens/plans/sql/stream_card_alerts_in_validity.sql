-- uses: valid_messages, silver_watchlist
SELECT msg_partition, msg_offset, source_file_path, transaction_id, customer_id, card_number, amount,
       transaction_timestamp, watchlist_id, effective_from
FROM valid_messages JOIN silver_watchlist ON entity_id = card_number
WHERE transaction_timestamp BETWEEN effective_from AND effective_from + INTERVAL 168 HOURS
