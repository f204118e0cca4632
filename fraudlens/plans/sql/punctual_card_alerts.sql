-- The card alerts that a stream may not lose: neither row was ten minutes behind its own feed.
-- uses: traced_card_alerts
SELECT transaction_id, customer_id, card_number, amount, transaction_timestamp, watchlist_id,
       watchlist_effective_from, transaction_limit
FROM traced_card_alerts
SEMI JOIN (
    SELECT * FROM valid_messages
    QUALIFY transaction_timestamp
        > max(transaction_timestamp) OVER (ORDER BY msg_timestamp) - INTERVAL 600 SECONDS
) USING (msg_partition, msg_offset)
SEMI JOIN (
    SELECT * FROM silver_watchlist
    QUALIFY effective_from IS NULL OR effective_from
        > max(effective_from) OVER (ORDER BY source_file_modified_time) - INTERVAL 600 SECONDS
) USING (source_file_path)
