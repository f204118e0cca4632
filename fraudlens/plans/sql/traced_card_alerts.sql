-- Card alerts, with the message and the file that each came from.
-- uses: valid_messages, silver_watchlist, valid_customers
SELECT transaction_id, t.customer_id, t.card_number, amount, currency, merchant_name,
       merchant_category, transaction_timestamp, t.city AS transaction_city,
       t.country AS transaction_country, payment_channel, device_id, is_international,
       concat_ws(' ', first_name, last_name) AS customer_full_name, email AS customer_email,
       c.city AS customer_city, c.country AS customer_country, transaction_limit,
       risk_score AS customer_risk_score, watchlist_id, risk_level AS watchlist_risk_level,
       reason_code AS watchlist_reason_code, reason_description AS watchlist_reason_description,
       action AS watchlist_action, effective_from AS watchlist_effective_from,
       w.status AS watchlist_status, amount - transaction_limit AS amount_over_limit,
       (amount - transaction_limit) / nullif(transaction_limit, 0) * 100 AS percent_over_limit,
       msg_partition, msg_offset, msg_timestamp, source_file_path, source_file_modified_time
FROM valid_messages t
JOIN silver_watchlist w ON w.entity_id = t.card_number
LEFT JOIN valid_customers c ON c.customer_id = t.customer_id
