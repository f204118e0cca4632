-- uses: valid_customers
SELECT change_id, customer_id, (row_number() OVER w)::INTEGER AS version_number,
       bronze_update_timestamp AS valid_from, lead(bronze_update_timestamp) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current, card_number, trusted_device_id, email, city,
       country, customer_segment, transaction_limit, risk_score
FROM (SELECT DISTINCT * FROM valid_customers)
WINDOW w AS (PARTITION BY customer_id ORDER BY bronze_update_timestamp NULLS FIRST, change_id)
