-- High-value alerts, with when their message and their customer row arrived.
-- uses: valid_messages, valid_customers
SELECT md5(transaction_id || (transaction_timestamp AT TIME ZONE 'UTC')::VARCHAR) AS alert_id,
       transaction_id, customer_id, t.card_number AS transaction_card_number, amount, currency,
       transaction_timestamp, transaction_type, status AS transaction_status, merchant_id,
       merchant_name, merchant_category, t.city AS transaction_city,
       t.country AS transaction_country, is_international, payment_channel, device_id,
       concat_ws(' ', first_name, last_name) AS customer_full_name,
       first_name AS customer_first_name, last_name AS customer_last_name, email AS customer_email,
       c.city AS customer_city, c.country AS customer_country, c.card_number AS customer_card_number,
       risk_score AS customer_risk_score, transaction_limit, annual_income,
       amount - transaction_limit AS amount_over_limit,
       amount / nullif(transaction_limit, 0) * 100 AS percent_over_limit,
       msg_timestamp, bronze_update_timestamp
FROM valid_messages t JOIN valid_customers c USING (customer_id)
WHERE amount >= transaction_limit
