-- uses: silver_transactions, high_value_alerts, fraud_card_alerts, valid_customers
WITH spending AS (
    SELECT customer_id, count(*) AS total_transactions, sum(amount) AS total_transaction_amount,
           avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
           count(DISTINCT merchant_name) AS unique_merchants,
           count(DISTINCT country) AS unique_countries,
           count(*) FILTER (is_international) AS international_transaction_count
    FROM silver_transactions GROUP BY customer_id
), over_limit AS (
    SELECT customer_id, count(*) AS high_value_alert_count, sum(amount) AS high_value_total_amount,
           max(amount) AS high_value_max_amount
    FROM high_value_alerts GROUP BY customer_id
), listed AS (
    SELECT customer_id, count(*) AS fraud_alert_count, sum(amount) AS total_fraud_amount,
           count(DISTINCT watchlist_id) AS unique_watchlist_hits
    FROM fraud_card_alerts GROUP BY customer_id
)
SELECT customer_id, concat_ws(' ', first_name, last_name) AS customer_full_name,
       email AS customer_email, customer_segment, age, gender, city, country, card_type,
       (DATE '2025-04-01' - account_open_date)::INTEGER AS account_age_days, annual_income,
       transaction_limit, risk_score, spending.* EXCLUDE (customer_id),
       over_limit.* EXCLUDE (customer_id), listed.* EXCLUDE (customer_id),
       CASE WHEN risk_score >= 80 OR fraud_alert_count > 0 THEN 'HIGH'
            WHEN risk_score >= 50 OR high_value_alert_count > 2 THEN 'MEDIUM'
            ELSE 'LOW'
       END AS risk_tier
FROM valid_customers
LEFT JOIN spending USING (customer_id)
LEFT JOIN over_limit USING (customer_id)
LEFT JOIN listed USING (customer_id)
