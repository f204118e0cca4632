-- uses: silver_transactions, high_value_alerts, fraud_card_alerts
WITH activity AS (
    SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
           count(*) AS total_transactions, sum(amount) AS total_volume,
           avg(amount) AS avg_transaction_amount, max(amount) AS max_transaction_amount,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT merchant_name) AS unique_merchants,
           count(*) FILTER (is_international) AS international_transaction_count,
           coalesce(sum(amount) FILTER (is_international), 0) AS international_transaction_volume,
           count(*) FILTER (NOT is_international) AS domestic_transaction_count,
           coalesce(sum(amount) FILTER (NOT is_international), 0) AS domestic_transaction_volume,
           count(*) FILTER (status = 'completed') AS completed_transaction_count,
           count(*) FILTER (status = 'failed') AS failed_transaction_count,
           count(*) FILTER (payment_channel = 'online') AS online_transaction_count,
           count(*) FILTER (payment_channel = 'pos') AS pos_transaction_count,
           count(*) FILTER (payment_channel = 'mobile') AS mobile_transaction_count,
           count(*) FILTER (payment_channel = 'ATM') AS atm_transaction_count
    FROM silver_transactions GROUP BY 1
), listed AS (
    SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
           count(*) AS fraud_alert_count, sum(amount) AS fraud_transaction_volume,
           count(DISTINCT customer_id) AS fraud_affected_customers
    FROM fraud_card_alerts GROUP BY 1
), over_limit AS (
    SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
           count(*) AS high_value_alert_count, sum(amount) AS high_value_transaction_volume
    FROM high_value_alerts GROUP BY 1
)
SELECT *
FROM activity LEFT JOIN listed USING (transaction_date) LEFT JOIN over_limit USING (transaction_date)
