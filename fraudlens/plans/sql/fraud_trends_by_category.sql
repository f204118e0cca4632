-- uses: fraud_card_alerts
SELECT (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS alert_date, merchant_category,
       count(*) AS fraud_alert_count, sum(amount) AS total_fraud_amount,
       avg(amount) AS avg_fraud_amount, max(amount) AS max_fraud_amount,
       count(DISTINCT customer_id) AS unique_customers_affected,
       count(DISTINCT card_number) AS unique_cards_flagged,
       count(DISTINCT transaction_country) AS unique_countries,
       count(*) FILTER (watchlist_risk_level = 'HIGH') AS high_risk_count,
       count(*) FILTER (watchlist_risk_level = 'MEDIUM') AS medium_risk_count,
       count(*) FILTER (watchlist_risk_level = 'LOW') AS low_risk_count,
       sum(amount_over_limit) AS total_amount_over_limit,
       avg(percent_over_limit) AS avg_percent_over_limit
FROM fraud_card_alerts
GROUP BY 1, 2
