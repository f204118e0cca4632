-- uses: valid_records, customers_current
SELECT customer_segment, limit_percent, count(*) AS transaction_count,
       count(*) FILTER (alerts) AS alert_count,
       count(DISTINCT customer_id) FILTER (alerts) AS alerted_customers,
       alert_count / transaction_count AS alert_rate
FROM (
    SELECT *, amount * 100 >= transaction_limit * limit_percent AS alerts
    FROM (
        SELECT customer_id, customer_segment, amount, transaction_limit,
               unnest([50, 75, 100, 150, 200]) AS limit_percent
        FROM valid_records JOIN customers_current USING (customer_id)
        WHERE transaction_limit IS NOT NULL
    )
)
GROUP BY customer_segment, limit_percent
